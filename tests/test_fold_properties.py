"""Property tests: the closed-form merge equals a one-record-at-a-time fold, keeps keys unique,
and gives the same table however the ordered input is split into batches."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollbook.operators.merge import GE, GT, LAST, fold_merge, with_order

KEYS = ["a", "b", "c"]
record = st.tuples(st.sampled_from(KEYS), st.one_of(st.none(), st.integers(1, 3)), st.integers(0, 9))
stored_rows = st.dictionaries(st.sampled_from(KEYS), st.tuples(st.one_of(st.none(), st.integers(1, 3)),
                                                                st.integers(0, 9)), max_size=3)


def sequential(stored, records, rule):
    table = dict(stored)
    for k, g, v in records:
        if k not in table:
            table[k] = (g, v)
            continue
        cg = table[k][0]
        if rule == LAST:
            table[k] = (g, v)
        elif cg is not None and g is not None and ((rule == GE and cg <= g) or (rule == GT and cg < g)):
            table[k] = (g, v)
    return table


def spark_merge(spark, stored, records, rule, start=0):
    s = spark.createDataFrame([(k, g, v) for k, (g, v) in stored.items()], "k string, g int, v int")
    ch = spark.createDataFrame([(start + i, k, g, v) for i, (k, g, v) in enumerate(records)],
                               "s long, k string, g int, v int")
    ch = with_order(ch, 1, None, "s").drop("s")
    out = fold_merge(s, ch, ["k"], ["g", "v"], rule, [F.col("g")] if rule != LAST else [])
    rows = out.select("k", "g", "v").collect()
    assert len(rows) == len({r["k"] for r in rows})
    return {r["k"]: (r["g"], r["v"]) for r in rows}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stored=stored_rows, records=st.lists(record, max_size=8), cut=st.integers(0, 8))
def test_merge_matches_sequential_fold_and_split(spark, stored, records, cut):
    for rule in (LAST, GE, GT):
        want = sequential(stored, records, rule)
        assert spark_merge(spark, stored, records, rule) == want
        first = spark_merge(spark, stored, records[:cut], rule)
        assert spark_merge(spark, first, records[cut:], rule, start=cut) == want
