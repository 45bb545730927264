import os

import pytest
from pyspark.sql import functions as F

from rollbook.operators import identity
from rollbook.operators import sync as S
from rollbook.operators.risk import absence_risk
from rollbook.sources.tables import read_table


def auc(scored):
    """Area under the ROC curve by the rank-sum formula, ties given half credit."""
    rows = sorted(scored, key=lambda r: r[0])
    pos = sum(1 for _, y in rows if y)
    neg = len(rows) - pos
    rank_sum, i = 0.0, 0
    while i < len(rows):
        j = i
        while j < len(rows) and rows[j][0] == rows[i][0]:
            j += 1
        avg_rank = (i + 1 + j) / 2.0
        rank_sum += avg_rank * sum(1 for k in range(i, j) if rows[k][1])
        i = j
    return (rank_sum - pos * (pos + 1) / 2.0) / (pos * neg)


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_absence_model_ranks_held_out_absences(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    att, ch = read_table(spark, base, "attendance_daily"), read_table(spark, base, "attendance_changes")
    scores = absence_risk(att, ch)
    key = list(S.ATT_KEY)
    labels = S.sync_attendance(att, ch).table.select(*key, "attended")
    rows = scores.join(labels, key).select("p_absent", (F.col("attended") == 0).alias("y")).collect()
    assert len(rows) == scores.count()
    assert all(0.0 <= r[0] <= 1.0 for r in rows)
    assert auc([(r[0], r[1]) for r in rows]) >= 0.6


def test_identity_clusters_follow_links_transitively(spark):
    # Made-up roster rows for the test: a-b share a sync id, b-c a mobile, d stands alone.
    rows = [("a", " ID-1 ", "98-76"), ("b", "id-1", "111"), ("c", None, "1 11"), ("d", "id-2", ""),
            ("e", "", None)]
    st = spark.createDataFrame(rows, "sbrn string, sync_id string, mobile_no string")
    got = sorted(map(tuple, identity.identity_clusters(st).collect()))
    assert got == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3)]
