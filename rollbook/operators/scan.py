"""Ordered per-key prefix scans that stay balanced when one key holds a large share of rows.

A running aggregate over each key's rows in arrival order would normally be
a window partitioned by the key, which puts a hot key whole on one task.
Instead the rows are range-partitioned on (key, order), so a hot key spans
several partitions; each partition contributes a small per-key summary, a
window over those summaries gives the carry-in from earlier partitions, and
a window partitioned by (key, partition) finishes the scan locally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


DIGEST = ["_k1", "_k2"]


def with_digest(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Replace the columns of ``key`` by two hashes, 128 bits in all, that stand for them.

    They take a fraction of the memory that text keys take in a sort or an aggregate.  NULL is a value like others.
    """
    nulls = [F.col(k).isNull() for k in key]
    return rows.withColumns({d: F.xxhash64(F.lit(d), *key, *nulls) for d in DIGEST}).drop(*key)


def frequent_keys(rows: DataFrame, key: Sequence[str], share: float = 0.001) -> DataFrame | None:
    """Every value of ``key`` that more than ``share`` of the rows have, perhaps with some rarer ones; None without any.

    At most ``1 / share`` values are found, so they can be collected and broadcast.
    """
    found = rows.select(F.struct(*key).alias("key")).stat.freqItems(["key"], share).select(F.explode("key_freqItems").alias("key"))
    values = found.select("key.*")
    keys = values.collect()
    return rows.sparkSession.createDataFrame(keys, values.schema) if keys else None


def in_pieces(rows: DataFrame, key: Sequence[str], frequent: DataFrame | None, order: str) -> DataFrame:
    """Add ``_piece``, which numbers the parts into which the rows of ``frequent`` keys are cut, ascending by ``order``.

    It is NULL for all other keys, whose rows stay together.
    """
    if frequent is None:
        return rows.withColumn("_piece", F.lit(None).cast("int"))
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = rows.join(F.broadcast(frequent), list(key), "left_semi").approxQuantile(order, [i / n for i in range(1, n)], 0.1 / n)
    passed = F.size(F.filter(F.array(*map(F.lit, sorted(set(bounds)))), lambda b: b <= F.col(order)))
    marked = rows.join(F.broadcast(frequent.withColumn("_many", F.lit(True))), list(key), "left")
    return marked.withColumn("_piece", F.when(F.col("_many"), F.when(F.col(order).isNull(), -1).otherwise(passed))).drop("_many")


def range_split(df: DataFrame, key: Sequence[str], order: Sequence[str], parts: int | None = None) -> DataFrame:
    """Range-partition on (key, order) and tag each row with its partition ``_part``.

    Range bounds come from sampling and the partition id is not a
    deterministic expression, so the tagged rows are checkpointed (to the
    session's checkpoint folder) before the two scan passes read them.
    """
    from rollbook.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    n = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *key, *order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)


def prefix_max(df: DataFrame, key: Sequence[str], order: Sequence[str], value: Column, out: str) -> DataFrame:
    """Add ``out``: the max of ``value`` over the key's earlier rows (NULL for the first),
    and ``_is_first``: the row is its key's first.  ``df`` must come from ``range_split``."""
    k = list(key)
    summ = (df.groupBy(*k, "_part").agg(F.max(value).alias("_pm"), F.count(F.lit(1)).alias("_pc")))
    w = Window.partitionBy(*k).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = summ.select(*k, "_part", F.max("_pm").over(w).alias("_carry_max"),
                        F.coalesce(F.sum("_pc").over(w), F.lit(0)).alias("_carry_n"))
    j = df.join(carry, k + ["_part"])
    wl = Window.partitionBy(*k, "_part").orderBy(*order)
    local_prev = F.max(value).over(wl.rowsBetween(Window.unboundedPreceding, -1))
    return (j.withColumn(out, F.greatest(F.col("_carry_max"), local_prev))
            .withColumn("_is_first", (F.col("_carry_n") == 0) & (F.row_number().over(wl) == 1))
            .drop("_carry_max", "_carry_n"))


def prefix_count(df: DataFrame, key: Sequence[str], order: Sequence[str], flag: Column, out: str) -> DataFrame:
    """Add ``out``: the number of the key's rows up to and including this one where ``flag`` holds."""
    k = list(key)
    f = F.when(flag, 1).otherwise(0)
    summ = df.groupBy(*k, "_part").agg(F.sum(f).alias("_ps"))
    w = Window.partitionBy(*k).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = summ.select(*k, "_part", F.coalesce(F.sum("_ps").over(w), F.lit(0)).alias("_carry_s"))
    wl = Window.partitionBy(*k, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (df.join(carry, k + ["_part"]).withColumn(out, F.col("_carry_s") + F.sum(f).over(wl))
            .drop("_carry_s"))
