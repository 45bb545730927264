"""Readers of the corpus tables and small rules that several operators share."""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The embeddings table: vec_id, embedding, label."""
    return spark.read.parquet(f"{base_dir}/embeddings.parquet")


def fold(doc_id: str | Column, folds: int) -> Column:
    """Fold number 0..folds-1 of a document, the same in every run: crc32 of the id's text."""
    return (F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds).cast("int")


def fold_of(doc_id: int, folds: int) -> int:
    """The same fold number for one id in plain Python."""
    return zlib.crc32(str(doc_id).encode()) % folds


def smallest_by_hash(rows: DataFrame, group: str, key: str, count: int) -> DataFrame:
    """At most ``count`` keys of each group, chosen by a hash of the key so that every run picks the same.

    Reads only the two columns.  Groups must be few, like languages or labels:
    their sizes go to every task, which then passes on only hashes small enough
    to be among the first.  So about twice ``count`` rows of a group are sorted
    together, whatever its size.  A key that fills much of its group may leave
    fewer than ``count``.
    """
    from pyspark.sql import Window

    hashed = rows.select(group, key).withColumn("_hash", F.xxhash64(key))
    sizes = F.broadcast(hashed.groupBy(F.col(group).alias("_group")).agg(F.count(F.lit(1)).alias("_size")))
    # Hashes are spread evenly over 64 bits, so this share of them holds the smallest ``count`` all but surely.
    share = (2 * count + 50) / F.col("_size")
    near = hashed.join(sizes, F.col(group) == F.col("_group")).where(F.col("_hash") / 2.0**64 + 0.5 <= share)
    order = Window.partitionBy(group).orderBy("_hash", key)
    return near.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= count).select(group, key)


# Numbers of 4 KB bitmaps that stand for a set of keys: 2 MB whatever the size of the set.
BITMAPS = 512
_BITS = 32_768


def split_by_keys(rows: DataFrame, key: str, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose key may be among ``wanted``, and rows whose key surely is not.

    Lets a join with a small share of the rows leave the others where they are.
    The keys of ``wanted`` (its first column) are hashed into bitmaps of fixed
    size, which every executor gets.  The fuller they are, the more rows count as
    possible; the join that follows decides.  Null keys are surely not wanted.
    """
    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(F.col(column)), F.lit(BITMAPS * _BITS))

    name = wanted.columns[0]
    bitmaps = (wanted.where(F.col(name).isNotNull()).select(place(name).alias("_place"))
               .groupBy(F.floor(F.col("_place") / _BITS).alias("_bitmap"))
               .agg(F.bitmap_construct_agg(F.col("_place") % _BITS).alias("_bits")))
    at = F.col("_place") % _BITS
    byte = F.conv(F.hex(F.expr(f"substring(_bits, cast(_place % {_BITS} div 8 as int) + 1, 1)")), 16, 10).cast("int")
    marked = (rows.withColumn("_place", place(key))
              .join(F.broadcast(bitmaps), F.floor(F.col("_place") / _BITS) == F.col("_bitmap"), "left")
              .withColumn("_maybe", F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False)) & F.col(key).isNotNull()))
    columns = [F.col(f"`{c}`") for c in rows.columns]
    return marked.where("_maybe").select(*columns), marked.where("not _maybe").select(*columns)
