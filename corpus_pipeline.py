"""Cleaning of a document corpus for language-model training, from raw documents to packed sequences.

Each stage takes the documents that the one before it kept, is written as
Parquet, and is read again by the next one, so a failed run loses one stage at
most and no stage is computed twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import language, near_duplicates, packing, pii, repeated_passages
from rollbook.llm.tables import documents, split_by_keys
from rollbook.llm.tokenizer_files import read_json, tokenizer_path
from rollbook.sources.scratch import saved

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _with_text(docs: DataFrame, text: str) -> DataFrame:
    """The document columns with the text taken from another column and its length counted anew."""
    return docs.select("doc_id", F.col(text).alias("text"), "lang", "source", F.length(text).cast("long").alias("n_chars"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without letters or too close to call between languages; fill in missing language names."""
    found = language.with_language(docs.select(*COLUMNS), language.learn_samples(docs))
    return (found.where(~F.col("lang_rejected"))
            .select("doc_id", "text", F.coalesce("lang", "lang_pred").alias("lang"), "source", "n_chars"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs.select("doc_id", "text"))
    others = saved(groups.where(F.col("doc_id") != F.col("group_id")).select("doc_id"), "duplicates")
    possible, unique = split_by_keys(docs.select(*COLUMNS), "doc_id", others)
    return unique.unionByName(possible.join(others, "doc_id", "left_anti"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take out passages that an earlier document holds; documents left without text go."""
    cleaned = repeated_passages.remove_repeated_passages(docs.select(*COLUMNS))
    return _with_text(cleaned, "text").where(F.length(F.trim("text")) > 0)


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    found = pii.with_personal_data(docs.select(*COLUMNS))
    return _with_text(found.withColumn("masked", pii.masked(F.col("text"), F.col("pii"))), "masked")


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut every document into training sequences of token ids."""
    return packing.pack(docs, read_json(tokenizer_path(packing.VOCABULARY_FILE)))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Packed sequences of the documents under ``base_dir``."""
    docs = documents(spark, base_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
