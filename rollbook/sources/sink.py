"""Writers of new table versions.

Parquet tables cannot be updated in place, and a job must never overwrite
the folder it is reading.  Every write therefore goes to a fresh versioned
folder ``<root>/<table>/v=<version>``.  The tables that one job writes belong
together: their list is written last, and readers that go by it see all of
them or none.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.feeds import json_record
from rollbook.session import scratch_dir

COMMITS = "_committed_versions"


def version_path(root: str, table: str, version: str) -> str:
    return f"{root.rstrip('/')}/{table}/v={version}"


def write_table(df: DataFrame, root: str, table: str, version: str) -> str:
    """Write ``df`` as a new version; fails if that version already exists."""
    path = version_path(root, table, version)
    df.write.mode("errorifexists").parquet(path)
    return path


def commit(tables: dict[str, DataFrame], root: str | None = None) -> dict[str, DataFrame]:
    """Write ``tables`` together as one new version under ``root`` and return them as written.

    Without a folder they go to a fresh one under the session's checkpoint folder.
    """
    spark = next(iter(tables.values())).sparkSession
    root = root or scratch_dir(spark, "tables")
    version = str(time.time_ns())
    paths = {name: write_table(df, root, name, version) for name, df in tables.items()}
    listed = spark.createDataFrame(list(paths.items()), "name string, path string").coalesce(1)
    write_table(listed, root, COMMITS, version)
    return {name: spark.read.schema(tables[name].schema).parquet(path) for name, path in paths.items()}


def committed(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the last complete version under ``root``."""
    versions = spark.read.parquet(f"{root.rstrip('/')}/{COMMITS}")
    last = versions.agg(F.max("v")).first()[0]
    return {r["name"]: spark.read.parquet(r["path"]) for r in versions.where(F.col("v") == last).collect()}


def commit_result(result, table: str, root: str | None = None) -> dict[str, DataFrame]:
    """Commit a ``SyncResult``: the table with its rejected uploads, report, events and side tables."""
    side = {f"{table}__{name}": getattr(result, name) for name in ("rejected", "report", "events")}
    tables = {table: result.table, **side, **result.side}
    return commit({name: df for name, df in tables.items() if df is not None}, root)


def write_json_records(df: DataFrame, path: str) -> None:
    """Export rows as JSON lines: ISO-8601 dates and timestamps with microseconds, NULLs kept as null."""
    df.select(json_record(df).alias("value")).write.mode("errorifexists").text(path)
