"""Change-feed jobs for desktop download.

``since`` is ISO text or None (full pull).  A caller that passes an
``Observation`` as ``report`` finds the row count and the next cursor in it
(``report.get``) once the rows have been read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.operators import feeds as FD
from rollbook.session import scratch_dir
from rollbook.sources.sink import commit, write_json_records
from rollbook.sources.tables import STORED_TABLES, Snapshot


def students_feed(spark: SparkSession, base_dir: str, since=None, out_dir: str | None = None,
                  report: Observation | None = None) -> DataFrame:
    """Students changed after the cursor, also written as JSON lines to the folder ``records`` under ``out_dir``."""
    rows = FD.feed(Snapshot(spark, base_dir)("students"), since, FD.STUDENT_FEED_COLUMNS)
    write_json_records(rows, f"{out_dir or scratch_dir(spark, 'students-feed')}/records")
    return FD.reported(rows, report)


def faculty_feed(spark: SparkSession, base_dir: str, since=None, report: Observation | None = None) -> DataFrame:
    return FD.feed(Snapshot(spark, base_dir)("faculty"), since, FD.FACULTY_FEED_COLUMNS, report)


def timetable_feed(spark: SparkSession, base_dir: str, since=None, report: Observation | None = None) -> DataFrame:
    return FD.feed(Snapshot(spark, base_dir)("timetable_slots"), since, FD.TIMETABLE_FEED_COLUMNS, report)


def attendance_feed(spark: SparkSession, base_dir: str, since=None, report: Observation | None = None) -> DataFrame:
    return FD.feed(Snapshot(spark, base_dir)("attendance_daily"), since, FD.ATTENDANCE_FEED_COLUMNS, report)


def table_feed(spark: SparkSession, base_dir: str, table_name: str = "timetable_slots", since=None,
               report: Observation | None = None) -> DataFrame:
    """Changed rows of one stored table as JSON records; ``users`` and unknown names are errors."""
    if table_name not in STORED_TABLES:
        raise ValueError(f"table not available for download: {table_name!r}")
    return FD.table_feed(Snapshot(spark, base_dir)(table_name), table_name, since, report)


def all_tables_feed_result(spark: SparkSession, base_dir: str, since=None) -> tuple[DataFrame, DataFrame]:
    """(records, per-table counts and cursors) for every stored table except ``users``.

    The per-table summary also carries the table count and the overall
    cursor (the largest over all tables) on every row.
    """
    FD.parse_since(since)
    t = Snapshot(spark, base_dir)
    parts = [FD.table_records(t(n), n, since) for n in STORED_TABLES]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    summary = rows.groupBy("table_name").agg(F.count(F.lit(1)).alias("count"), F.max("last_updated").alias("latest_sync"))
    names = spark.createDataFrame([(n,) for n in STORED_TABLES], "table_name string")
    summary = (names.join(summary, "table_name", "left")
               .select("table_name", F.coalesce("count", F.lit(0)).alias("count"), "latest_sync"))
    # The summary has one row per stored table, so a global window over it is tiny.
    summary = summary.withColumns({"tables": F.lit(len(STORED_TABLES)),
                                   "overall_latest_sync": F.max("latest_sync").over(Window.partitionBy())})
    return rows, summary


def all_tables_feed(spark: SparkSession, base_dir: str, since=None, out_dir: str | None = None) -> DataFrame:
    """Changed rows of every stored table; the table ``feed_summary`` with all counts and cursors is written to ``out_dir``."""
    rows, summary = all_tables_feed_result(spark, base_dir, since)
    commit({"feed_summary": summary}, out_dir)
    return rows


def feed_cursor(spark: SparkSession, base_dir: str, table_name: str = "students", since=None) -> DataFrame:
    """Row count and next cursor of a stored table's feed; the cursor is NULL where no row carries a time."""
    if table_name not in STORED_TABLES:
        raise ValueError(f"table not available for download: {table_name!r}")
    return FD.cursor(FD.table_records(Snapshot(spark, base_dir)(table_name), table_name, since))
