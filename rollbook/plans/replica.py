"""Desktop replica maintenance: one incremental pull and upsert, and push-then-pull round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rollbook.operators import feeds as FD
from rollbook.operators import sync as S
from rollbook.sources.sink import commit, commit_result
from rollbook.sources.tables import Snapshot


def refresh_replica(spark: SparkSession, base_dir: str, replica: DataFrame, cursor,
                    out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Bring a desktop copy of students up to date by pulling the feed after ``cursor``.

    Pulled rows replace replica rows with the same exact roll number.
    Both are written together.  Returns (new replica, new cursor as one row); the new cursor is the
    largest last_updated pulled, or the old cursor when nothing changed.
    """
    pulled = FD.changed_since(Snapshot(spark, base_dir)("students"), cursor).select(*FD.STUDENT_FEED_COLUMNS)
    kept = replica.join(pulled.select("sbrn"), "sbrn", "left_anti")
    new = kept.unionByName(pulled.select(*replica.columns))
    nxt = pulled.agg(F.coalesce(F.max("last_updated"), F.lit(FD.parse_since(cursor)).cast("timestamp_ntz"))
                     .alias("cursor"))
    written = commit({"students": new, "cursor": nxt}, out_dir)
    return written["students"], written["cursor"]


def sync_round_trip_students(spark: SparkSession, base_dir: str, now=None, since=None,
                             out_dir: str | None = None, report: Observation | None = None) -> DataFrame:
    """Push the student uploads, then pull what changed after ``since`` from the new table."""
    t = Snapshot(spark, base_dir)
    table = commit_result(S.sync_students(t("students"), t("sync_uploads"), now), "students", out_dir)["students"]
    pulled = FD.feed(table, since, FD.STUDENT_FEED_COLUMNS, report)
    return pulled.select("sbrn", "name", "department", "semester", "section", "session_year", "academic_status",
                         "last_updated", "version", "is_deleted", "deleted_at")
