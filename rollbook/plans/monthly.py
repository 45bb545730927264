"""Jobs on daily attendance that is kept in monthly parts."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rollbook.operators import sync as S
from rollbook.operators.merge import drop_rejected, with_order
from rollbook.session import scratch_dir
from rollbook.sources.monthly import DAILY, MonthlyAttendance, month
from rollbook.sources.tables import Snapshot


def merge_changed_months(table: MonthlyAttendance, changes: DataFrame) -> DataFrame:
    """Merge attendance change uploads, writing only the months that accepted uploads touch; returns the report by month.

    Rejected uploads are added to the log ``rejected`` with their reason.
    """
    rejected = S.attendance_rejections(changes)
    accepted = drop_rejected(changes, rejected)
    uploads = accepted.select(month().alias("month"), "upload_id").distinct().groupBy("month").agg(F.count(F.lit(1)).alias("uploads"))
    touched = [r["month"] for r in uploads.select("month").collect()]  # bounded by the calendar
    rows = with_order(accepted.select("upload_id", "seq", *DAILY.names), 1, "upload_id", "seq")
    return table.replace(time.time_ns(), S.merge_attendance_months(table.rows(touched), rows), uploads, {"rejected": rejected}, touched)


def attendance_by_month(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge all attendance changes into the monthly table in ``out_dir`` and report on every month.

    The first run divides the stored attendance into months; later runs go on with the months as they are.
    """
    t = Snapshot(spark, base_dir)
    table = MonthlyAttendance(spark, out_dir or scratch_dir(spark, "monthly-attendance"))
    if not table.committed():
        table.load(t("attendance_daily"))
    return merge_changed_months(table, t("attendance_changes")).drop("folder")


def changed_attendance(table: MonthlyAttendance, after: int | None) -> DataFrame:
    """Attendance rows whose present values come from an upload after ``after``; with None, every row.

    Unlike a cursor on the rows' own time, this also finds changes that arrived late with an old time.
    """
    rows = table.rows().drop("change")
    return rows if after is None else rows.where(F.col("changed_by") > after)


def reliable_attendance_feed_report(spark: SparkSession, base_dir: str, after: int | None = None,
                                    out_dir: str | None = None) -> tuple[DataFrame, Observation]:
    """The changed rows with ``count`` and ``cursor``, which can be read once the rows have been.

    ``after`` is the cursor of the last pull.  The cursor is the largest upload received, so the next pull starts behind it.
    """
    table = MonthlyAttendance(spark, out_dir or scratch_dir(spark, "monthly-attendance"))
    attendance_by_month(spark, base_dir, table.root)
    last = Snapshot(spark, base_dir)("attendance_changes").agg(F.max("upload_id")).first()[0]
    report = Observation("feed")
    rows = changed_attendance(table, after).observe(report, F.count(F.lit(1)).alias("count"), F.max(F.lit(last)).alias("cursor"))
    return rows, report


def reliable_attendance_feed(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Attendance rows that the later half of all uploads changed."""
    last = Snapshot(spark, base_dir)("attendance_changes").agg(F.max("upload_id")).first()[0] or 0
    return reliable_attendance_feed_report(spark, base_dir, last // 2, out_dir)[0]
