"""Attendance jobs: marking sheets, merging change uploads, and attendance reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators import attendance as A
from rollbook.operators import sync as S
from rollbook.operators.merge import drop_rejected, with_order
from rollbook.sources.scratch import saved
from rollbook.sources.sink import commit, commit_result
from rollbook.sources.tables import SPECS, Snapshot


def mark_attendance_result(spark: SparkSession, base_dir: str) -> S.SyncResult:
    """Classify every sheet and merge the saved ones into daily attendance.

    Result table: one row per sheet with status and entries; side output
    ``attendance_daily`` is the new daily table, and one event per saved sheet.
    """
    t = Snapshot(spark, base_dir)
    classified = A.classify_sheets(t("attendance_sheets"), t("timetable_slots"), t("semester_dates"), t("holidays"))
    status = classified.select("sheet_id", "status", "entries")
    new_daily = S.merge_attendance(t("attendance_daily"), A.saved_entry_rows(classified))
    events = classified.where(F.col("status") == "saved").select(
        F.lit("attendance_sheets").alias("source"), F.col("sheet_id").cast("long").alias("request_id"),
        F.lit("table_updated").alias("event"), F.lit("attendance_daily").alias("table_name"))
    return S.SyncResult(status, None, None, events, {"attendance_daily": new_daily})


def mark_attendance(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Status and saved entry count of every attendance sheet, once the saved ones are merged and written."""
    return commit_result(mark_attendance_result(spark, base_dir), "attendance_sheets", out_dir)["attendance_sheets"]


def attendance_source_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students whom a marked sheet and a desktop upload record differently for the same class."""
    t = Snapshot(spark, base_dir)
    classified = A.classify_sheets(t("attendance_sheets"), t("timetable_slots"), t("semester_dates"), t("holidays"))
    changes = t("attendance_changes")
    return A.source_conflicts(classified, drop_rejected(changes, S.attendance_rejections(changes)))


def term_attendance_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Final attendance per student and subject, once every upload and then every marked sheet is merged and written."""
    t = Snapshot(spark, base_dir)
    changes = t("attendance_changes")
    rejected = S.attendance_rejections(changes)
    sent = with_order(drop_rejected(changes, rejected).select("upload_id", "seq", *SPECS["attendance_daily"].names), 1, "upload_id", "seq")
    classified = saved(A.classify_sheets(t("attendance_sheets"), t("timetable_slots"), t("semester_dates"), t("holidays")), "sheets")
    # Sheets follow all uploads, so one merge does for both.
    marked = A.saved_entry_rows(classified).withColumn("_tier", F.lit(2))
    final = S.merge_attendance(t("attendance_daily"), sent.drop("upload_id", "seq").unionByName(marked))
    refused = classified.where("status <> 'saved'").select("sheet_id", F.col("status").alias("reason"))
    written = commit({"attendance_daily": final, "rejected_uploads": rejected, "refused_sheets": refused}, out_dir)
    return A.term_report(written["attendance_daily"], t("students"))


def student_attendance_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.attendance_summary(Snapshot(spark, base_dir)("attendance_daily"))


def attendance_shortage_list(spark: SparkSession, base_dir: str, threshold: float = 0.75) -> DataFrame:
    t = Snapshot(spark, base_dir)
    return A.shortage_list(t("attendance_daily"), t("students"), threshold)


def class_daily_attendance(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.class_daily(Snapshot(spark, base_dir)("attendance_daily"))


def orphan_attendance(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Snapshot(spark, base_dir)
    return A.orphans(t("attendance_daily"), t("attendance_changes"), t("students"))


def attendance_off_day_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Snapshot(spark, base_dir)
    return A.off_day_rows(t("attendance_daily"), t("students"), t("semester_dates"), t("holidays"))


def attendance_without_period(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Snapshot(spark, base_dir)
    return A.without_period(t("attendance_daily"), t("students"), t("timetable_slots"))


def unmarked_classes(spark: SparkSession, base_dir: str, first=_dt.date(2024, 8, 1),
                     last=_dt.date(2024, 9, 30)) -> DataFrame:
    t = Snapshot(spark, base_dir)
    return A.unmarked_classes(t("timetable_slots"), t("attendance_daily"), t("semester_dates"), t("holidays"),
                              first, last)


def roster_sheet_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Snapshot(spark, base_dir)
    return A.roster_mismatch(t("attendance_sheets"), t("students"))


def duplicate_sheet_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.duplicate_entries(Snapshot(spark, base_dir)("attendance_sheets"))
