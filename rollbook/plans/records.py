"""Jobs on students' records: transcripts, absences, activities and duplicate enrolments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import enrolment, records
from rollbook.operators.missed import missed_changes
from rollbook.sources.sink import commit
from rollbook.sources.tables import Snapshot, read_table


def student_transcripts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Snapshot(spark, base_dir)
    return records.transcripts(t("students"), t("results_semester"), t("result_subjects"))


def absence_streaks(spark: SparkSession, base_dir: str, min_days: int = 3) -> DataFrame:
    return records.absence_streaks(Snapshot(spark, base_dir)("attendance_daily"), min_days)


def activity_attendance_totals(spark: SparkSession, base_dir: str, now=None, out_dir: str | None = None) -> DataFrame:
    """Activity weight per student and semester; the activities are written together with the rejected uploads."""
    activities, rejected = records.activity_table(Snapshot(spark, base_dir)("sync_uploads"), now)
    written = commit({"activity_attendance": activities, "activity_attendance__rejected": rejected}, out_dir)
    return records.activity_totals(written["activity_attendance"])


def merge_duplicate_students(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per retired roll number: the one kept, and the rows moved and dropped; all changed tables are written together."""
    t = Snapshot(spark, base_dir)
    merged = enrolment.merge_duplicates(t("students"), read_table(spark, base_dir, "student_registrations"),
                                        {name: t(name) for name in enrolment.STUDENT_TABLES})
    return commit(merged, out_dir)["merged_numbers"]


def enrol_students(spark: SparkSession, base_dir: str, now=None, out_dir: str | None = None) -> DataFrame:
    """What became of every enrolment form, once the students table is written with the new students."""
    enrolled = enrolment.enrol(Snapshot(spark, base_dir)("students"), read_table(spark, base_dir, "student_registrations"), now)
    return commit(enrolled, out_dir)["forms"]


def missed_feed_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attendance rows that a desktop pulling the feed every day never receives."""
    t = Snapshot(spark, base_dir)
    return missed_changes(t("attendance_daily"), t("attendance_changes"))
