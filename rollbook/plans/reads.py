"""Read jobs that desktop clients and staff run against the stored tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import parse_ymd
from rollbook.functions.text import fold_ci
from rollbook.operators import calendar, roster, timetable
from rollbook.sources.tables import Snapshot, read_stored

# Parameters used when a job is run without arguments: a class year and
# weekday that occur in the sample snapshots.
DEFAULT_DEPARTMENT = "cse-c0000"
DEFAULT_SEMESTER = "s1"
DEFAULT_SECTION = "a"
DEFAULT_DAY = "mon"
DEFAULT_SUBJECT = "cs101"
DEFAULT_MONTH = 9
DEFAULT_YEAR = 2024


def subjects_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subjects, sections and first periods for every (department, semester, date) that sheets ask about."""
    t = Snapshot(spark, base_dir)
    requests = timetable.sheet_requests(t("attendance_sheets"))
    return timetable.subjects_by_date(requests, t("timetable_slots"), t("subjects"), t("semester_dates"), t("holidays"))


def bulk_subjects_by_date(spark: SparkSession, base_dir: str, first=calendar.TERM_FIRST,
                          last=calendar.TERM_LAST) -> DataFrame:
    """The teaching plan of every class year of the timetable for every day of the term."""
    t = Snapshot(spark, base_dir)
    slots = t("timetable_slots")
    requests = slots.select("department", "semester").distinct().select(
        "department", "semester", F.explode(calendar.date_range(first, last)).alias("date"))
    return timetable.subjects_by_date(requests, slots, t("subjects"), t("semester_dates"), t("holidays"))


def working_days(spark: SparkSession, base_dir: str, first=calendar.TERM_FIRST, last=calendar.TERM_LAST) -> DataFrame:
    """Working calendar of every class year of the timetable over the term."""
    t = Snapshot(spark, base_dir)
    return calendar.working_days(t("timetable_slots"), t("semester_dates"), t("holidays"), first, last)


def day_timetable(spark: SparkSession, base_dir: str, department: str = DEFAULT_DEPARTMENT,
                  semester: str = DEFAULT_SEMESTER, day: str = DEFAULT_DAY) -> DataFrame:
    return timetable.day_timetable(read_stored(spark, base_dir, "timetable_slots"), department, semester, day)


def class_roster(spark: SparkSession, base_dir: str, department: str = DEFAULT_DEPARTMENT,
                 semester: str = DEFAULT_SEMESTER, section: str = DEFAULT_SECTION) -> DataFrame:
    return roster.class_roster(read_stored(spark, base_dir, "students"), department, semester, section)


def list_departments(spark: SparkSession, base_dir: str) -> DataFrame:
    return roster.list_departments(read_stored(spark, base_dir, "students"))


def list_semesters(spark: SparkSession, base_dir: str, department: str = DEFAULT_DEPARTMENT) -> DataFrame:
    return roster.list_semesters(read_stored(spark, base_dir, "students"), department)


def monthly_attendance(spark: SparkSession, base_dir: str, department: str = DEFAULT_DEPARTMENT,
                       semester: str = DEFAULT_SEMESTER, month: int = DEFAULT_MONTH, year: int = DEFAULT_YEAR,
                       subject: str = DEFAULT_SUBJECT) -> DataFrame:
    """A department's attendance rows for one semester, subject and calendar month.

    The month is written as a date range so the filter reaches the Parquet
    scan; the case-folded tests stay as residual filters.
    """
    first = _dt.date(year, month, 1)
    nxt = _dt.date(year + (month == 12), month % 12 + 1, 1)
    att = (read_stored(spark, base_dir, "attendance_daily")
           .where((F.col("class_date") >= F.lit(first)) & (F.col("class_date") < F.lit(nxt)))
           .where((fold_ci("semester") == F.lower(F.lit(semester))) & (fold_ci("subject") == F.lower(F.lit(subject)))))
    st = (read_stored(spark, base_dir, "students").where(fold_ci("department") == F.lower(F.lit(department)))
          .select("sbrn"))
    return att.join(st, "sbrn", "left_semi").select("sbrn", "subject", "semester", "section", "class_date", "attended")


def attendance_exists(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every sheet: is attendance for its semester, subject, section and date already stored?

    Matching is lower-cased without trimming; ``all`` is an ordinary section
    value here.  A sheet whose date is not a real year-month-day gives NULL.
    """
    sheets = read_stored(spark, base_dir, "attendance_sheets").select(
        "sheet_id", parse_ymd("date").alias("_d"), fold_ci("semester").alias("_s"), fold_ci("subject").alias("_j"),
        fold_ci("section").alias("_c"))
    stored = (read_stored(spark, base_dir, "attendance_daily")
              .select(F.col("class_date").alias("_d"), fold_ci("semester").alias("_s"), fold_ci("subject").alias("_j"),
                      fold_ci("section").alias("_c"))
              .distinct().withColumn("_hit", F.lit(True)))
    j = sheets.join(stored, ["_d", "_s", "_j", "_c"], "left")
    return j.select("sheet_id", F.when(F.col("_d").isNull(), F.lit(None).cast("boolean"))
                    .otherwise(F.coalesce(F.col("_hit"), F.lit(False))).alias("exists"))
