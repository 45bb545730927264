"""Timetable reads: day grids, subjects taught on a date, derived subjects, clashes and load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.dates import weekday_abbr
from rollbook.functions.text import fold_ci, fold_trim
from rollbook.operators.calendar import with_calendar


def day_timetable(slots: DataFrame, department: str, semester: str, day: str) -> DataFrame:
    """One class year's slots on a weekday, every section, ordered by period.

    Department, semester and day match after lower-casing only, so a padded
    stored value does not match.
    """
    cond = ((fold_ci("department") == F.lower(F.lit(department)))
            & (fold_ci("semester") == F.lower(F.lit(semester)))
            & (fold_ci("day") == F.lower(F.lit(day))))
    return slots.where(cond).select("section", "period_no", "subject_id", "faculty_id", "room").orderBy("period_no")


def slots_with_subjects(slots: DataFrame, subjects: DataFrame) -> DataFrame:
    """Slots left-joined to the catalogue on trimmed, lower-cased (subject_id, semester, department).

    Adds ``_fdep``, ``_fsem``, ``_fday`` (folded slot keys) and the matched
    ``s_name``/``s_type`` (NULL when the catalogue has no row).
    """
    cat = subjects.select(
        fold_trim("subject_id").alias("_c_id"), fold_trim("semester").alias("_c_sem"),
        fold_trim("department").alias("_c_dep"), F.col("subject_name").alias("s_name"),
        F.col("type").alias("s_type")).distinct()
    s = slots.select("department", "semester", "section", "day", "period_no", "subject_id", "type",
                     fold_trim("department").alias("_fdep"), fold_trim("semester").alias("_fsem"),
                     fold_trim("day").alias("_fday"), fold_trim("subject_id").alias("_fid"))
    j = s.join(cat, (s["_fid"] == cat["_c_id"]) & (s["_fsem"] == cat["_c_sem"]) & (s["_fdep"] == cat["_c_dep"]), "left")
    return j.drop("_c_id", "_c_sem", "_c_dep", "_fid")


def subjects_by_date(requests: DataFrame, slots: DataFrame, subjects: DataFrame,
                     semester_dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """Subjects taught on each requested (department, semester, date).

    Off days give no rows.  Otherwise slots whose folded department, semester
    and day equal the request's (day = English three-letter weekday) are
    grouped by (slot subject_id, catalogue name, catalogue type, slot type):
    ``sections`` are the sorted distinct raw sections and ``first_period``
    the smallest period.  A subject taught as theory and lab gives two rows.
    """
    req = with_calendar(requests.select("department", "semester", "date").distinct(), "date",
                        F.col("department"), F.col("semester"), semester_dates, holidays)
    req = (req.where("working")
           .select("department", "semester", "date",
                   fold_trim("department").alias("_rdep"), fold_trim("semester").alias("_rsem"),
                   weekday_abbr("date").alias("_rday")))
    ss = slots_with_subjects(slots, subjects).select(
        "_fdep", "_fsem", "_fday", F.col("subject_id").alias("t_subject_id"), F.col("type").alias("t_type"),
        "s_name", "s_type", F.col("section").alias("t_section"), F.col("period_no").alias("t_period"))
    j = req.join(ss, (req["_rdep"] == ss["_fdep"]) & (req["_rsem"] == ss["_fsem"]) & (req["_rday"] == ss["_fday"]))
    g = j.groupBy("department", "semester", "date", "t_subject_id", "s_name", "s_type", "t_type").agg(
        F.array_sort(F.collect_set("t_section")).alias("sections"), F.min("t_period").alias("first_period"))
    return g.select(
        "department", "semester", "date", F.col("t_subject_id").alias("subject_id"),
        F.coalesce("s_name", "t_subject_id").alias("subject_name"), F.coalesce("s_type", "t_type").alias("type"),
        "sections", "first_period")


def sheet_requests(sheets: DataFrame) -> DataFrame:
    """Distinct (department, semester, date) of sheets whose date text is a real year-month-day."""
    from rollbook.functions.dates import parse_ymd

    return (sheets.select("department", "semester", parse_ymd("date").alias("date"))
            .where(F.col("date").isNotNull()).distinct())


def derive_subjects(slots: DataFrame, subjects: DataFrame) -> DataFrame:
    """Catalogue rows the timetable names but the catalogue lacks (exact key match).

    One row per (subject_id, semester, department) of slots with a non-NULL
    subject_id and no catalogue row; named by its id, typed by the smallest
    slot type.
    """
    named = (slots.where(F.col("subject_id").isNotNull())
             .groupBy("subject_id", "semester", "department").agg(F.min("type").alias("type")))
    missing = named.join(subjects.select("subject_id", "semester", "department"),
                         ["subject_id", "semester", "department"], "left_anti")
    return missing.select("subject_id", F.col("subject_id").alias("subject_name"), "department", "semester", "type")


def faculty_clashes(slots: DataFrame) -> DataFrame:
    """Teachers scheduled in two different classes in one weekday period."""
    return _class_clashes(slots, "faculty_id")


def room_clashes(slots: DataFrame) -> DataFrame:
    """Rooms booked for two different classes in one weekday period."""
    return _class_clashes(slots, "room")


def _class_clashes(slots: DataFrame, by: str) -> DataFrame:
    s = slots.where(F.col(by).isNotNull()).select(
        by, fold_trim("day").alias("day"), "period_no", F.col("id").cast("long").alias("id"),
        F.struct(fold_trim("department").alias("d"), fold_trim("semester").alias("s"),
                 fold_trim("section").alias("c")).alias("_class"))
    g = s.groupBy(by, "day", "period_no").agg(
        F.count_distinct("_class").alias("classes"),
        F.array_sort(F.collect_list("id")).alias("slot_ids"))
    return g.where(F.col("classes") > 1).select(by, "day", "period_no", "classes", "slot_ids")


def faculty_weekly_load(slots: DataFrame, faculty: DataFrame) -> DataFrame:
    """Per teacher: slots, periods (NULL length counts 1) and distinct folded subjects."""
    load = (slots.where(F.col("faculty_id").isNotNull())
            .groupBy("faculty_id")
            .agg(F.count(F.lit(1)).alias("slots"),
                 F.sum(F.coalesce(F.col("period_len"), F.lit(1))).cast("long").alias("periods"),
                 F.count_distinct(fold_trim("subject_id")).alias("subjects")))
    names = (faculty.groupBy("faculty_id")
             .agg(F.min(F.struct("name", "department")).alias("f"))
             .select("faculty_id", F.col("f.name").alias("name"), F.col("f.department").alias("department")))
    return load.join(names, "faculty_id", "left").select("faculty_id", "name", "department", "slots", "periods",
                                                         "subjects")


def timetable_coverage(slots: DataFrame, subjects: DataFrame) -> DataFrame:
    """Catalogue subjects never scheduled, and scheduled subjects missing from the catalogue."""
    sl = (slots.where(F.col("subject_id").isNotNull())
          .groupBy(fold_trim("subject_id").alias("subject_id"), fold_trim("semester").alias("semester"),
                   fold_trim("department").alias("department"))
          .agg(F.count(F.lit(1)).alias("slots")))
    cat = subjects.select(fold_trim("subject_id").alias("subject_id"), fold_trim("semester").alias("semester"),
                          fold_trim("department").alias("department")).distinct()
    key = ["subject_id", "semester", "department"]
    unscheduled = cat.join(sl, key, "left_anti").select(F.lit("unscheduled").alias("kind"), *key,
                                                         F.lit(0).cast("long").alias("slots"))
    uncatalogued = sl.join(cat, key, "left_anti").select(F.lit("uncatalogued").alias("kind"), *key, "slots")
    return unscheduled.unionByName(uncatalogued)
