"""Attendance: sheet validation and marking, and reports over daily attendance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.dates import parse_ymd, weekday_abbr
from rollbook.functions.text import fold_ci, fold_ci_null, fold_trim
from rollbook.operators.calendar import with_calendar
from rollbook.operators.merge import with_order
from rollbook.operators.roster import roster_active
from rollbook.sources.tables import SPECS

ATT_KEY = ["sbrn", "subject_id", "semester", "section", "class_date"]


def scheduled(rows: DataFrame, slots: DataFrame, dep: Column, sem: Column, subj: Column, day: Column,
              section: Column) -> DataFrame:
    """Add ``_scheduled``: some slot matches department, semester, subject_id and weekday
    (all trimmed and lower-cased), and the section unless the row's section is ``all``.

    Two semi-join-shaped lookups against the distinct folded slot keys, so
    the slot table is never multiplied against the rows.
    """
    sl = slots.select(fold_trim("department").alias("_k1"), fold_trim("semester").alias("_k2"),
                      fold_trim("subject_id").alias("_k3"), fold_trim("day").alias("_k4"),
                      fold_trim("section").alias("_k5"))
    four = sl.select("_k1", "_k2", "_k3", "_k4").distinct().withColumn("_hit4", F.lit(True))
    five = sl.distinct().withColumn("_hit5", F.lit(True))
    r = rows.withColumns({"_k1": fold_trim(dep), "_k2": fold_trim(sem), "_k3": fold_trim(subj), "_k4": day,
                          "_k5": fold_trim(section), "_all": F.lower(section) == F.lit("all")})
    r = r.join(four, ["_k1", "_k2", "_k3", "_k4"], "left").join(five, ["_k1", "_k2", "_k3", "_k4", "_k5"], "left")
    hit = F.when(F.col("_all"), F.coalesce("_hit4", F.lit(False))).otherwise(F.coalesce("_hit5", F.lit(False)))
    return r.withColumn("_scheduled", hit).drop("_k1", "_k2", "_k3", "_k4", "_k5", "_all", "_hit4", "_hit5")


def classify_sheets(sheets: DataFrame, slots: DataFrame, semester_dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """Status of every sheet, first match wins: error (bad date), holiday (off day),
    no_period (no matching slot), saved.  ``entries`` is the list length of saved sheets."""
    s = sheets.withColumn("_date", parse_ymd("date"))
    s = with_calendar(s, "_date", F.col("department"), F.col("semester"), semester_dates, holidays)
    s = scheduled(s, slots, F.col("department"), F.col("semester"), F.col("subject"), weekday_abbr("_date"),
                  F.col("section"))
    status = (F.when(F.col("_date").isNull(), F.lit("error"))
              .when(~F.col("working"), F.lit("holiday"))
              .when(~F.col("_scheduled"), F.lit("no_period"))
              .otherwise(F.lit("saved")))
    return s.withColumn("status", status).withColumn(
        "entries", F.when(F.col("status") == "saved", F.size("attendance")).otherwise(F.lit(0)).cast("int"))


def sheet_entries(sheets: DataFrame) -> DataFrame:
    """One row per list entry: sheet columns plus ``position`` (from 0), ``sbrn``, ``present``."""
    return sheets.select("*", F.posexplode("attendance").alias("position", "_e")).select(
        *[c for c in sheets.columns if c != "attendance"], "position",
        F.col("_e.sbrn").alias("sbrn"), F.col("_e.present").alias("present"))


def saved_entry_rows(classified: DataFrame) -> DataFrame:
    """Attendance rows of saved sheets, ordered by (sheet_id, position), ready for the merge.

    subject_id and subject are the sheet's subject as given; section as
    given; last_updated is the sheet's receipt time, so within a sheet the
    first entry of a student wins and a later sheet overwrites an earlier one.
    """
    saved = classified.where(F.col("status") == "saved")
    e = sheet_entries(saved.select("sheet_id", "received_at", "semester", "section", "subject", "_date",
                                   "attendance"))
    rows = e.select("sheet_id", "position", "sbrn", F.col("subject").alias("subject_id"), "subject", "semester",
                    "section", F.col("_date").alias("class_date"),
                    F.when(F.col("present"), F.lit(1)).otherwise(F.lit(0)).alias("attended"),
                    F.col("received_at").alias("last_updated"))
    return with_order(rows, 1, "sheet_id", "position").select(*SPECS["attendance_daily"].names, "_tier", "_upload",
                                                              "_seq")


def attendance_summary(att: DataFrame) -> DataFrame:
    """Per exact (sbrn, subject_id, semester): classes, attended and rate; sections are pooled."""
    return (att.groupBy("sbrn", "subject_id", "semester")
            .agg(F.count(F.lit(1)).alias("classes"),
                 F.sum(F.when(F.col("attended") == 1, 1).otherwise(0)).cast("long").alias("attended"))
            .withColumn("rate", F.col("attended").cast("double") / F.col("classes").cast("double")))


def shortage_list(att: DataFrame, students: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Active roster students with some subject's attendance rate below ``threshold``."""
    summ = attendance_summary(att).where(F.col("rate") < F.lit(threshold))
    st = students.where(roster_active(students)).select("sbrn", "name", "department")
    return summ.join(st, "sbrn").select("sbrn", "subject_id", "semester", "name", "department", "classes",
                                        "attended", "rate")


def class_daily(att: DataFrame) -> DataFrame:
    """Present, absent and total rows per exact (semester, section, subject_id, class_date)."""
    return (att.groupBy("semester", "section", "subject_id", "class_date")
            .agg(F.sum(F.when(F.col("attended") == 1, 1).otherwise(0)).cast("long").alias("present"),
                 F.sum(F.when(F.col("attended") == 0, 1).otherwise(0)).cast("long").alias("absent"),
                 F.count(F.lit(1)).alias("total")))


def orphans(att: DataFrame, changes: DataFrame, students: DataFrame) -> DataFrame:
    """Roll numbers in stored or arriving attendance that belong to no student, with row counts."""
    a = att.where(F.col("sbrn").isNotNull()).groupBy("sbrn").agg(F.count(F.lit(1)).alias("stored_rows"))
    c = changes.where(F.col("sbrn").isNotNull()).groupBy("sbrn").agg(F.count(F.lit(1)).alias("change_rows"))
    both = a.join(c, "sbrn", "full_outer").join(students.select("sbrn"), "sbrn", "left_anti")
    return both.select("sbrn", F.coalesce("stored_rows", F.lit(0)).cast("long").alias("stored_rows"),
                       F.coalesce("change_rows", F.lit(0)).cast("long").alias("change_rows"))


def student_departments(students: DataFrame) -> DataFrame:
    """One department per exact roll number (roll numbers are unique in a snapshot)."""
    return students.groupBy("sbrn").agg(F.min("department").alias("_dept"), F.lit(True).alias("_has_student"))


def off_day_rows(att: DataFrame, students: DataFrame, semester_dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """Stored attendance dated on an off day for the student's class year, with the reason.

    Rows without a student are decided by the weekday and holiday rules alone.
    """
    r = att.join(student_departments(students), "sbrn", "left")
    dep = F.when(F.col("_has_student"), F.col("_dept"))
    r = with_calendar(r, "class_date", dep, F.when(F.col("_has_student"), F.col("semester")), semester_dates, holidays)
    return r.where(~F.col("working")).select("sbrn", "subject_id", "semester", "section", "class_date",
                                             F.col("off_reason").alias("reason"))


def without_period(att: DataFrame, students: DataFrame, slots: DataFrame) -> DataFrame:
    """Stored attendance for a subject the class timetable does not schedule on that weekday."""
    r = att.join(student_departments(students).select("sbrn", "_dept"), "sbrn")
    r = scheduled(r, slots, F.col("_dept"), F.col("semester"), F.col("subject"), weekday_abbr("class_date"),
                  F.col("section"))
    return r.where(~F.col("_scheduled")).select("sbrn", "subject_id", "semester", "section", "class_date",
                                                F.col("_dept").alias("department"))


def unmarked_classes(slots: DataFrame, att: DataFrame, semester_dates: DataFrame, holidays: DataFrame,
                     first, last) -> DataFrame:
    """Scheduled classes on working days in [first, last] with no attendance recorded.

    Each slot is expanded to the dates of its weekday with
    ``explode(sequence)``; stored attendance is reduced to its distinct
    folded (class_date, semester, subject_id, section) before the anti joins.
    """
    from rollbook.operators.calendar import date_range

    s = slots.where(F.col("subject_id").isNotNull()).select(
        "department", "semester", "section", "subject_id", fold_trim("day").alias("_day"))
    c = s.select("*", F.explode(date_range(first, last)).alias("class_date"))
    c = c.where(weekday_abbr("class_date") == F.col("_day"))
    c = with_calendar(c, "class_date", F.col("department"), F.col("semester"), semester_dates, holidays)
    c = c.where("working").select(fold_trim("department").alias("department"), fold_trim("semester").alias("semester"),
                                  fold_trim("section").alias("section"), fold_trim("subject_id").alias("subject_id"),
                                  "class_date").distinct()
    marked = att.select("class_date", fold_trim("semester").alias("semester"), fold_trim("subject_id").alias("subject_id"),
                        fold_trim("section").alias("section")).distinct()
    k = ["class_date", "semester", "subject_id"]
    out = c.join(marked, k + ["section"], "left_anti")
    any_all = marked.where(F.col("section") == "all").select(*k).distinct()
    out = out.join(any_all, k, "left_anti")
    return out.select("department", "semester", "section", "subject_id", "class_date")


def roster_mismatch(sheets: DataFrame, students: DataFrame) -> DataFrame:
    """Sheet entries naming students not on that class's roster: unknown or not_on_roster."""
    e = sheet_entries(sheets.select("sheet_id", "department", "semester", "section", "attendance")).select(
        "sheet_id", "position", "sbrn", fold_ci("department").alias("_d"), fold_ci("semester").alias("_s"),
        fold_ci("section").alias("_c"), (F.lower("section") == F.lit("all")).alias("_all"))
    st = students.select("sbrn", fold_ci_null("department").alias("_sd"), fold_ci_null("semester").alias("_ss"),
                         fold_ci_null("section").alias("_sc"), roster_active(students).alias("_active"),
                         F.lit(True).alias("_has"))
    j = e.join(st, "sbrn", "left")
    on_roster = (F.col("_active") & (F.col("_sd") == F.col("_d")) & (F.col("_ss") == F.col("_s"))
                 & (F.col("_all") | (F.col("_sc") == F.col("_c"))))
    j = j.withColumn("_on", F.coalesce(on_roster, F.lit(False))).withColumn("_known", F.col("_has").isNotNull())
    g = j.groupBy("sheet_id", "position", "sbrn").agg(F.max(F.col("_on").cast("int")).alias("_on"),
                                                      F.max(F.col("_known").cast("int")).alias("_known"))
    return g.where(F.col("_on") == 0).select(
        "sheet_id", F.col("position").cast("int").alias("position"), "sbrn",
        F.when(F.col("_known") == 1, F.lit("not_on_roster")).otherwise(F.lit("unknown")).alias("reason"))


def duplicate_entries(sheets: DataFrame) -> DataFrame:
    """Per sheet and exact roll number listed more than once: count, conflict, and the kept value."""
    e = sheet_entries(sheets.select("sheet_id", "attendance"))
    g = e.groupBy("sheet_id", "sbrn").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("present").alias("_vals"),
        F.min(F.struct("position", "present")).alias("_first"))
    return g.where(F.col("entries") > 1).select(
        "sheet_id", "sbrn", F.col("entries").cast("int").alias("entries"),
        (F.col("_vals") > 1).alias("conflicting"), F.col("_first.present").alias("kept"))


def source_conflicts(classified: DataFrame, accepted: DataFrame) -> DataFrame:
    """Students whom a saved sheet and an accepted upload record differently for the same class.

    A class is a student's semester, subject and date, whatever the section.  The latest sheet speaks for the sheets, in it the
    student's first entry; the newest row speaks for the uploads.
    """
    def of_class(semester: str, subject: str, date: str) -> list[Column]:
        return ["sbrn", fold_trim(semester).alias("semester"), fold_trim(subject).alias("subject_id"), F.col(date).alias("class_date")]

    key = ["sbrn", "semester", "subject_id", "class_date"]
    entries = sheet_entries(classified.where("status = 'saved'").select("sheet_id", "semester", "subject", "_date", "attendance"))
    marked = entries.select(*of_class("semester", "subject", "_date"), F.struct(
        F.col("sheet_id"), -F.col("position"), F.when(F.col("present"), 1).otherwise(0).alias("attended")).alias("sheet"))
    sent = accepted.select(*of_class("semester", "subject_id", "class_date"), F.struct(
        "last_updated", (-F.col("upload_id")).alias("upload"), -F.col("seq"), "attended").alias("row"))
    both = marked.groupBy(*key).agg(F.max("sheet").alias("sheet")).join(sent.groupBy(*key).agg(F.max("row").alias("row")), key)
    return both.where("sheet.attended <> row.attended").select(
        *key, "sheet.sheet_id", F.col("sheet.attended").alias("sheet_attended"), (-F.col("row.upload")).alias("upload_id"),
        F.col("row.attended").alias("upload_attended"))


def term_report(attendance: DataFrame, students: DataFrame) -> DataFrame:
    """Classes held, marked and attended for each student and subject.

    A class was held on every day on which anyone of the student's department and section has a row for the subject.
    Rows are brought together by student first, so no task has to keep the keys of all rows that it reads.
    """
    own = students.select("sbrn", *[fold_trim(F.coalesce(c, F.lit(""))).alias(f"_{c}") for c in ("department", "section")])
    subject = ["_department", "_section", "semester", "subject_id"]
    rows = attendance.select("sbrn", fold_trim("semester").alias("semester"), fold_trim("subject_id").alias("subject_id"),
                             F.coalesce(F.col("class_date").cast("string"), F.lit("")).alias("day"), "attended").repartition("sbrn").join(own, "sbrn")
    held = rows.select(*subject, "day").distinct().groupBy(*subject).agg(F.count(F.lit(1)).alias("held"))
    # A student's days in one subject are bounded by the calendar.
    per_student = rows.groupBy("sbrn", *subject).agg(F.size(F.collect_set("day")).cast("long").alias("marked"),
                                                     F.size(F.collect_set(F.when(F.col("attended") == 1, F.col("day")))).alias("attended"))
    return per_student.join(held, subject).select("sbrn", "semester", "subject_id", "held", "marked", F.col("attended").cast("long").alias("attended"),
                                                  (F.col("attended") / F.col("held")).alias("rate"))
