"""What the college keeps on record about a student: transcripts, absence streaks and activities."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.generic import generic_records
from rollbook.operators.sync import assign_ids
from rollbook.sources.tables import SPECS, default_value, named
from rollbook.sources.uploads import now_col


def transcripts(students: DataFrame, semesters: DataFrame, subjects: DataFrame) -> DataFrame:
    """One row per student and semester with any result: the latest semester result and what became of its subjects.

    Of several attempts the highest counts, among equals the one with the largest id.  A subject is outstanding until it is
    passed.
    """
    latest = F.struct("attempt", "id")
    overall = semesters.groupBy("sbrn", "semester").agg(F.max_by(F.struct("attempt", "percentage", "sgpa", "result_status"), latest).alias("r"))
    last = subjects.groupBy("sbrn", "semester", "subject_id").agg(F.max_by(F.struct("status", "marks_obtained"), latest).alias("s"))
    passed = F.coalesce(F.upper(F.trim("s.status")) == "PASS", F.lit(False))
    taken = last.groupBy("sbrn", "semester").agg(
        F.count(F.lit(1)).alias("subjects"), F.count_if(passed).alias("passed"), F.sum("s.marks_obtained").alias("marks"),
        F.array_sort(F.collect_list(F.when(~passed, F.col("subject_id")))).alias("outstanding"))
    names = students.select("sbrn", "name")
    return overall.join(taken, ["sbrn", "semester"], "full").join(names, "sbrn", "left").select(
        "sbrn", "semester", "name", "r.attempt", "r.percentage", "r.sgpa", "r.result_status",
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("subjects", "passed")], "marks",
        F.coalesce("outstanding", F.array().cast("array<string>")).alias("outstanding"))


def absence_streaks(attendance: DataFrame, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` class days in a row on which a student attended nothing.

    Days without classes do not end a run.  ``ongoing`` marks a run up to the student's last class day.
    """
    days = attendance.groupBy("sbrn", "class_date").agg(F.count(F.lit(1)).alias("classes"), F.count_if(F.col("attended") == 1).alias("attended"))
    # A student has as many rows here as the calendar has days.
    student = Window.partitionBy("sbrn")
    present = F.when(F.col("attended") > 0, 1).otherwise(0)
    numbered = days.select("*", F.sum(present).over(student.orderBy("class_date")).alias("run"), F.max("class_date").over(student).alias("last"))
    return numbered.where("attended = 0").groupBy("sbrn", "run").agg(
        F.min("class_date").alias("first_day"), F.max("class_date").alias("last_day"), F.count(F.lit(1)).alias("days"),
        F.sum("classes").alias("classes"), (F.max("class_date") == F.max("last")).alias("ongoing")).where(F.col("days") >= min_days).drop("run")


def activity_table(uploads: DataFrame, now=None) -> tuple[DataFrame, DataFrame]:
    """Activity attendance from generic uploads, and the rejected uploads.

    Activities have no key of their own, so every record of an accepted upload adds a row with a generated id.  A column that no
    record of an upload names takes its default; one that only some name is NULL in the others.
    """
    spec = SPECS["activity_attendance"]
    # Without the generated id, a record must name its student.
    sent = replace(spec, columns=tuple(c for c in spec.columns if c[0] != "id"), key=("sbrn",), generated=None)
    records, rejected = generic_records(uploads, sent)
    values = [F.when(F.array_contains("_cols", c), named(c)).otherwise(default_value(spec, c, now_col(now))).alias(c) for c in sent.names]
    rows = records.dropDuplicates(["upload_id", "seq"]).select("upload_id", "seq", F.lit(None).cast(spec.dtype("id")).alias("id"), *values)
    return assign_ids(rows, "id", 0, ["upload_id", "seq"]).select(*spec.names), rejected


def activity_totals(activities: DataFrame) -> DataFrame:
    """Number, weight and dates of each student's activities per semester."""
    return activities.groupBy("sbrn", "semester").agg(
        F.count(F.lit(1)).alias("activities"), F.sum("weightage").alias("weight"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
