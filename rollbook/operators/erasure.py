"""Erasing students from every table and upload log.

Deleting a student's row alone leaves attendance and results behind, and the
next run over the upload logs brings the student back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions import jsonvals as J
from rollbook.sources.uploads import route_records

# Tables and logs with a roll number in each row.
BY_ROLL_NUMBER = ("students", "student_registrations", "attendance_daily", "attendance_changes", "results_semester", "result_subjects")


def requested(uploads: DataFrame) -> DataFrame:
    """The roll numbers that valid delete requests name."""
    return route_records(uploads, "delete_student").where("valid").select(J.text(F.col("v"), "sbrn").alias("sbrn"))\
        .where("sbrn is not null").distinct()


def erased_sheets(sheets: DataFrame, gone: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(the sheets without the list entries of these students, the entries taken out); a sheet stays even if it is empty then."""
    entries = sheets.select("sheet_id", F.explode("attendance.sbrn").alias("sbrn")).join(gone, "sbrn", "left_semi")
    # No longer than the sheet's own list.
    marked = sheets.join(entries.groupBy("sheet_id").agg(F.collect_set("sbrn").alias("_gone")), "sheet_id", "left")
    kept = F.filter("attendance", lambda e: ~F.coalesce(F.array_contains("_gone", e["sbrn"]), F.lit(False)))
    return marked.withColumn("attendance", kept).select(*sheets.columns), entries


def erase(tables: dict[str, DataFrame], gone: DataFrame) -> dict[str, DataFrame]:
    """The tables without the students ``gone``, and ``erased``: the rows or list entries removed for each student and table.

    ``tables`` are those of ``BY_ROLL_NUMBER``, attendance_sheets and sync_uploads.  Delete requests stay in the log of uploads.
    """
    out, removed = {}, {}
    for name in BY_ROLL_NUMBER:
        out[name] = tables[name].join(gone, "sbrn", "left_anti").select(*tables[name].columns)
        removed[name] = tables[name].select("sbrn").join(gone, "sbrn", "left_semi")
    out["attendance_sheets"], removed["attendance_sheets"] = erased_sheets(tables["attendance_sheets"], gone)
    uploads = tables["sync_uploads"]
    v = J.parse_payload(F.col("payload"))
    named = F.when(J.is_object(F.col("payload"), v) & (F.col("route") != "delete_student"), J.text(v, "sbrn"))
    keyed = uploads.withColumn("_sbrn", named)
    about = keyed["_sbrn"] == gone["sbrn"]
    out["sync_uploads"], removed["sync_uploads"] = keyed.join(gone, about, "left_anti").drop("_sbrn"), keyed.join(gone, about).select("sbrn")
    counts = [rows.groupBy("sbrn").agg(F.count(F.lit(1)).alias("removed")).withColumn("table_name", F.lit(name)) for name, rows in removed.items()]
    every = gone.select("sbrn", F.explode(F.array(*map(F.lit, removed))).alias("table_name"))
    out["erased"] = every.join(reduce(DataFrame.unionByName, counts), ["sbrn", "table_name"], "left").select(
        "sbrn", "table_name", F.coalesce("removed", F.lit(0)).alias("removed"))
    return out
