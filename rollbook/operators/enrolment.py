"""Enrolling students, and merging people who were enrolled under several roll numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.feeds import json_record
from rollbook.operators.identity import identifier_edges, identity_clusters
from rollbook.operators.roster import session_year_from_sbrn
from rollbook.operators.schema import conform_rows
from rollbook.sources.scratch import saved
from rollbook.sources.tables import SPECS

IDENTITY = ("sbrn", "sync_id", "mobile_no")
# Tables whose rows belong to a student by roll number.
STUDENT_TABLES = ("attendance_daily", "results_semester", "result_subjects")


def kept_numbers(students: DataFrame, registrations: DataFrame) -> DataFrame:
    """(sbrn, kept_sbrn) of every roll number that shares an identifier, directly or through others, with another one.

    A person keeps the smallest roll number.
    """
    records = students.select(*IDENTITY).unionByName(registrations.select(*IDENTITY))
    return identity_clusters(records).select("sbrn", F.col("cluster_id").alias("kept_sbrn"))


def moved_rows(rows: DataFrame, table: str, numbers: DataFrame) -> DataFrame:
    """The rows of ``numbers`` under their kept roll number, with ``former_sbrn`` and ``stays``.

    Of rows that then have the same key one stays: the newest, then the one with
    the smallest former roll number, then the one with the smallest id.  Rows that
    meet are as many as a person has roll numbers.
    """
    key = [c for c in SPECS[table].key if c != "sbrn"]
    order = [F.desc_nulls_last("last_updated"), F.col("former_sbrn"), *([F.col("id")] if "id" in rows.columns else [])]
    moved = rows.withColumnRenamed("sbrn", "former_sbrn").join(numbers.withColumnRenamed("sbrn", "former_sbrn"), "former_sbrn")
    first = F.row_number().over(Window.partitionBy("kept_sbrn", *key).orderBy(*order)) == 1
    return moved.withColumn("stays", first).select(F.col("kept_sbrn").alias("sbrn"), *[c for c in rows.columns if c != "sbrn"],
                                                   "former_sbrn", "stays")


def merge_duplicates(students: DataFrame, registrations: DataFrame, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Give every person one roll number, in ``students`` and in the ``tables`` that refer to it.

    Returns the new tables, the ``dropped_rows`` that lost their place to another row with the same key, and ``merged_numbers``:
    for each retired roll number the one kept, and how many of its rows were moved and dropped.
    """
    numbers = saved(kept_numbers(students, registrations), "kept-numbers")
    retired = numbers.where("sbrn <> kept_sbrn")
    out = {"students": students.join(retired, "sbrn", "left_anti").select(*students.columns)}
    counts = dropped = None
    for name, rows in tables.items():
        moved = saved(moved_rows(rows, name, numbers), f"moved-{name}")
        out[name] = rows.join(numbers, "sbrn", "left_anti").select(*rows.columns).unionByName(moved.where("stays").select(*rows.columns))
        count = moved.groupBy("former_sbrn").agg(F.count_if("stays").alias("moved"), F.count_if(~F.col("stays")).alias("dropped"))
        lost = moved.where("not stays").select(F.lit(name).alias("table_name"), "former_sbrn", json_record(rows).alias("record"))
        counts = count if counts is None else counts.unionByName(count)
        dropped = lost if dropped is None else dropped.unionByName(lost)
    totals = counts.groupBy(F.col("former_sbrn").alias("sbrn")).agg(F.sum("moved").alias("moved"), F.sum("dropped").alias("dropped"))
    out["dropped_rows"] = dropped
    out["merged_numbers"] = retired.join(totals, "sbrn", "left").select(
        "sbrn", "kept_sbrn", F.coalesce("moved", F.lit(0)).alias("moved"), F.coalesce("dropped", F.lit(0)).alias("dropped"))
    return out


def form_status(students: DataFrame, forms: DataFrame) -> DataFrame:
    """The forms with ``status``: what becomes of each enrolment form.

    invalid without a roll number; known if the roll number is a stored student's; held if an identifier on any of its forms also
    belongs to another roll number; repeat if an earlier form has the same roll number; else enrolled.
    """
    owners = identifier_edges(students.select(*IDENTITY).unionByName(forms.select(*IDENTITY)))
    shared = owners.groupBy("ident").agg(F.min("sbrn").alias("one"), F.max("sbrn").alias("other")).where("one <> other")
    held = owners.join(shared, "ident", "left_semi").select("sbrn").distinct().withColumn("held", F.lit(True))
    first = forms.groupBy("sbrn").agg(F.min(F.struct("registered_at", "registration_id")).alias("first"))
    known = students.select("sbrn").distinct().withColumn("known", F.lit(True))
    status = (F.when(F.col("sbrn") == "", "invalid").when(F.col("known"), "known").when(F.col("held"), "held")
              .when(F.col("first.registration_id") != F.col("registration_id"), "repeat").otherwise("enrolled"))
    return forms.join(known, "sbrn", "left").join(held, "sbrn", "left").join(first, "sbrn", "left")\
        .select(*forms.columns, status.alias("status"))


def enrol(students: DataFrame, forms: DataFrame, now=None) -> dict[str, DataFrame]:
    """Add a student for each form that can be enrolled.

    Returns the new students table, the status of every form, and a quarantine of the forms held back with the reason.  New rows
    pass the same checks as any other row of the table; one that breaks a rule is held back too.
    """
    judged = form_status(students, forms)
    new = judged.where("status = 'enrolled'").select(*IDENTITY, "name", session_year_from_sbrn(F.col("sbrn"), F.lit(None)).alias("session_year"))
    rows, broken = conform_rows(new, SPECS["students"], now, students)
    broken = broken.select("sbrn", "rule")
    reason = F.when(F.col("status").isin("held", "invalid"), F.col("status"))
    held_back = judged.join(broken, "sbrn", "left").withColumn(
        "reason", F.coalesce(reason, F.when(F.col("status") == "enrolled", F.col("rule")))).where("reason is not null")
    return {"students": students.unionByName(rows.select(*[c for c in students.columns if c in rows.columns]), allowMissingColumns=True),
            "forms": judged.select("registration_id", "sbrn", "status"), "held_back": held_back.select(*forms.columns, "reason")}
