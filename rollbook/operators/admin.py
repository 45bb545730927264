"""Deletes, resets and legacy loads requested by desktop clients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions import jsonvals as J
from rollbook.functions.text import fold_ci
from rollbook.operators.merge import insert_if_absent, with_order
from rollbook.sources.tables import SPECS, conform
from rollbook.sources.uploads import route_records


def delete_students(students: DataFrame, uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hard-delete students named by delete requests (exact roll number).

    Returns (outcomes, new_students).  A request is ``deleted`` when its roll
    number is stored and no earlier request deleted it; otherwise
    ``not_found`` (also for a null or invalid payload).  No tombstone is
    kept and attendance or result rows are not touched.
    """
    req = (route_records(uploads, "delete_student")
           .select("upload_id", "seq", F.when(F.col("valid"), J.text(F.col("v"), "sbrn")).alias("sbrn"))
           .distinct())
    first = (req.where(F.col("sbrn").isNotNull()).groupBy("sbrn")
             .agg(F.min(F.struct("upload_id", "seq")).alias("f"))
             .join(students.select("sbrn"), "sbrn", "left_semi")
             .select(F.col("f.upload_id").alias("upload_id"), F.col("f.seq").alias("seq"), F.lit(True).alias("_del")))
    out = req.join(first, ["upload_id", "seq"], "left").select(
        "upload_id", "seq", "sbrn",
        F.when(F.col("_del"), F.lit("deleted")).otherwise(F.lit("not_found")).alias("status"))
    deleted = out.where(F.col("status") == "deleted").select("sbrn")
    return out, students.join(deleted, "sbrn", "left_anti")


def reset_timetable(slots: DataFrame, uploads: DataFrame) -> DataFrame:
    """Slots left after deleting every class year a reset request names.

    Department and semester match lower-cased without trimming; a NULL field
    matches nothing.
    """
    req = (route_records(uploads, "reset_timetable").where("valid")
           .select(F.lower(J.text(F.col("v"), "department")).alias("_d"),
                   F.lower(J.text(F.col("v"), "semester")).alias("_s"))
           .where(F.col("_d").isNotNull() & F.col("_s").isNotNull()).distinct())
    s = slots.withColumns({"_d": fold_ci("department"), "_s": fold_ci("semester")})
    return s.join(req, ["_d", "_s"], "left_anti").drop("_d", "_s")


def legacy_students(students: DataFrame, uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Old desktop student records inserted when their roll number is new.

    Returns (inserted, records_read).  Stored rows are never changed; among
    repeated new roll numbers the first record wins.
    """
    rows = route_records(uploads, "legacy", ("legacy_students",)).where("valid")
    v = F.col("v")
    recs = rows.select("upload_id", "seq", *[J.text(v, c).alias(c) for c in
                                             ("sbrn", "name", "department", "semester", "section")]).distinct()
    recs = recs.where(F.col("sbrn").isNotNull())
    new = insert_if_absent(students, with_order(recs, 1, "upload_id", "seq"), ["sbrn"],
                           ["name", "department", "semester", "section"])
    read = recs.agg(F.count(F.lit(1)).alias("records_read"))
    return new.select("sbrn", "name", "department", "semester", "section"), read


def append_students(students: DataFrame, inserted: DataFrame, now=None) -> DataFrame:
    """Students table with new rows appended, other columns taking their defaults."""
    from rollbook.sources.tables import default_value
    from rollbook.sources.uploads import now_col

    spec = SPECS["students"]
    n = now_col(now)
    filled = inserted.select(*[F.col(c) if c in inserted.columns else default_value(spec, c, n).alias(c)
                               for c in spec.names])
    return conform(students, spec).unionByName(filled, allowMissingColumns=True)


def legacy_subjects(subjects: DataFrame, uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Old desktop subjects expanded to one row per mapped semester, inserted if absent.

    Each subject record yields one candidate per semester-map record with the
    same exact subject_id; unmapped subjects yield none.  A candidate is
    inserted when (subject_id, semester, department) matches no stored
    subject and no earlier candidate.  Returns (inserted, candidates_attempted).

    Candidates are ordered by subject record, then map record, so the first
    candidate of a (subject_id, semester, department) pairs the first subject
    record of (subject_id, department) with any map record of (subject_id,
    semester).  Both sides are therefore reduced to one row per such pair
    before the join, and the attempted count is a product of per-id counts,
    so no record-by-record pairs are materialised.
    """
    v = F.col("v")
    subj = (route_records(uploads, "legacy", ("legacy_subjects",)).where("valid")
            .select("upload_id", "seq",
                    *[J.text(v, c).alias(c) for c in ("subject_id", "subject_name", "department", "type")]))
    smap = (route_records(uploads, "legacy", ("legacy_subject_semesters",)).where("valid")
            .select("upload_id", "seq", J.text(v, "subject_id").alias("subject_id"),
                    J.text(v, "semester").alias("semester")))
    first_subject = (subj.groupBy("subject_id", "department")
                     .agg(F.min(F.struct("upload_id", "seq", "subject_name", "type")).alias("f"))
                     .select("subject_id", "department", F.col("f.subject_name").alias("subject_name"),
                             F.col("f.type").alias("type")))
    semesters = smap.select("subject_id", "semester").distinct()
    key = ["subject_id", "semester", "department"]
    first = first_subject.join(semesters, "subject_id")
    new = first.join(subjects.select(*key), key, "left_anti")
    n_subj = subj.select("upload_id", "seq", "subject_id").distinct().groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("_ns"))
    n_map = smap.select("upload_id", "seq", "subject_id").distinct().groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("_nm"))
    attempted = n_subj.join(n_map, "subject_id").agg(
        F.coalesce(F.sum(F.col("_ns") * F.col("_nm")), F.lit(0)).cast("long").alias("candidates_attempted"))
    return new.select("subject_id", "subject_name", "department", "semester", "type"), attempted
