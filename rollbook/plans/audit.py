"""Monitoring, audit and data-quality jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators import audit as AU
from rollbook.operators import reports as R
from rollbook.operators import sync as S
from rollbook.operators import timetable as TT
from rollbook.session import scratch_dir
from rollbook.sources.events import append_events
from rollbook.sources.sink import commit
from rollbook.sources.tables import STORED_TABLES, Snapshot


def upload_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return AU.upload_audit(Snapshot(spark, base_dir)("sync_uploads"))


def table_update_events(spark: SparkSession, base_dir: str, events_dir: str | None = None) -> DataFrame:
    """Events of every committed write: attendance uploads, saved sheets, timetable,
    student uploads that kept a record, and generic uploads.

    They are added to the event table in ``events_dir``, which
    ``rollbook.sources.events.event_stream`` follows."""
    from rollbook.operators.generic import upload_summary
    from rollbook.plans.attendance import mark_attendance_result

    t = Snapshot(spark, base_dir)
    att = S.sync_attendance(t("attendance_daily"), t("attendance_changes"))
    sheets = mark_attendance_result(spark, base_dir).events
    tt = S.sync_timetable(t("timetable_slots"), t("subjects"), t("sync_uploads"))
    st = S.sync_students(t("students"), t("sync_uploads"))
    uni = upload_summary(t("sync_uploads")).where(F.col("status") == "applied").select("upload_id", "table_name")
    return append_events(AU.table_update_events(att, sheets, tt, st, uni), events_dir or f"{scratch_dir(spark, 'events')}/events")


def rejected_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every upload a sync job rejects, across routes, with the reason."""
    from rollbook.operators.generic import upload_summary
    from rollbook.operators.schema import evolve_schema

    t = Snapshot(spark, base_dir)
    up = t("sync_uploads")

    def tag(df, source, route, table):
        return df.select(F.lit(source).alias("source"), F.lit(route).alias("route"),
                         F.lit(table).cast("string").alias("table_name"),
                         F.col("upload_id").cast("long").alias("upload_id"), "reason")

    parts = [
        tag(S.attendance_rejections(t("attendance_changes")), "attendance_changes", None, "attendance_daily"),
        tag(S.student_records(up)[1], "sync_uploads", "students", "students"),
        tag(S.sync_faculty(t("faculty"), up).rejected, "sync_uploads", "faculty", "faculty"),
        tag(S.timetable_records(up)[1], "sync_uploads", "timetable", "timetable_slots"),
        tag(S.sync_result_subjects(t("result_subjects"), up).rejected, "sync_uploads", "result_subjects",
            "result_subjects"),
        tag(S.sync_results_semester(t("results_semester"), up).rejected, "sync_uploads", "results_semester",
            "results_semester"),
        tag(S.sync_multi_table(t("results_semester"), t("result_subjects"), up).rejected, "sync_uploads", "multi",
            None),
        tag(evolve_schema(spark, up)[1], "sync_uploads", "schema", None),
    ]
    uni = upload_summary(up).where(F.col("status") == "rejected").select(
        F.lit("sync_uploads").alias("source"), F.lit("universal").alias("route"), "table_name",
        F.col("upload_id").cast("long").alias("upload_id"), "reason")
    out = uni
    for p in parts:
        out = out.unionByName(p)
    return out


def change_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Snapshot(spark, base_dir)
    return AU.change_outcomes(t("attendance_daily"), t("attendance_changes"))


def attendance_as_of(spark: SparkSession, base_dir: str, at=_dt.datetime(2024, 10, 15)) -> DataFrame:
    """Daily attendance as it stood at ``at``: the snapshot plus uploads received by then."""
    t = Snapshot(spark, base_dir)
    changes = t("attendance_changes").where(F.col("received_at") <= F.lit(at).cast("timestamp_ntz"))
    return S.sync_attendance(t("attendance_daily"), changes).table


def student_change_history(spark: SparkSession, base_dir: str, now=None) -> DataFrame:
    t = Snapshot(spark, base_dir)
    return AU.student_history(t("students"), t("sync_uploads"), now)


def case_variant_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Snapshot(spark, base_dir)
    return R.case_variant_keys({n: t(n) for n in R.VARIANT_KEYS})


def validate_tables_result(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    t = Snapshot(spark, base_dir)
    return R.validate_tables({n: t(n) for n in STORED_TABLES})


def validate_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Violations per table and rule, written together with a quarantine of the violating rows."""
    counts, quarantine = validate_tables_result(spark, base_dir)
    return commit({"violations": counts, "quarantine": quarantine}, out_dir)["violations"]


def faculty_timetable_clashes(spark: SparkSession, base_dir: str) -> DataFrame:
    return TT.faculty_clashes(Snapshot(spark, base_dir)("timetable_slots"))


def room_clashes(spark: SparkSession, base_dir: str) -> DataFrame:
    return TT.room_clashes(Snapshot(spark, base_dir)("timetable_slots"))


def faculty_weekly_load(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Snapshot(spark, base_dir)
    return TT.faculty_weekly_load(t("timetable_slots"), t("faculty"))


def timetable_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Snapshot(spark, base_dir)
    return TT.timetable_coverage(t("timetable_slots"), t("subjects"))


def result_subject_pass_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.result_subject_pass_rates(Snapshot(spark, base_dir)("result_subjects"))


def semester_result_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Snapshot(spark, base_dir)
    return R.semester_result_summary(t("results_semester"), t("students"))
