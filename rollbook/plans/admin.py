"""Schema, delete, reset and legacy-load jobs requested by desktop clients."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.operators import admin as AD
from rollbook.operators import erasure as ER
from rollbook.operators import schema as SC
from rollbook.sources.scratch import saved
from rollbook.sources.sink import commit, committed
from rollbook.sources.tables import SPECS, STORED_TABLES, Snapshot, read_table


def sync_schema(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Columns created or added by client schema descriptions, in the order applied.

    The widened schema of every table is recorded in ``out_dir``; ``recorded_schemas`` reads it back for ``Snapshot``.
    """
    changes, rejected = SC.evolve_schema(spark, Snapshot(spark, base_dir)("sync_uploads"))
    changes = saved(changes.coalesce(1), "schema-changes")  # as many rows as columns; one file keeps their order
    stored = {n: read_table(spark, base_dir, n).schema for n in (*STORED_TABLES, *SC.LOG_COLUMNS)}
    schemas = SC.table_schemas({n: spec.schema for n, spec in SPECS.items()} | stored, changes)
    recorded = spark.createDataFrame([(n, s.json()) for n, s in schemas.items()], "table_name string, schema string")
    commit({"schema_changes": changes, "schema_changes__rejected": rejected, "table_schemas": recorded}, out_dir)
    return changes


def recorded_schemas(spark: SparkSession, root: str) -> dict[str, StructType]:
    """The schema of every table as ``sync_schema`` last recorded it under ``root``."""
    return {r["table_name"]: StructType.fromJson(json.loads(r["schema"])) for r in committed(spark, root)["table_schemas"].collect()}


def delete_students(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Outcome of every delete request, deleted or not_found, once the students table is written without the deleted."""
    t = Snapshot(spark, base_dir)
    outcomes, left = AD.delete_students(t("students"), t("sync_uploads"))
    return commit({"students": left, "delete_requests": outcomes}, out_dir)["delete_requests"]


def erase_students(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows erased from each table and log for every student whose deletion was requested, once all of them are written."""
    tables = {n: read_table(spark, base_dir, n) for n in (*ER.BY_ROLL_NUMBER, "attendance_sheets", "sync_uploads")}
    return commit(ER.erase(tables, saved(ER.requested(tables["sync_uploads"]), "erased-students")), out_dir)["erased"]


def reset_timetable(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The timetable left after the desktop reset requests, as written."""
    t = Snapshot(spark, base_dir)
    return commit({"timetable_slots": AD.reset_timetable(t("timetable_slots"), t("sync_uploads"))}, out_dir)["timetable_slots"]


def reset_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every stored table except the login table empty; row counts before and after.

    The emptied tables keep their full schemas; generated ids restart from 1
    because new ids follow the table's current maximum.
    """
    t = Snapshot(spark, base_dir)
    emptied = commit({n: t(n).limit(0) for n in STORED_TABLES}, out_dir)
    counts = [table.agg(F.lit(n).alias("table_name"), *[(F.count(F.lit(1)) if when == state else F.lit(0).cast("long")).alias(when)
                                                        for when in ("rows_before", "rows_after")])
              for n in STORED_TABLES for state, table in (("rows_before", t(n)), ("rows_after", emptied[n]))]
    return reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(
        F.sum("rows_before").alias("rows_before"), F.sum("rows_after").alias("rows_after"))


def migrate_legacy_students(spark: SparkSession, base_dir: str, now=None, out_dir: str | None = None) -> DataFrame:
    """Legacy desktop students inserted into the central table (new roll numbers only), once it is written."""
    t = Snapshot(spark, base_dir)
    inserted, read = AD.legacy_students(t("students"), t("sync_uploads"))
    return commit({"students": AD.append_students(t("students"), inserted, now), "inserted": inserted, "read": read},
                  out_dir)["inserted"]


def migrate_legacy_subjects(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Legacy desktop subjects inserted into the catalogue, one row per mapped semester, once it is written."""
    t = Snapshot(spark, base_dir)
    inserted, attempted = AD.legacy_subjects(t("subjects"), t("sync_uploads"))
    subjects = t("subjects").unionByName(inserted, allowMissingColumns=True)
    return commit({"subjects": subjects, "inserted": inserted, "attempted": attempted}, out_dir)["inserted"]


def backfill_session_year(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Old and new session year of every student whose session year is blank, once the filled table is written."""
    from rollbook.operators.roster import backfill_session_year as fill

    changes, students = fill(Snapshot(spark, base_dir)("students"))
    return commit({"students": students, "changes": changes}, out_dir)["changes"]


def repair_students_schema(old_students: DataFrame, now=None, out_dir: str | None = None) -> DataFrame:
    """An old students snapshot written under the current schema, with defaults for missing columns."""
    return commit({"students": SC.backfill_columns(old_students, SPECS["students"], now)}, out_dir)["students"]
