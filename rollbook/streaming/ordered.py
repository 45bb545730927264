"""All upload routes as one continuous job that keeps every table as if uploads had come one by one, in order.

Uploads can arrive late, in parts or twice.  A micro-batch therefore starts
from the last version of the tables that none of its uploads precedes, and
applies everything received since then once more, in order.  While uploads
arrive in order that is the last version, and only new uploads are read.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollbook.operators import ordered as O
from rollbook.operators.schema import evolve_schema
from rollbook.session import scratch_dir
from rollbook.sources.scratch import saved
from rollbook.sources.tables import SPECS, STORED_TABLES, Snapshot, TableSpec, empty_table, with_added_columns
from rollbook.sources.versions import VersionedTables
from rollbook.streaming.replay import with_earlier
from rollbook.streaming.runner import file_stream, run_versioned_stream

TABLES = (*STORED_TABLES, "rooms", "departments", "faculty_subject_map", "activity_attendance")
MAX_FILES = 64
REJECTED = "upload_id long, table_name string, reason string"
ADDED = "upload_id long, table_name string, column_name string, column_type string"


def start_version(progress: list[tuple[int, int, int]], lowest: int) -> int | None:
    """The last version that holds no upload from ``lowest`` on and misses none before it; None is the start.

    ``progress`` has (version, its lowest upload, the highest received by then) of every micro-batch, in order.
    """
    for version, first, last in reversed(progress):
        if last < lowest:
            return version
        lowest = min(lowest, first)
    return None


def _specs(snapshot: Snapshot, added: list) -> dict[str, tuple[TableSpec, dict[str, int]]]:
    """Every table's spec with the columns that clients have added, and the upload that added each."""
    specs = {n: (with_added_columns(SPECS[n], snapshot(n)) if n in STORED_TABLES else SPECS[n], {}) for n in TABLES}
    for upload, table, column, kind in sorted(added):
        if table in specs and column.lower() not in map(str.lower, specs[table][0].names):
            spec, by = specs[table]
            specs[table] = (replace(spec, columns=(*spec.columns, (column, T.DataType.fromDDL(kind)))), by | {column: upload})
    return specs


def stream_ordered_uploads(spark: SparkSession, base_dir: str, state_root: str | None = None, source_dir: str | None = None,
                           max_files: int = MAX_FILES, now=None) -> VersionedTables:
    """Apply uploads of every route in upload order; the tables are kept as (key, record).

    All tables that a micro-batch changes are written as one version.  The
    table ``rejected`` holds refused uploads with the reason, and
    ``added_columns`` the columns that schema uploads gave to each table.
    """
    snapshot = Snapshot(spark, base_dir)
    start = {n: O.keyed_rows(snapshot(n) if n in STORED_TABLES else empty_table(spark, SPECS[n]), SPECS[n]) for n in TABLES}
    state = VersionedTables(spark, state_root or scratch_dir(spark, "ordered-uploads"), start | {
        "rejected": spark.createDataFrame([], REJECTED), "added_columns": spark.createDataFrame([], ADDED)})
    source = file_stream(spark, source_dir or base_dir, "sync_uploads", snapshot("sync_uploads").schema, max_files)

    def apply(batch: DataFrame, batch_id: int) -> None:
        lowest, highest = batch.agg(F.min("upload_id"), F.max("upload_id")).first()
        progress = state.side("progress")  # one row for each micro-batch
        done = [] if progress is None else sorted(tuple(r) for r in progress.collect())
        version = start_version(done, lowest)
        applied = {r[0]: r[2] for r in done}.get(version)
        received = with_earlier(batch, state.side("received"))
        uploads = received if applied is None else received.where(F.col("upload_id") > applied)

        def before(name: str) -> DataFrame:
            return state.initial[name] if version is None else state.table(name, version)

        schema_changes, bad_schemas = evolve_schema(spark, received)
        schema_changes = saved(schema_changes.select("upload_id", "table_name", "column_name", "column_type"), "added-columns")
        tables, rejected = _apply_uploads(uploads, received, before, _specs(snapshot, schema_changes.collect()), now)
        refused = bad_schemas.select("upload_id", F.lit(None).cast("string").alias("table_name"), "reason")
        tables["rejected"] = before("rejected").unionByName(rejected.unionByName(refused)).distinct()
        tables["added_columns"] = schema_changes
        if done and version != done[-1][0]:  # tables that only later versions had changed return to what they were
            tables = {n: before(n) for n in TABLES} | tables
        state.commit(batch_id, tables, {"received": batch, "progress": spark.createDataFrame(
            [(batch_id, lowest, max([highest, *(r[2] for r in done)]))], "version long, lowest long, highest long")})

    run_versioned_stream(source, state, apply)
    return state


def _apply_uploads(uploads: DataFrame, received: DataFrame, before, specs: dict, now) -> tuple[dict[str, DataFrame], DataFrame]:
    """(tables that the uploads change, rejected uploads); ``before`` gives a table as it was before them."""
    changes, rejected = O.typed_changes(uploads, now)
    changes = changes.unionByName(O.request_changes(uploads, now)).unionByName(O.legacy_subject_changes(uploads, received))
    names = before("departments").select(F.get_json_object("record", "$.name").alias("name"))
    generic = uploads.where("route = 'universal'").select("table_name").distinct()
    for name in sorted(r[0] for r in generic.where(F.col("table_name").isin(*TABLES)).collect()):
        more, refused = O.generic_changes(uploads, *specs[name], names, now)
        changes, rejected = changes.unionByName(more), rejected.unionByName(refused)
    no_table = uploads.where((F.col("route") == "universal") & ~F.col("table_name").isin(*TABLES))
    rejected = rejected.unionByName(no_table.select("upload_id", "table_name", F.lit("table_not_allowed").alias("reason")).distinct())

    changes = saved(changes, "row-changes")
    slots = (changes.where("table_name = 'timetable_slots'").select("key", "upload_id")
             .unionByName(before("timetable_slots").select("key", F.lit(O.STORED).cast("long").alias("upload_id"))))
    changes = changes.unionByName(saved(O.reset_changes(uploads, slots), "resets"))
    periods = saved(_changed_rows(changes.where("table_name <> 'subjects'"), before), "row-periods")

    slot_periods = periods.where("table_name = 'timetable_slots'")
    others = _others("timetable_slots", before, changes).select(
        F.lit(O.STORED).cast("long").alias("since"), F.lit(None).cast("long").alias("until"), "record")
    timetables = (uploads.where("route = 'timetable'").select("upload_id").distinct()
                  .join(rejected.where("table_name = 'timetable_slots'"), "upload_id", "left_anti"))
    derived = O.derived_subject_changes(slot_periods.select("since", "until", "record").unionByName(others), timetables)
    subjects = saved(changes.where("table_name = 'subjects'").unionByName(derived), "subject-changes")
    rows = periods.unionByName(saved(_changed_rows(subjects, before), "subject-periods")).where("until is null")

    changes = changes.where("table_name <> 'subjects'").unionByName(subjects)
    touched = {r[0] for r in changes.select("table_name").distinct().collect()}
    return {n: _others(n, before, changes).unionByName(rows.where(F.col("table_name") == n).select("key", "record"))
            for n in touched}, rejected


def _keys(changes: DataFrame, name: str) -> DataFrame:
    return changes.where(F.col("table_name") == name).select("key").distinct()


def _others(name: str, before, changes: DataFrame) -> DataFrame:
    """Rows of a table that no change names."""
    return before(name).join(_keys(changes, name), "key", "left_anti")


def _changed_rows(changes: DataFrame, before) -> DataFrame:
    names = sorted(r[0] for r in changes.select("table_name").distinct().collect())
    stored = [before(n).join(_keys(changes, n), "key", "left_semi").withColumn("table_name", F.lit(n)) for n in names]
    none = changes.limit(0).select("key", "record", "table_name")
    return O.row_periods(reduce(DataFrame.unionByName, stored, none), changes)


def table_rows(state: VersionedTables, snapshot: Snapshot, hidden: dict[str, tuple] | None = None) -> DataFrame:
    """Every row of every table as (table_name, record), added columns included; ``hidden`` names columns to leave out."""
    added = [tuple(r) for r in state.table("added_columns").collect()]  # one row for each column
    out = []
    for name, (spec, _) in _specs(snapshot, added).items():
        columns = [(c, t) for c, t in spec.columns if c not in (hidden or {}).get(name, ())]
        # Dates, times and bytes are text in a record.
        schema = T.StructType([T.StructField(c, t if isinstance(t, (T.IntegerType, T.LongType, T.DoubleType)) else T.StringType())
                               for c, t in columns])
        record = F.to_json(F.from_json("record", schema), {"ignoreNullFields": "false"})
        out.append(state.table(name).select(F.lit(name).alias("table_name"), record.alias("record")))
    return reduce(DataFrame.unionByName, out)
