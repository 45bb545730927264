"""Every kind of upload as one ordered log of changes to single rows, applied key by key.

Uploads of different routes meet in the same rows: a student is uploaded,
deleted, loaded again from old records and changed by a generic upload, and
the outcome depends on their order.  So each record becomes a row change: the
table and key it writes, its place in the order, the rule by which it applies
and its values as JSON.  All changes of a key are then applied in order, next
to the stored row.  Rows that no upload names are not read by this step.

Rules:

* ``absent``     inserts, and leaves an existing row alone
* ``last``       always overwrites ``columns``
* ``status``     like ``last``, for generic student records, whose academic status depends on the row before
* ``newer``      overwrites when (version, status priority) is higher than the row's
* ``not_older``  overwrites when the version is at least the row's
* ``delete``     removes the row

Of the changes that one upload makes to a key by one rule at most two matter,
the first (it may insert) and the one that wins, so the others go before the
shuffle.  What is left of a key is read as a sorted stream with one row in
memory, however many uploads name it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions import jsonvals as J
from rollbook.operators import sync as S
from rollbook.operators.feeds import json_record
from rollbook.operators.generic import generic_records
from rollbook.operators.merge import drop_rejected, rejected_uploads
from rollbook.operators.scan import prefix_max, range_split
from rollbook.sources.scratch import saved
from rollbook.sources.tables import SPECS, TableSpec, conform, default_value, named
from rollbook.sources.uploads import now_col, route_records

CHANGE = ("table_name string, key string, upload_id long, seq long, rule string, version int, priority int, "
          "columns array<string>, record string")
CHANGE_COLUMNS = [c.split()[0] for c in CHANGE.split(", ")]
# A state that a row had: from one upload on, up to another one (NULL: still).
PERIOD = "table_name string, key string, since long, until long, record string"
STORED = -1  # stands for the upload of rows that were stored before all uploads
AFTER_RECORDS = 2**31  # the place in an upload of what follows from all of its records

# Slots have no key that clients know, except the place in the timetable.
NATURAL_KEY = {"timetable_slots": S.SLOT_KEY}


def row_key(spec: TableSpec) -> Column:
    """The key of a table's row as text."""
    return F.to_json(F.struct(*[named(k) for k in NATURAL_KEY.get(spec.name, spec.key)]), {"ignoreNullFields": "false"})


def _changes(rows: DataFrame, table: str, rule: str | Column, columns: Sequence[str] | Column, key: Column | None = None) -> DataFrame:
    spec = SPECS[table]
    written = [c for c in rows.columns if c not in ("upload_id", "seq", "_cols")]

    def guard(column: str) -> Column:
        return (F.col(column) if column in written else F.lit(None)).cast("int")

    return rows.select(
        F.lit(table).alias("table_name"), (row_key(spec) if key is None else key).alias("key"), F.col("upload_id").cast("long"),
        F.col("seq").cast("long"), (F.lit(rule) if isinstance(rule, str) else rule).alias("rule"), guard("version").alias("version"),
        guard("status_priority").alias("priority"),
        (columns if isinstance(columns, Column) else F.lit(list(columns)).cast("array<string>")).alias("columns"),
        json_record(rows, written).alias("record"))


def _deletes(keys: DataFrame, table: str) -> DataFrame:
    """``keys`` has key, upload_id and seq."""
    return keys.select(F.lit(table).alias("table_name"), "key", F.col("upload_id").cast("long"), F.col("seq").cast("long"),
                       F.lit("delete").alias("rule"), *[F.lit(None).cast(t).alias(n) for n, t in
                                                        (("version", "int"), ("priority", "int"), ("columns", "array<string>"),
                                                         ("record", "string"))])


def typed_changes(uploads: DataFrame, now=None) -> tuple[DataFrame, DataFrame]:
    """Changes by the routes for students, faculty, timetables and results, and the uploads they reject."""
    students, bad_students = S.student_records(uploads, now)
    faculty, bad_faculty = S.faculty_records(uploads)
    slots, bad_slots = S.timetable_records(uploads, now)
    marks, bad_marks = S.subject_result_records(uploads)
    terms, bad_terms = S.semester_result_records(uploads)
    both_terms, both_marks, bad_both = S.multi_table_records(uploads)
    student_columns = [c for c in SPECS["students"].names if c not in ("sbrn", "sync_id", "status_locked", "sync_pending")]
    result = ["upload_id", "seq"]
    changes = [
        _changes(students.where("version >= 0"), "students", "newer", student_columns),
        _changes(faculty, "faculty", "not_older", SPECS["faculty"].names),
        _changes(slots.withColumn("sync_pending", F.lit(0)), "timetable_slots", "not_older",
                 [c for c in S.SLOT_FIELDS if c not in S.SLOT_KEY]),
        _changes(marks.select(*result, *SPECS["result_subjects"].names), "result_subjects", "last", S.SUBJECT_RESULT_VALUES),
        _changes(terms.select(*result, *SPECS["results_semester"].names), "results_semester", "last", S.SEMESTER_RESULT_VALUES),
        _changes(both_marks.select(*result, *SPECS["result_subjects"].names), "result_subjects", "last",
                 [*S.SUBJECT_RESULT_VALUES, "version"]),
        _changes(both_terms.select(*result, *SPECS["results_semester"].names), "results_semester", "last",
                 [*S.SEMESTER_RESULT_VALUES, "version"])]
    rejected = [r.select("upload_id", F.lit(t).alias("table_name"), "reason") for r, t in (
        (bad_students, "students"), (bad_faculty, "faculty"), (bad_slots, "timetable_slots"), (bad_marks, "result_subjects"),
        (bad_terms, "results_semester"), (bad_both, "results_semester"), (bad_both, "result_subjects"))]
    return reduce(DataFrame.unionByName, changes), reduce(DataFrame.unionByName, rejected)


def request_changes(uploads: DataFrame, now=None) -> DataFrame:
    """Deletes of students on request, and students from old desktop records, which never replace a row."""
    v, spec = F.col("v"), SPECS["students"]
    gone = (route_records(uploads, "delete_student").where("valid").withColumn("sbrn", J.text(v, "sbrn")).where("sbrn is not null")
            .select(row_key(spec).alias("key"), "upload_id", "seq"))
    old = route_records(uploads, "legacy", ("legacy_students",)).where("valid").select(
        "upload_id", "seq", *[(J.text(v, c) if c in ("sbrn", "name", "department", "semester", "section")
                               else default_value(spec, c, now_col(now))).alias(c) for c in spec.names]).where("sbrn is not null")
    return _deletes(gone, "students").unionByName(_changes(old, "students", "absent", []))


def legacy_subject_changes(uploads: DataFrame, received: DataFrame) -> DataFrame:
    """Subjects from old desktop records, one for each semester that a map record received by then gives them.

    ``received`` holds the map records of earlier uploads too.
    """
    v = F.col("v")
    subjects = (route_records(uploads, "legacy", ("legacy_subjects",)).where("valid")
                .select("upload_id", "seq", *[J.text(v, c).alias(c) for c in ("subject_id", "subject_name", "department", "type")])
                .dropna(subset=["subject_id", "subject_name", "department"])
                .groupBy("upload_id", "subject_id", "department").agg(F.min(F.struct("seq", "subject_name", "type")).alias("_first"))
                .select("upload_id", "_first.*", "subject_id", "department"))
    maps = (route_records(received, "legacy", ("legacy_subject_semesters",)).where("valid")
            .select(J.text(v, "subject_id").alias("subject_id"), J.text(v, "semester").alias("semester"), "upload_id")
            .groupBy("subject_id", "semester").agg(F.min("upload_id").alias("_mapped")))
    rows = subjects.join(maps, "subject_id").where("_mapped <= upload_id and semester is not null")
    return _changes(rows.drop("_mapped"), "subjects", "absent", [])


def reject_taken_names(records: DataFrame, taken: DataFrame) -> DataFrame:
    """Uploads that would store a department name twice.

    An upload that is itself rejected takes no name, so whether one is depends
    on those before it.  Each pass accepts all uploads that are the first to
    want each of their names, then rejects the others that want one of these.
    """
    wanted = records.where("id is null and name is not null").select("upload_id", "seq", "name").distinct()
    twice = wanted.groupBy("upload_id", "name").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("upload_id").distinct()
    open_, taken = saved(drop_rejected(wanted, twice).select("upload_id", "name"), "names"), taken.select("name")
    rejected = twice
    while True:
        refused = open_.join(taken, "name", "left_semi").select("upload_id").distinct()
        rejected = saved(rejected.unionByName(refused), "names-refused")
        open_ = saved(drop_rejected(open_, refused), "names")
        if open_.isEmpty():
            return rejected.distinct().withColumn("reason", F.lit("duplicate_name"))
        first = open_.groupBy("name").agg(F.min("upload_id").alias("_first"))
        waiting = open_.join(first, "name").where("upload_id > _first").select("upload_id").distinct()
        accepted = drop_rejected(open_, waiting)
        taken = saved(accepted.select("name"), "names-taken")
        open_ = open_.join(accepted.select("upload_id").distinct(), "upload_id", "left_anti")


def generic_changes(uploads: DataFrame, spec: TableSpec, added_by: dict[str, int], departments: DataFrame,
                    now=None) -> tuple[DataFrame, DataFrame]:
    """Changes by the generic route to one table, and the uploads it rejects.

    A record without a generated id is a new row.  ``departments`` holds the
    names in use.  A timetable record writes the slot at its place in the
    timetable, whatever id it gives.
    """
    recs, rejected = generic_records(uploads, spec, added_by)
    missing = reduce(lambda a, b: a | b, [named(c).isNull() for c in spec.required], F.lit(False))
    rejected = rejected.unionByName(rejected_uploads(recs, missing, F.lit("missing_value")))
    if spec.name == "departments":
        rejected = rejected.unionByName(reject_taken_names(drop_rejected(recs, rejected), departments))
    recs = drop_rejected(recs, rejected)
    clock = now_col(now)
    rows = recs.select("upload_id", "seq", "_cols", *[
        F.when(F.array_contains("_cols", n), named(n)).otherwise(default_value(spec, n, clock)).alias(n) for n in spec.names])
    key, rule = row_key(spec), F.lit("last")
    if spec.generated and spec.name not in NATURAL_KEY:
        key = F.when(named(spec.generated).isNull(), F.to_json(F.struct("upload_id", "seq"))).otherwise(key)
    if spec.name == "students":
        rule = F.when(F.col("sbrn") == "", "last").otherwise("status")
    return (_changes(rows, spec.name, rule, F.col("_cols"), key),
            rejected.select("upload_id", F.lit(spec.name).alias("table_name"), "reason"))


def reset_changes(uploads: DataFrame, slots: DataFrame) -> DataFrame:
    """Deletes of the timetable slots that a reset request names.

    ``slots`` has the key and upload of every stored slot and slot change.  Each
    is deleted by the next reset of its class year, so there are never more
    deletes than changes.
    """
    v = F.col("v")
    resets = (route_records(uploads, "reset_timetable").where("valid")
              .select(F.lower(J.text(v, "department")).alias("_d"), F.lower(J.text(v, "semester")).alias("_s"), "upload_id")
              .dropna().distinct())
    slots = slots.select("key", "upload_id", *[F.lower(F.get_json_object("key", f"$.{c}")).alias(a)
                                               for c, a in (("department", "_d"), ("semester", "_s"))]).distinct()
    both = (slots.join(resets.select("_d", "_s").distinct(), ["_d", "_s"], "left_semi").withColumn("_reset", F.lit(None).cast("long"))
            .unionByName(resets.select("_d", "_s", "upload_id", F.lit(None).cast("string").alias("key"), (-F.col("upload_id")).alias("_reset")))
            .withColumn("_back", -F.col("upload_id")))
    following = prefix_max(range_split(both, ["_d", "_s"], ["_back"]), ["_d", "_s"], ["_back"], F.col("_reset"), "_next")
    return _deletes(following.where("key is not null and _next is not null")
                    .select("key", (-F.col("_next")).alias("upload_id"), F.lit(0).alias("seq")).distinct(), "timetable_slots")


def derived_subject_changes(periods: DataFrame, timetable_uploads: DataFrame) -> DataFrame:
    """Subjects that timetable uploads add: those the timetable names right after an upload and the catalogue lacks.

    ``periods`` are the states that slots had.  The first timetable upload in a
    state's time sees it; later ones find the subject stored.
    """
    fields = ("subject_id", "semester", "department", "type")
    states = (periods.select("since", "until", *[F.get_json_object("record", f"$.{c}").alias(c) for c in fields])
              .where("subject_id is not null").distinct())
    # Descending, with an upload before the states that begin with it.
    both = (states.withColumns({"_upload": F.lit(None).cast("long"), "_back": -2 * F.col("since")})
            .unionByName(timetable_uploads.select((-F.col("upload_id")).alias("_upload"), (-2 * F.col("upload_id") - 1).alias("_back")),
                         allowMissingColumns=True))
    seen = prefix_max(range_split(both, [], ["_back"]), [], ["_back"], F.col("_upload"), "_next").where("subject_id is not null")
    rows = (seen.withColumn("upload_id", -F.col("_next")).where("upload_id < coalesce(until, upload_id + 1)")
            .groupBy("upload_id", "subject_id", "semester", "department").agg(F.min("type").alias("type"))
            .withColumns({"subject_name": F.col("subject_id"), "seq": F.lit(AFTER_RECORDS)}))
    return _changes(rows, "subjects", "absent", [])


def decisive(changes: DataFrame) -> DataFrame:
    """The changes that can matter among those that one upload makes to a row by one rule."""
    fields = F.struct("seq", "version", "priority", "columns", "record")
    forward = F.col("rule").isin("last", "status", "not_older")
    rank = F.struct(F.when(F.col("rule").isin("newer", "not_older"), F.col("version")).alias("v"),
                    F.when(F.col("rule") == "newer", F.coalesce("priority", F.lit(0))).alias("p"),
                    F.when(forward, F.col("seq")).otherwise(-F.col("seq")).alias("s"))
    ends = changes.groupBy("table_name", "key", "upload_id", "rule").agg(
        F.min_by(fields, "seq").alias("first"), F.max_by(fields, rank).alias("winner"))
    kept = (F.when(F.col("rule").isin("last", "status"), F.array("winner")).when(F.col("rule").isin("absent", "delete"), F.array("first"))
            .when(F.col("first.seq") == F.col("winner.seq"), F.array("first")).otherwise(F.array("first", "winner")))
    return ends.select("table_name", "key", "upload_id", "rule", F.inline(kept)).select(*CHANGE_COLUMNS)


def status_after(stored: dict | None, sent: str | None) -> str:
    """Academic status after a generic record: struck-off students only become active, and a blank keeps what is stored."""
    sent = (sent or "").upper()
    before = "REGULAR" if stored is None else (stored["academic_status"] or "").upper()
    struck_off = stored is not None and before == "STRUCK_OFF" and sent != "ACTIVE"
    return before if struck_off or not sent else sent


def applied(row: dict | None, change) -> dict | None:
    """A row after one change; None is no row."""
    if change.rule == "delete":
        return None
    new = json.loads(change.record)
    if change.rule == "status":
        new["academic_status"] = status_after(row, new["academic_status"])
    if row is None:
        return new
    if change.rule == "absent":
        return row
    columns = set(change.columns)
    if change.rule in ("newer", "not_older"):
        old, sent = row["version"], new["version"]
        if old is None or sent is None:
            return row
        if change.rule == "newer":
            old, sent = (old, row["status_priority"] or 0), (sent, new["status_priority"] or 0)
            if row["status_locked"] == 1:
                columns.discard("academic_status")
        if sent < old or (change.rule == "newer" and sent == old):
            return row
    return row | {c: new[c] for c in columns}


def _periods(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The states of each row, from its changes in order; earlier states only for the timetable, which subjects derive from."""
    place, row, since = None, None, STORED

    def state(until: int | None) -> list[tuple]:
        return [] if row is None else [(*place, since, until, json.dumps(row, ensure_ascii=False))]

    for batch in batches:
        out = []
        for change in batch.itertuples(index=False):
            if (change.table_name, change.key) != place:
                out += state(None)
                place, row = (change.table_name, change.key), None
            after = applied(row, change)
            if after != row:
                if change.table_name == "timetable_slots" and since != change.upload_id:
                    out += state(change.upload_id)
                row, since = after, change.upload_id
        yield _frame(out)
    yield _frame(state(None))


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["table_name", "key", "since", "until", "record"])
    return frame.astype({"since": "int64", "until": "Int64"})


def row_periods(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Rows after all changes (``until`` is NULL), with the earlier states of timetable slots.

    ``stored`` has the table, key and record of the rows that the changes name.
    Of several stored rows with the same key one stays.
    """
    start = stored.select("table_name", "key", F.lit(STORED).cast("long").alias("upload_id"), F.lit(0).cast("long").alias("seq"),
                          F.lit("absent").alias("rule"), "record")
    order = ["table_name", "key", "upload_id", "seq"]
    rows = decisive(changes).select(*order, "rule", "columns", "record").unionByName(start, allowMissingColumns=True)
    return rows.repartition("table_name", "key").sortWithinPartitions(*order).mapInPandas(_periods, PERIOD)


def keyed_rows(table: DataFrame, spec: TableSpec) -> DataFrame:
    """A typed table as (key, record)."""
    table = conform(table, spec)
    return table.select(row_key(spec).alias("key"), json_record(table).alias("record"))
