"""Upload merges: each job replays one route's uploads onto a stored table.

Every job returns a ``SyncResult``: the new table, the rejected uploads with
a reason, a per-upload report where the route has one, and the
``table_updated`` events its committed uploads notify.  Whole-upload
rejection is decided by one aggregate per upload; the merge itself is one
keyed aggregate (``rollbook.operators.merge.fold_merge``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions import jsonvals as J
from rollbook.functions.text import is_blank
from rollbook.operators.merge import GE, GT, LAST, drop_rejected, fold_merge, rejected_uploads, with_order
from rollbook.operators.roster import session_year_from_sbrn
from rollbook.operators.scan import prefix_count, prefix_max, range_split
from rollbook.sources.scratch import saved
from rollbook.sources.tables import SPECS, conform, named
from rollbook.sources.uploads import double_field, int_field, long_field, now_col, route_records, ts_field


@dataclass
class SyncResult:
    table: DataFrame
    rejected: DataFrame | None = None
    report: DataFrame | None = None
    events: DataFrame | None = None
    side: dict = field(default_factory=dict)


def _columns_of(stored: DataFrame) -> list[Column]:
    """The stored table's columns, those that clients have added included."""
    return [named(c) for c in stored.columns]


def upload_events(uploads: DataFrame, source: str, table_name: str | Column, id_col: str = "upload_id") -> DataFrame:
    """One table_updated event for each upload that the rows come from."""
    tn = F.lit(table_name) if isinstance(table_name, str) else table_name
    return uploads.select(F.lit(source).alias("source"), F.col(id_col).cast("long").alias("request_id"),
                          F.lit("table_updated").alias("event"), tn.alias("table_name")).distinct()


def accepted_records(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records of accepted uploads, rejected uploads) of parsed records with the reason ``_reason`` to reject them, if any.

    A job reads its records several times: for the table, the rejections, the report and the events.  They are written once as
    parsed, so the payloads are parsed once.
    """
    rows = saved(rows, "parsed-records")
    rejected = rejected_uploads(rows, F.col("_reason").isNotNull(), F.col("_reason"))
    return drop_rejected(rows, rejected), rejected


# ---------------------------------------------------------------- students

STUDENT_TEXT = ("name", "department", "semester", "section", "mobile_no", "father_name", "district", "photo",
                "dob", "address", "state", "pincode", "gender", "sr_no", "course", "batch", "admission_date",
                "year_semester")


def student_records(uploads: DataFrame, now=None) -> tuple[DataFrame, DataFrame]:
    """Normalise student-route records; returns (records, rejected uploads).

    Records lacking a non-empty roll number are dropped.  Version: a JSON
    integer gives itself or 1 for 0, a fraction truncates, text holding an
    integer gives it, anything else gives 1.  An upload is rejected whole for a
    payload that is no JSON object, a version too large for an INT column, or a
    time that cannot be read.  Absent academic_status gives
    REGULAR and absent is_deleted 0, while explicit nulls stay NULL.  A blank
    or absent last_updated gives ``now``.  A blank session year is derived
    from the roll number.
    """
    rows = route_records(uploads, "students")
    v = F.col("v")
    sbrn = J.text(v, "sbrn")
    lu_text = J.text(v, "last_updated")
    updated, updated_bad = ts_field(v, "last_updated")
    deleted, deleted_bad = ts_field(v, "deleted_at")
    # A record without a roll number is never written, so its other values cannot fail.
    written = sbrn != F.lit("")
    reason = (F.when(~F.col("valid"), F.lit("invalid_payload"))
              .when(written & J.version_beyond_int(v), F.lit("bad_version"))
              .when(written & (updated_bad | deleted_bad), F.lit("bad_time")))
    sy = J.text(v, "session_year")
    cols = {
        "sbrn": sbrn,
        "sync_id": J.text(v, "sync_id"),
        **{c: J.text(v, c) for c in STUDENT_TEXT},
        "session_year": F.when(is_blank(sy), session_year_from_sbrn(sbrn, sy)).otherwise(sy),
        "academic_status": F.when(J.present(v, "academic_status"), J.text(v, "academic_status"))
        .otherwise(F.lit("REGULAR")),
        "last_updated": F.when(is_blank(lu_text), now_col(now)).otherwise(updated),
        "version": J.lenient_version(v, "version"),
        "sync_pending": F.lit(0),
        "is_deleted": F.when(J.present(v, "is_deleted"), J.typed(v, "is_deleted", "int")).otherwise(F.lit(0)),
        "deleted_at": deleted,
        "status_locked": F.lit(0),
        "status_priority": J.typed(v, "status_priority", "int"),
    }
    recs, rejected = accepted_records(rows.select("upload_id", "seq", reason.alias("_reason"), *[c.alias(n) for n, c in cols.items()]))
    recs = recs.where(F.col("sbrn").isNotNull() & (F.col("sbrn") != F.lit("")))
    return conform(recs, SPECS["students"]).select("upload_id", "seq", *SPECS["students"].names), rejected


def stale_filter(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Mark records whose version is at least the stored version before their upload.

    The stored version before an upload is the highest version the key has
    reached by then: the snapshot's, raised by every earlier upload (the
    guard only ever raises it).  A NULL stored version is never replaced and
    counts as 0, as does a missing row.  Computed on one row per (key,
    upload) with an ordered prefix scan (``rollbook.operators.scan``), so a
    key re-sent in many uploads is spread over several tasks.
    """
    per_upload = records.groupBy("sbrn", "upload_id").agg(F.max("version").alias("_uv"))
    prior = prefix_max(range_split(per_upload, ["sbrn"], ["upload_id"]), ["sbrn"], ["upload_id"], F.col("_uv"),
                       "_prior").select("sbrn", "upload_id", "_prior")
    st = stored.select("sbrn", F.col("version").alias("_sv"), F.lit(True).alias("_stored"))
    r = records.join(prior, ["sbrn", "upload_id"], "left").join(st, "sbrn", "left")
    pre = (F.when(F.col("_stored") & F.col("_sv").isNull(), F.lit(0))
           .otherwise(F.coalesce(F.greatest(F.col("_sv"), F.col("_prior")), F.lit(0))))
    return r.withColumn("kept", F.col("version") >= pre).drop("_prior", "_sv", "_stored")


def sync_students(stored: DataFrame, uploads: DataFrame, now=None) -> SyncResult:
    """Apply student uploads with the version / priority guard and the status lock.

    A stored row is replaced when the record's (version, status_priority) is
    strictly higher (priority NULL counts 0); a NULL stored version is never
    replaced.  A stored ``status_locked = 1`` keeps its academic_status while
    other columns update.  sync_id, status_locked and sync_pending are
    insert-only.
    """
    spec = SPECS["students"]
    stored = conform(stored, spec)
    recs, rejected = student_records(uploads, now)
    # The stale filter compares with the version before the upload, which is
    # never above the version a record meets at its turn, so a record it
    # drops would lose the guard anyway; only negative versions (always
    # below the filter's floor of 0) need dropping before the merge.  The
    # filter itself serves the per-upload report.
    kept = recs.where(F.col("version") >= 0)
    cols = [c for c in spec.names if c != "sbrn"]
    merged = fold_merge(stored, with_order(kept, 1, "upload_id", "seq"), ["sbrn"], cols, rule=GT,
                        guard=[F.col("version"), F.coalesce(F.col("status_priority"), F.lit(0))],
                        insert_only=["sync_id", "status_locked", "sync_pending"],
                        extra_base=["academic_status", "status_locked"])
    locked = (F.col("_base_tier") == 0) & (F.col("_base_status_locked") == 1)
    table = merged.withColumn("academic_status",
                              F.when(locked, F.col("_base_academic_status")).otherwise(F.col("academic_status")))
    table = table.select(*_columns_of(stored))
    marked = stale_filter(stored, recs)
    report = (marked.groupBy("upload_id")
              .agg(F.count_distinct(F.when(F.col("kept"), F.col("seq"))).alias("kept_records"),
                   F.count_distinct("seq").alias("records")))
    accepted = route_records(uploads, "students").select("upload_id").distinct().join(
        rejected.select("upload_id"), "upload_id", "left_anti")
    report = accepted.join(report, "upload_id", "left").select(
        "upload_id", F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("kept_records", F.lit(0)).cast("long").alias("kept_records"))
    events = upload_events(report.where(F.col("kept_records") > 0), "sync_uploads", "students")
    return SyncResult(table, rejected, report, events)


# ----------------------------------------------------------------- faculty

FACULTY_FIELDS = ("faculty_id", "name", "department", "mobile", "email", "designation", "last_updated", "version",
                  "is_deleted")


def faculty_records(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records of faculty uploads, and rejected uploads.

    Every record must carry all nine fields (null allowed); an upload with an
    invalid payload, a missing field, or a version or last_updated that does
    not parse is rejected whole.
    """
    rows = route_records(uploads, "faculty")
    v = F.col("v")
    lu, lu_bad = ts_field(v, "last_updated")
    ver, ver_bad = int_field(v, "version")
    isd, isd_bad = int_field(v, "is_deleted")
    missing = F.lit(False)
    for f in FACULTY_FIELDS:
        missing = missing | ~J.present(v, f)
    reason = (F.when(~F.col("valid"), F.lit("invalid_payload"))
              .when(missing, F.lit("missing_field"))
              .when(J.text(v, "faculty_id").isNull(), F.lit("null_key"))
              .when(ver_bad, F.lit("bad_version"))
              .when(lu_bad, F.lit("bad_last_updated"))
              .when(isd_bad, F.lit("bad_is_deleted")))
    recs, rejected = accepted_records(rows.select(
        "upload_id", "seq", reason.alias("_reason"), *[J.text(v, c).alias(c) for c in FACULTY_FIELDS[:6]],
        lu.alias("last_updated"), ver.alias("version"), isd.alias("is_deleted")))
    return recs.drop("_reason"), rejected


def sync_faculty(stored: DataFrame, uploads: DataFrame) -> SyncResult:
    """Apply faculty uploads; a record replaces the row when stored version <= record version."""
    spec = SPECS["faculty"]
    recs, rejected = faculty_records(uploads)
    cols = [c for c in spec.names if c != "faculty_id"]
    stored = conform(stored, spec)
    merged = fold_merge(stored, with_order(recs, 1, "upload_id", "seq"), ["faculty_id"], cols, rule=GE,
                        guard=[F.col("version")])
    return SyncResult(merged.select(*_columns_of(stored)), rejected, None, None)


# --------------------------------------------------------------- timetable

SLOT_FIELDS = ("department", "semester", "section", "day", "period_no", "period_len", "type", "subject_id",
               "faculty_id", "room", "last_updated", "version")
SLOT_KEY = ("department", "semester", "section", "day", "period_no")


def timetable_records(uploads: DataFrame, now=None) -> tuple[DataFrame, DataFrame]:
    """The 12 slot fields of timetable-route records, and rejected uploads.

    Blank or absent last_updated gives ``now``; absent version gives 1 and
    explicit null stays NULL.  An invalid payload or a NULL natural-key part
    rejects the upload.
    """
    rows = route_records(uploads, "timetable")
    v = F.col("v")
    pno, _ = int_field(v, "period_no")
    plen, _ = int_field(v, "period_len")
    ver, _ = int_field(v, "version")
    lu_text = J.text(v, "last_updated")
    lu, _ = ts_field(v, "last_updated")
    key_null = F.lit(False)
    for k in ("department", "semester", "section", "day"):
        key_null = key_null | J.text(v, k).isNull()
    key_null = key_null | pno.isNull()
    reason = (F.when(~F.col("valid"), F.lit("invalid_payload"))
              .when(key_null, F.lit("null_key")))
    recs, rejected = accepted_records(rows.select(
        "upload_id", "seq", reason.alias("_reason"),
        *[J.text(v, c).alias(c) for c in ("department", "semester", "section", "day")],
        pno.alias("period_no"), plen.alias("period_len"),
        *[J.text(v, c).alias(c) for c in ("type", "subject_id", "faculty_id", "room")],
        F.when(is_blank(lu_text), now_col(now)).otherwise(lu).alias("last_updated"),
        F.when(J.present(v, "version"), ver).otherwise(F.lit(1)).alias("version")))
    return recs.drop("_reason"), rejected


def assign_ids(new: DataFrame, id_col: str, start_after: int, order: Sequence[str]) -> DataFrame:
    """Give new rows the ids after ``start_after``, without gaps, in the given order.

    Every task numbers its own range of rows; only the counts of the ranges
    are added up in one place.
    """
    numbered = prefix_count(range_split(new, [], order), [], order, F.lit(True), "_number")
    return numbered.withColumn(id_col, (F.col("_number") + start_after).cast(new.schema[id_col].dataType)).drop("_number", "_part")


def merge_slots(stored: DataFrame, recs: DataFrame) -> DataFrame:
    """Stored slots after the records of ``timetable_records``; ``_base_tier`` is 1 and id NULL for new slots."""
    recs = recs.withColumns({"id": F.lit(None).cast("long"), "sync_pending": F.lit(0)})
    cols = [c for c in SPECS["timetable_slots"].names if c not in SLOT_KEY]
    return fold_merge(stored, with_order(recs, 1, "upload_id", "seq"), list(SLOT_KEY), cols, rule=GE,
                      guard=[F.col("version")], insert_only=["id", "sync_pending"])


def with_derived_subjects(table: DataFrame, subjects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(catalogue with the subjects that the timetable names but the catalogue lacks, these subjects alone)."""
    from rollbook.operators.timetable import derive_subjects

    new_subjects = derive_subjects(table, subjects)
    return conform(subjects, SPECS["subjects"]).unionByName(new_subjects, allowMissingColumns=True), new_subjects


def sync_timetable(stored: DataFrame, subjects: DataFrame, uploads: DataFrame, now=None) -> SyncResult:
    """Apply timetable uploads by natural key under the ``<=`` version guard, then derive subjects.

    New natural keys get a new id and sync_pending 0; id and sync_pending of
    stored slots never change.  Side output ``subjects``: the catalogue with
    the subjects the new timetable names but the catalogue lacks.
    """
    stored = conform(stored, SPECS["timetable_slots"])
    recs, rejected = timetable_records(uploads, now)
    merged = merge_slots(stored, recs)
    max_id = stored.agg(F.max("id")).first()[0] or 0
    fresh = assign_ids(merged.where("_base_tier = 1").select(*_columns_of(stored)), "id", max_id, SLOT_KEY)
    table = merged.where("_base_tier = 0").select(*_columns_of(stored)).unionByName(fresh)
    subj, new_subjects = with_derived_subjects(table, subjects)
    applied = recs.select("upload_id").distinct()
    events = upload_events(applied, "sync_uploads", "timetable_slots")
    return SyncResult(table, rejected, None, events, {"subjects": subj, "derived_subjects": new_subjects})


# -------------------------------------------------------------- attendance

ATT_KEY = ("sbrn", "subject_id", "semester", "section", "class_date")
ATT_NOT_NULL = ("sbrn", "subject_id", "subject", "semester", "section", "class_date", "attended")


def attendance_rejections(changes: DataFrame) -> DataFrame:
    """Uploads holding a NULL in a NOT NULL attendance column (last_updated may be NULL).

    They are few and read several times, so they are written once.
    """
    bad = F.lit(False)
    reason = None
    for c in ATT_NOT_NULL:
        bad = bad | F.col(c).isNull()
        reason = (F.when(F.col(c).isNull(), F.lit(f"null_{c}")) if reason is None
                  else reason.when(F.col(c).isNull(), F.lit(f"null_{c}")))
    return saved(rejected_uploads(changes, bad, reason), "rejected")


def merge_attendance(stored: DataFrame, changes: DataFrame, touched_months_only: bool = True) -> DataFrame:
    """Last-write-wins merge of ordered attendance rows into the daily table.

    A stored row takes attended and last_updated only from a strictly newer
    last_updated (equal times keep it; NULL on either side changes nothing);
    subject is insert-only.  ``changes`` carries the order columns.

    class_date is part of the key, so months partition the key space: only
    stored rows of months the changes touch go through the keyed aggregate,
    and the other months pass through without a shuffle.  Written
    partitioned by month, only touched months need rewriting.  The month
    list is bounded by the calendar and is broadcast.
    """
    spec = SPECS["attendance_daily"]
    stored = conform(stored, spec)
    cols = ["subject", "attended", "last_updated"]
    if not touched_months_only:
        return fold_merge(stored, changes, list(ATT_KEY), cols, rule=GT, guard=[F.col("last_updated")],
                          insert_only=["subject"], gather=True).select(*_columns_of(stored))
    month = F.trunc(F.col("class_date"), "month")
    months = F.broadcast(changes.select(month.alias("_month")).distinct())
    st = stored.withColumn("_month", month)
    touched = st.join(months, "_month", "left_semi").drop("_month")
    untouched = st.join(months, "_month", "left_anti").drop("_month")
    merged = fold_merge(touched, changes, list(ATT_KEY), cols, rule=GT, guard=[F.col("last_updated")],
                        insert_only=["subject"], gather=True).select(*_columns_of(stored))
    return merged.unionByName(untouched)


def merge_attendance_months(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The same merge for whole months, as ``rollbook.sources.monthly`` keeps them.

    Adds ``changed_by``, the upload that gave a row its present values, and
    ``change``: inserted, updated or NULL.
    """
    merged = fold_merge(stored.drop("change"), changes.withColumn("changed_by", F.col("_upload")), list(ATT_KEY),
                        ["subject", "attended", "last_updated", "changed_by"], rule=GT, guard=[F.col("last_updated")],
                        insert_only=["subject"], gather=True)
    change = F.when(F.col("_base_tier") == 1, F.lit("inserted")).when(F.col("_win_tier") == 1, F.lit("updated"))
    return merged.select(*SPECS["attendance_daily"].names, "changed_by", change.alias("change"))


def sync_attendance(stored: DataFrame, changes: DataFrame) -> SyncResult:
    """Merge attendance change uploads; a whole upload with a NULL required value is rejected."""
    rejected = attendance_rejections(changes)
    ok = drop_rejected(changes, rejected)
    table = merge_attendance(stored, with_order(ok.select("upload_id", "seq", *SPECS["attendance_daily"].names), 1,
                                                "upload_id", "seq"))
    events = upload_events(ok.select("upload_id").distinct(), "attendance_changes", "attendance_daily")
    return SyncResult(table, rejected, None, events)


# ----------------------------------------------------------------- results

SUBJECT_RESULT_KEY = ("sbrn", "semester", "subject_id", "attempt")
SEMESTER_RESULT_KEY = ("sbrn", "semester", "attempt")


def _result_rows(rows: DataFrame, key: tuple, numeric: tuple, text_cols: tuple, clean: bool,
                 extra_ts: tuple = ()):
    """Typed result rows plus a rejection reason per row.

    ``clean``: unparsable numbers become NULL (the per-table routes);
    otherwise they reject the upload (the multi-table route).
    """
    v = F.col("v")
    att, _ = int_field(v, "attempt")
    lu, _ = ts_field(v, "last_updated")
    ver, ver_bad = int_field(v, "version")
    rid, _ = long_field(v, "id")
    key_null = F.lit(False)
    for k in key:
        key_null = key_null | (att.isNull() if k == "attempt" else J.text(v, k).isNull())
    vals = {}
    num_bad = F.lit(False)
    for c in numeric:
        val, bad = double_field(v, c)
        vals[c] = val
        num_bad = num_bad | bad
    reason = (F.when(~F.col("valid"), F.lit("invalid_payload"))
              .when(key_null, F.lit("null_key")))
    if not clean:
        reason = reason.when(num_bad, F.lit("bad_number")).when(ver_bad, F.lit("bad_version"))
    out = {
        **{k: (att if k == "attempt" else J.text(v, k)) for k in key},
        **vals,
        **{c: J.text(v, c) for c in text_cols},
        "last_updated": lu,
        "version": F.when(J.present(v, "version"), ver).otherwise(F.lit(1)),
        "id": rid,
        **{c: ts_field(v, c)[0] for c in extra_ts},
        "_reason": reason,
    }
    return rows.select("upload_id", "seq", "table_name", *[c.alias(n) for n, c in out.items()])


def _upsert_results(stored: DataFrame, recs: DataFrame, table: str, key: tuple, overwrite: list,
                    insert_only: list) -> DataFrame:
    spec = SPECS[table]
    stored = conform(stored, spec)
    recs = conform(recs, spec, keep_extra=True).select("upload_id", "seq", *spec.names)
    cols = [c for c in spec.names if c not in key]
    merged = fold_merge(stored, with_order(recs, 1, "upload_id", "seq"), list(key), cols, rule=LAST,
                        insert_only=[c for c in cols if c not in overwrite])
    return merged.select(*_columns_of(stored))


SUBJECT_RESULT_VALUES = ("marks_obtained", "max_marks", "grade", "status", "last_updated")
SEMESTER_RESULT_VALUES = ("total_marks", "percentage", "result_status", "sgpa", "last_updated")


def subject_result_records(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records of subject result uploads with marks cleaned to numbers or NULL, and rejected uploads."""
    rows = _result_rows(route_records(uploads, "result_subjects"), SUBJECT_RESULT_KEY,
                        ("marks_obtained", "max_marks"), ("grade", "status"), clean=True)
    recs, rejected = accepted_records(rows)
    return recs.withColumn("version", F.lit(None).cast("int")), rejected


def sync_result_subjects(stored: DataFrame, uploads: DataFrame) -> SyncResult:
    """Overwrite subject results by key, the last record winning; marks are cleaned to numbers or NULL.

    id is insert-only; version is not written by this route.
    """
    recs, rejected = subject_result_records(uploads)
    return SyncResult(_upsert_results(stored, recs, "result_subjects", SUBJECT_RESULT_KEY, list(SUBJECT_RESULT_VALUES), []), rejected)


def semester_result_records(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records of semester result uploads with marks cleaned to numbers or NULL, and rejected uploads."""
    rows = _result_rows(route_records(uploads, "results_semester"), SEMESTER_RESULT_KEY,
                        ("total_marks", "percentage", "sgpa"), ("result_status",), clean=True, extra_ts=("created_at",))
    recs, rejected = accepted_records(rows)
    return recs.withColumn("version", F.lit(None).cast("int")), rejected


def sync_results_semester(stored: DataFrame, uploads: DataFrame) -> SyncResult:
    """Overwrite semester results by key, the last record winning; marks are cleaned to numbers or NULL.

    id and created_at are insert-only; version is not written by this route.
    """
    recs, rejected = semester_result_records(uploads)
    return SyncResult(_upsert_results(stored, recs, "results_semester", SEMESTER_RESULT_KEY, list(SEMESTER_RESULT_VALUES), []), rejected)


def multi_table_records(uploads: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(semester results, subject results, rejected uploads) of multi-table result uploads.

    Values are kept as sent (numbers, or numeric text with white space);
    other text in a numeric field, an invalid payload or a NULL key rejects
    the upload for both tables.
    """
    rows = route_records(uploads, "multi")
    sem_rows = _result_rows(rows.where(F.col("table_name") == "results_semester"), SEMESTER_RESULT_KEY,
                            ("total_marks", "percentage", "sgpa"), ("result_status",), clean=False,
                            extra_ts=("created_at",))
    sem_rows = saved(sem_rows, "parsed-records")
    sub_rows = _result_rows(rows.where(F.col("table_name") == "result_subjects"), SUBJECT_RESULT_KEY,
                            ("marks_obtained", "max_marks"), ("grade", "status"), clean=False)
    sub_rows = saved(sub_rows, "parsed-records")
    invalid_other = rows.where(~F.col("table_name").isin("results_semester", "result_subjects") & ~F.col("valid"))
    bad = (sem_rows.select("upload_id", "seq", "_reason").unionByName(sub_rows.select("upload_id", "seq", "_reason"))
           .unionByName(invalid_other.select("upload_id", "seq", F.lit("invalid_payload").alias("_reason"))))
    rejected = rejected_uploads(bad, F.col("_reason").isNotNull(), F.col("_reason"))
    return drop_rejected(sem_rows, rejected), drop_rejected(sub_rows, rejected), rejected


def sync_multi_table(stored_semester: DataFrame, stored_subjects: DataFrame, uploads: DataFrame) -> SyncResult:
    """Apply multi-table result uploads to both result tables together.

    The version is overwritten (absent gives 1).
    Result: one row per upload with its status and the records applied to
    each table; side outputs are the two new tables.
    """
    sem_ok, sub_ok, rejected = multi_table_records(uploads)
    sem_table = _upsert_results(stored_semester, sem_ok, "results_semester", SEMESTER_RESULT_KEY,
                                [*SEMESTER_RESULT_VALUES, "version"], [])
    sub_table = _upsert_results(stored_subjects, sub_ok, "result_subjects", SUBJECT_RESULT_KEY,
                                [*SUBJECT_RESULT_VALUES, "version"], [])
    counts_sem = sem_ok.groupBy("upload_id").agg(F.count_distinct("seq").alias("semester_rows"))
    counts_sub = sub_ok.groupBy("upload_id").agg(F.count_distinct("seq").alias("subject_rows"))
    ups = uploads.where(F.col("route") == "multi").select("upload_id").distinct()
    status = (ups.join(rejected, "upload_id", "left").join(counts_sem, "upload_id", "left")
              .join(counts_sub, "upload_id", "left")
              .select("upload_id",
                      F.when(F.col("reason").isNotNull(), F.lit("rejected")).otherwise(F.lit("applied")).alias("status"),
                      F.coalesce("semester_rows", F.lit(0)).cast("int").alias("semester_rows"),
                      F.coalesce("subject_rows", F.lit(0)).cast("int").alias("subject_rows")))
    return SyncResult(status, rejected, None, None,
                      {"results_semester": sem_table, "result_subjects": sub_table})
