import datetime as dt
import os

import pytest

from rollbook.operators import sync as S
from rollbook.sources.tables import read_table
from tests import sequential_replay as ref

SCALES = ["sf0.001", "odd"]
NOW = dt.datetime(2024, 12, 1)


def dicts(df):
    return [r.asDict() for r in df.collect()]


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    return v


@pytest.mark.parametrize("scale", SCALES)
def test_attendance_merge_equals_sequential_replay(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    stored, changes = read_table(spark, base, "attendance_daily"), read_table(spark, base, "attendance_changes")
    got = {tuple(r[k] for k in S.ATT_KEY): r for r in dicts(S.sync_attendance(stored, changes).table)}
    want = ref.replay_attendance(dicts(stored), dicts(changes))
    assert len(got) == len(want)
    for k, w in want.items():
        g = got[k]
        assert (g["subject"], g["attended"], g["last_updated"]) == (w["subject"], w["attended"], w["last_updated"]), k


@pytest.mark.parametrize("scale", SCALES)
def test_faculty_merge_equals_sequential_replay(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    stored, uploads = read_table(spark, base, "faculty"), read_table(spark, base, "sync_uploads")
    got = {r["faculty_id"]: r for r in dicts(S.sync_faculty(stored, uploads).table)}
    want = ref.replay_faculty(dicts(stored), dicts(uploads))
    assert set(got) == set(want)
    for k, w in want.items():
        assert {c: got[k][c] for c in ref.FACULTY} == {c: w[c] for c in ref.FACULTY}, k


@pytest.mark.parametrize("scale", SCALES)
def test_student_merge_equals_sequential_replay(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    stored, uploads = read_table(spark, base, "students"), read_table(spark, base, "sync_uploads")
    res = S.sync_students(stored, uploads, NOW)
    got = {r["sbrn"]: r for r in dicts(res.table)}
    want, report = ref.replay_students(dicts(stored), dicts(uploads), NOW)
    assert set(got) == set(want)
    cols = ["sync_id", "name", "session_year", "academic_status", "last_updated", "version", "is_deleted",
            "deleted_at", "status_locked", "sync_pending", "status_priority"]
    for k, w in want.items():
        assert {c: got[k][c] for c in cols} == {c: w.get(c) for c in cols}, k
    got_report = {r["upload_id"]: r["kept_records"] for r in dicts(res.report)}
    assert got_report == report


@pytest.mark.parametrize("scale", SCALES)
def test_timetable_merge_equals_sequential_replay(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    stored, subjects = read_table(spark, base, "timetable_slots"), read_table(spark, base, "subjects")
    uploads = read_table(spark, base, "sync_uploads")
    res = S.sync_timetable(stored, subjects, uploads, NOW)
    got = {tuple(r[k] for k in ref.SLOT_KEY): r for r in dicts(res.table)}
    want, derived = ref.replay_timetable(dicts(stored), dicts(subjects), dicts(uploads), NOW)
    assert set(got) == set(want)
    ids = [r["id"] for r in got.values()]
    assert len(ids) == len(set(ids)) and None not in ids
    for k, w in want.items():
        assert {c: got[k][c] for c in ref.SLOT_VALUES + ("sync_pending",)} == \
               {c: w[c] for c in ref.SLOT_VALUES + ("sync_pending",)}, k
        if w["id"] is not None:
            assert got[k]["id"] == w["id"]
    got_derived = {(r["subject_id"], r["semester"], r["department"]): r["type"] for r in dicts(res.side["derived_subjects"])}
    assert got_derived == derived


@pytest.mark.parametrize("scale", SCALES)
def test_subject_results_merge_equals_sequential_replay(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    stored, uploads = read_table(spark, base, "result_subjects"), read_table(spark, base, "sync_uploads")
    key = ("sbrn", "semester", "subject_id", "attempt")
    got = {tuple(r[k] for k in key): r for r in dicts(S.sync_result_subjects(stored, uploads).table)}
    want = ref.replay_subject_results(dicts(stored), dicts(uploads))
    assert set(got) == set(want)
    cols = ("id", "marks_obtained", "max_marks", "grade", "status", "last_updated", "version")
    for k, w in want.items():
        assert {c: norm(got[k][c]) for c in cols} == {c: norm(w[c]) for c in cols}, k


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_mark_attendance_equals_sequential_replay(spark, data_root, scale):
    from rollbook.plans.attendance import mark_attendance_result

    base = os.path.join(data_root, scale)
    res = mark_attendance_result(spark, base)
    got = {r["sheet_id"]: (r["status"], r["entries"]) for r in dicts(res.table)}
    t = {n: dicts(read_table(spark, base, n)) for n in ("attendance_sheets", "timetable_slots", "semester_dates",
                                                        "holidays", "attendance_daily")}
    want, table = ref.replay_mark_attendance(t["attendance_sheets"], t["timetable_slots"], t["semester_dates"],
                                             t["holidays"], t["attendance_daily"])
    assert got == want
    assert len({s for s, _ in want.values()}) == 4
    new = {tuple(r[k] for k in S.ATT_KEY): r for r in dicts(res.side["attendance_daily"])}
    assert set(new) == set(table)
    for k, w in table.items():
        assert (new[k]["subject"], new[k]["attended"], new[k]["last_updated"]) == \
               (w["subject"], w["attended"], w["last_updated"]), k


@pytest.mark.parametrize("scale", SCALES)
def test_semester_results_merge_equals_sequential_replay(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    stored, uploads = read_table(spark, base, "results_semester"), read_table(spark, base, "sync_uploads")
    key = ("sbrn", "semester", "attempt")
    got = {tuple(r[k] for k in key): r for r in dicts(S.sync_results_semester(stored, uploads).table)}
    want = ref.replay_semester_results(dicts(stored), dicts(uploads))
    assert set(got) == set(want)
    cols = ("id", "total_marks", "percentage", "result_status", "sgpa", "created_at", "last_updated", "version")
    for k, w in want.items():
        assert {c: norm(got[k][c]) for c in cols} == {c: norm(w[c]) for c in cols}, k


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_multi_table_upload_equals_sequential_replay(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    sem, sub = read_table(spark, base, "results_semester"), read_table(spark, base, "result_subjects")
    uploads = read_table(spark, base, "sync_uploads")
    res = S.sync_multi_table(sem, sub, uploads)
    got = {r["upload_id"]: (r["status"], r["semester_rows"], r["subject_rows"]) for r in dicts(res.table)}
    status, want_sem, want_sub = ref.replay_multi(dicts(sem), dicts(sub), dicts(uploads))
    assert got == status
    for table, want, key, cols in (
            (res.side["results_semester"], want_sem, ("sbrn", "semester", "attempt"),
             ("id", "total_marks", "percentage", "result_status", "sgpa", "created_at", "last_updated", "version")),
            (res.side["result_subjects"], want_sub, ("sbrn", "semester", "subject_id", "attempt"),
             ("id", "marks_obtained", "max_marks", "grade", "status", "last_updated", "version"))):
        g = {tuple(r[k] for k in key): r for r in dicts(table)}
        assert set(g) == set(want)
        for k, w in want.items():
            assert {c: norm(g[k][c]) for c in cols} == {c: norm(w.get(c)) for c in cols}, k


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_schema_evolution_equals_sequential_replay(spark, data_root, scale):
    from rollbook.operators.schema import LOG_COLUMNS, evolve_schema
    from rollbook.sources.tables import SPECS

    base = os.path.join(data_root, scale)
    uploads = read_table(spark, base, "sync_uploads")
    got = [tuple(r) for r in evolve_schema(spark, uploads)[0].collect()]
    known = {t: s.names for t, s in SPECS.items()}
    known.update({t: list(c) for t, c in LOG_COLUMNS.items()})
    assert got == ref.replay_schema(known, dicts(uploads))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_table_update_events_match_replays(spark, data_root, scale):
    from rollbook.plans.audit import table_update_events
    from rollbook.sources.tables import SPECS

    base = os.path.join(data_root, scale)
    t = {n: dicts(read_table(spark, base, n)) for n in ("attendance_changes", "attendance_sheets", "timetable_slots",
                                                        "semester_dates", "holidays", "attendance_daily", "students",
                                                        "sync_uploads")}
    want = set()
    for u, rows in ref.upload_groups(t["attendance_changes"]).items():
        if not any(r[c] is None for r in rows for c in ("sbrn", "subject_id", "subject", "semester", "section",
                                                        "class_date", "attended")):
            want.add(("attendance_changes", u, "table_updated", "attendance_daily"))
    status, _ = ref.replay_mark_attendance(t["attendance_sheets"], t["timetable_slots"], t["semester_dates"],
                                           t["holidays"], t["attendance_daily"])
    want |= {("attendance_sheets", s, "table_updated", "attendance_daily") for s, (st, _) in status.items()
             if st == "saved"}
    want |= {("sync_uploads", u, "table_updated", "timetable_slots") for u in ref.timetable_accepted(t["sync_uploads"])}
    _, report = ref.replay_students(t["students"], t["sync_uploads"], NOW)
    want |= {("sync_uploads", u, "table_updated", "students") for u, n in report.items() if n > 0}
    want |= {("sync_uploads", u, "table_updated", name) for u, name in ref.universal_accepted(SPECS, t["sync_uploads"])}
    got = [tuple(r) for r in table_update_events(spark, base).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want


def test_attendance_as_of_early_moment_is_the_snapshot(spark, data_root):
    from rollbook.plans.audit import attendance_as_of

    base = os.path.join(data_root, "odd")
    stored = read_table(spark, base, "attendance_daily")
    got = attendance_as_of(spark, base, at=dt.datetime(2000, 1, 1))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(set(map(tuple, stored.collect())), key=repr)
    late = attendance_as_of(spark, base, at=dt.datetime(2100, 1, 1))
    full = S.sync_attendance(stored, read_table(spark, base, "attendance_changes")).table
    assert sorted(map(tuple, late.collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)
