"""Duplicate enrolments and activities, against plain Python on the sample tables and on made-up rows."""

import datetime as dt
import os
import tempfile
from collections import Counter, defaultdict

import pytest

from rollbook.operators import enrolment, erasure, records
from rollbook.operators.attendance import source_conflicts, term_report
from rollbook.operators.schema import conform_rows
from rollbook.plans import admin
from rollbook.plans import records as jobs
from rollbook.sources.sink import committed
from rollbook.sources.tables import SPECS, read_table
from tests.edge_inputs import table, uploads
from tests.sequential_replay import loads


def kept_numbers(people):
    """Smallest roll number of each group, by following shared identifiers one by one."""
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    owners = {}
    for p in people:
        idents = [("s", (p["sync_id"] or "").strip(" ").lower()), ("m", "".join(c for c in p["mobile_no"] or "" if c in "0123456789"))]
        for ident in idents:
            if ident[1]:
                a, b = find(owners.setdefault(ident, p["sbrn"])), find(p["sbrn"])
                root[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(root)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_duplicate_students_keep_one_roll_number(spark, data_root, scale):
    base, root = os.path.join(data_root, scale), tempfile.mkdtemp(prefix="run-merge-")
    summary = {r["sbrn"]: (r["kept_sbrn"], r["moved"], r["dropped"]) for r in jobs.merge_duplicate_students(spark, base, root).collect()}
    written = committed(spark, root)
    people = [r for t in ("students", "student_registrations") for r in read_table(spark, base, t).select("sbrn", "sync_id", "mobile_no").collect()]
    kept = kept_numbers(people)
    retired = {s: k for s, k in kept.items() if s != k}
    grouped = set(retired) | set(retired.values())
    moved, dropped = defaultdict(int), defaultdict(int)
    for name in enrolment.STUDENT_TABLES:
        key, best, stored = SPECS[name].key, {}, [r.asDict() for r in read_table(spark, base, name).collect()]
        rest = [r for r in stored if r["sbrn"] not in grouped]
        mine = [r for r in stored if r["sbrn"] in grouped]
        mine.sort(key=lambda r: (r["last_updated"] is None, -(r["last_updated"].timestamp() if r["last_updated"] else 0), r["sbrn"], r.get("id", 0)))
        for r in mine:
            new = r | {"sbrn": kept[r["sbrn"]]}
            first = best.setdefault(tuple(new[k] for k in key), new) is new
            (moved if first else dropped)[r["sbrn"]] += 1
        columns = SPECS[name].names
        got = sorted((tuple(r[c] for c in columns) for r in written[name].collect()), key=repr)
        assert got == sorted((tuple(r[c] for c in columns) for r in [*rest, *best.values()]), key=repr)
    assert summary == {s: (k, moved[s], dropped[s]) for s, k in retired.items()} and summary
    assert written["dropped_rows"].count() == sum(dropped.values())
    assert {r[0] for r in written["students"].select("sbrn").collect()} == {r[0] for r in read_table(spark, base, "students").select("sbrn").collect()} - set(retired)


def test_activities_take_defaults_and_reject_whole_uploads(spark):
    name = "activity_attendance"
    sent = uploads(spark, [
        ("universal", name, [{"sbrn": "a", "semester": "S1", "date": "2024-09-02", "weightage": 2.5}, {"sbrn": "a", "semester": "S1", "date": None}]),
        ("universal", name, [{"sbrn": "a", "semester": "S1", "unknown": 1}, {"sbrn": "b", "id": 7}]),
        ("universal", name, [{"sbrn": "a"}, {"semester": "S1"}]),
        ("universal", name, [{"sbrn": "a", "weightage": "heavy"}]),
        ("universal", name, [{"sbrn": "a"}, '{"sbrn": '])])
    activities, rejected = records.activity_table(sent.unionByName(sent))
    rows = activities.orderBy("id").collect()
    # weightage: named by one record of the first upload, by none of the second.
    assert [(r.id, r.sbrn, r.semester, r.weightage) for r in rows] == [(1, "a", "S1", 2.5), (2, "a", "S1", None), (3, "a", "S1", 1.0), (4, "b", None, 1.0)]
    assert sorted(r["upload_id"] for r in rejected.collect()) == [3, 4, 5]
    totals = {(r.sbrn, r.semester): tuple(r)[2:] for r in records.activity_totals(activities).collect()}
    assert totals["a", "S1"][:2] == (3, 3.5) and totals["b", None] == (1, 1.0, None, None)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_enrolment_equals_judging_forms_one_by_one(spark, data_root, scale):
    base, root = os.path.join(data_root, scale), tempfile.mkdtemp(prefix="run-enrol-")
    got = {r["registration_id"]: r["status"] for r in jobs.enrol_students(spark, base, out_dir=root).collect()}
    students = [r.asDict() for r in read_table(spark, base, "students").collect()]
    forms = [r.asDict() for r in read_table(spark, base, "student_registrations").collect()]
    owners = defaultdict(set)
    idents = lambda p: {x for x in (("s", (p["sync_id"] or "").strip(" ").lower()), ("m", "".join(c for c in p["mobile_no"] or "" if c in "0123456789"))) if x[1]}
    for p in students + forms:
        for ident in idents(p):
            owners[ident].add(p["sbrn"])
    shared = {f["sbrn"] for f in forms if any(len(owners[i]) > 1 for i in idents(f))}
    stored, seen, want = {s["sbrn"] for s in students}, set(), {}
    for f in sorted(forms, key=lambda f: (f["registered_at"], f["registration_id"])):
        s = f["sbrn"]
        want[f["registration_id"]] = ("invalid" if s == "" else "known" if s in stored else "held" if s in shared else "repeat" if s in seen else "enrolled")
        seen.add(s)
    assert got == want
    written = committed(spark, root)
    new = [r for r in written["students"].collect() if r["sbrn"] not in stored]
    assert len(new) == sum(s == "enrolled" for s in want.values()) and written["students"].count() == len(students) + len(new)
    assert all((r["academic_status"], r["version"], r["status_locked"], r["department"]) == ("REGULAR", 1, 0, None) for r in new)
    assert written["held_back"].count() == sum(s in ("held", "invalid") for s in want.values())


def test_new_rows_must_have_keys_of_their_own(spark):
    stored = table(spark, "students", [{"sbrn": "a"}])
    new = spark.createDataFrame([("a",), ("b",), ("c",), ("c",), (None,)], "sbrn string")
    valid, broken = conform_rows(new, SPECS["students"], stored=stored)
    assert [r["sbrn"] for r in valid.collect()] == ["b"]
    assert sorted((r["sbrn"] or "", r["rule"]) for r in broken.collect()) == [("", "null_sbrn"), ("a", "duplicate_key"), ("c", "duplicate_key"), ("c", "duplicate_key")]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_erased_students_leave_no_trace(spark, data_root, scale):
    base, root = os.path.join(data_root, scale), tempfile.mkdtemp(prefix="run-erase-")
    counts = {(r["sbrn"], r["table_name"]): r["removed"] for r in admin.erase_students(spark, base, root).collect()}
    written, gone = committed(spark, root), {s for s, _ in counts}
    names = (*erasure.BY_ROLL_NUMBER, "attendance_sheets", "sync_uploads")
    assert set(counts) == {(s, n) for s in gone for n in names}

    def people(name, row):
        """Roll numbers that a stored row tells something about."""
        if name == "attendance_sheets":
            return [e["sbrn"] for e in row["attendance"]]
        if name == "sync_uploads":
            payload = None if row["route"] == "delete_student" else loads(row["payload"])
            return [] if payload is None else [payload.get("sbrn")]
        return [row["sbrn"]]

    for name in names:
        before, after = read_table(spark, base, name).collect(), written[name].collect()
        found = Counter(s for row in before for s in people(name, row) if s in gone)
        assert {s: n for (s, t), n in counts.items() if t == name and n} == found
        assert not any(s in gone for row in after for s in people(name, row))
        assert len(after) == len(before) - (0 if name == "attendance_sheets" else sum(found.values()))


def test_a_requested_student_is_erased_from_lists_and_uploads(spark):
    sent = uploads(spark, [("delete_student", "students", [{"sbrn": "a"}, "oops"]), ("students", "students", [{"sbrn": "a"}, {"sbrn": "b"}]), ("universal", "rooms", ["[1]"])])
    sheets = spark.createDataFrame([(1, [("a", True), ("b", True), ("a", False)]), (2, [("a", True)]), (3, [])], "sheet_id long, attendance array<struct<sbrn string, present boolean>>")
    people = spark.createDataFrame([("a", "x"), ("A", "x"), (None, "x")], "sbrn string, name string")
    gone = erasure.requested(sent)
    tables = erasure.erase({**dict.fromkeys(erasure.BY_ROLL_NUMBER, people), "attendance_sheets": sheets, "sync_uploads": sent}, gone)
    assert {r.table_name: r.removed for r in tables["erased"].collect()} == {**dict.fromkeys(erasure.BY_ROLL_NUMBER, 1), "attendance_sheets": 3, "sync_uploads": 1}
    assert {r.sheet_id: [e.sbrn for e in r.attendance] for r in tables["attendance_sheets"].collect()} == {1: ["b"], 2: [], 3: []}
    assert sorted(r.payload for r in tables["sync_uploads"].collect()) == ['[1]', 'oops', '{"sbrn": "a"}', '{"sbrn": "b"}']


def test_sheets_and_uploads_that_disagree(spark):
    day, t = dt.date(2024, 9, 2), dt.datetime(2024, 9, 3)
    sheets = spark.createDataFrame([
        (1, "saved", "S1", "cs1", day, [("a", True), ("b", True), ("c", True)]), (2, "saved", "S1", " CS1", day, [("a", False), ("a", True), ("d", None)]),
        (3, "holiday", "S1", "CS1", day, [("c", False)])],
        "sheet_id long, status string, semester string, subject string, _date date, attendance array<struct<sbrn string, present boolean>>")
    rows = [(5, 0, "a", 1, t), (6, 0, "a", 0, t), (7, 0, "a", 0, None), (5, 1, "b", 1, t), (5, 2, "c", 0, None), (4, 0, "d", 0, t)]
    sent = spark.createDataFrame([(u, q, s, "s1", "CS1 ", day, a, lu) for u, q, s, a, lu in rows],
                                 "upload_id long, seq int, sbrn string, semester string, subject_id string, class_date date, attended int, last_updated timestamp_ntz")
    found = sorted(tuple(r) for r in source_conflicts(sheets, sent).collect())
    assert found == [("a", "s1", "cs1", day, 2, 0, 5, 1), ("c", "s1", "cs1", day, 1, 1, 5, 0)]


def test_term_report_counts_days_of_the_class(spark):
    days = [dt.date(2024, 9, d) for d in (2, 3, 4)]
    people = table(spark, "students", [{"sbrn": s, "department": d, "section": c} for s, d, c in (("a", "CSE", "A"), ("b", " cse", "a "), ("c", None, "A"))])
    rows = [("a", "X", 0, 1), ("a", "x ", 0, 0), ("a", "X", 1, 0), ("b", "X", 2, 1), ("c", "X", 2, 1), ("unknown", "X", 1, 1)]
    att = table(spark, "attendance_daily", [{"sbrn": s, "subject_id": x, "semester": "S1", "section": "all", "class_date": days[d], "attended": a} for s, x, d, a in rows])
    assert sorted(tuple(r) for r in term_report(att, people).collect()) == [
        ("a", "s1", "x", 3, 2, 1, 1 / 3), ("b", "s1", "x", 3, 1, 1, 1 / 3), ("c", "s1", "x", 1, 1, 1, 1.0)]
