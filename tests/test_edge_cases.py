import datetime as dt

from pyspark.sql import functions as F

from rollbook.functions.dates import parse_ymd
from rollbook.operators import calendar, roster, timetable
from rollbook.operators import sync as S
from rollbook.operators.merge import GE, GT, fold_merge, with_order
from rollbook.operators.schema import evolve_schema
from tests.edge_inputs import table, uploads

D = dt.date


def test_weekday_rules(spark):
    days = [D(2024, 1, 7), D(2024, 1, 13), D(2024, 6, 8), D(2024, 9, 14), D(2024, 1, 6), D(2024, 1, 20),
            D(2024, 9, 7)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    hol = table(spark, "holidays", [])
    terms = table(spark, "semester_dates", [])
    got = {r["d"]: r["working"] for r in calendar.with_calendar(df, "d", None, None, terms, hol).collect()}
    assert [got[d] for d in days] == [False, False, False, False, True, True, True]


def test_term_and_holiday_rules(spark):
    terms = table(spark, "semester_dates", [{"department": "CSE", "semester": "S1", "start_date": D(2024, 1, 3),
                                             "end_date": D(2024, 1, 29)},
                                            {"department": "ece", "semester": "s1", "start_date": None,
                                             "end_date": D(2024, 1, 10)}])
    hol = table(spark, "holidays", [{"date": D(2024, 1, 26)}])
    rows = [("cse", "s1", D(2024, 1, 2)), ("cse", "s1", D(2024, 1, 3)), ("CSE", "S1", D(2024, 1, 29)),
            ("CSE", "S1", D(2024, 1, 30)), ("MECH", "S1", D(2024, 1, 25)), ("MECH", "S1", D(2024, 1, 26)),
            ("ECE", "S1", D(2023, 12, 1)), ("ECE", "S1", D(2024, 1, 11)), (" CSE", "S1", D(2024, 1, 2))]
    df = spark.createDataFrame(rows, "dep string, sem string, d date")
    out = calendar.with_calendar(df, "d", F.col("dep"), F.col("sem"), terms, hol).collect()
    got = {(r["dep"], r["d"]): r["working"] for r in out}
    assert got[("cse", D(2024, 1, 2))] is False
    assert got[("cse", D(2024, 1, 3))] is True
    assert got[("CSE", D(2024, 1, 29))] is True
    assert got[("CSE", D(2024, 1, 30))] is False
    assert got[("MECH", D(2024, 1, 25))] is True
    assert got[("MECH", D(2024, 1, 26))] is False
    assert got[("ECE", D(2023, 12, 1))] is True  # NULL start is open
    assert got[("ECE", D(2024, 1, 11))] is False
    assert got[(" CSE", D(2024, 1, 2))] is True  # padded department matches no term


def test_dates_parse_with_optional_padding(spark):
    df = spark.createDataFrame([("2024-9-5",), ("2024-09-05",), ("05/09/2024",), ("2024-02-30",), (" 2024-9-5",)],
                               "s string")
    got = [r[0] for r in df.select(parse_ymd("s")).collect()]
    assert got == [D(2024, 9, 5), D(2024, 9, 5), None, None, None]


def test_roster_statuses_and_locks(spark):
    st = table(spark, "students", [
        {"sbrn": "1", "department": "CSE", "semester": "S1", "section": "A", "academic_status": "ACTIVE"},
        {"sbrn": "2", "department": "CSE", "semester": "S1", "section": "A", "academic_status": "active"},
        {"sbrn": "3", "department": "CSE", "semester": "S1", "section": "A"},
        {"sbrn": "4", "department": "CSE", "semester": "S1", "section": "A", "academic_status": "REGULAR"},
        {"sbrn": "5", "department": "CSE", "semester": "S1", "section": "A", "academic_status": "STRUCK_OFF"},
        {"sbrn": "6", "department": "CSE", "semester": "S1", "section": "A", "academic_status": "ACTIVE",
         "status_locked": 1},
        {"sbrn": "7", "department": "CSE", "semester": "S1", "section": "B", "academic_status": "ACTIVE",
         "is_deleted": 1},
        {"sbrn": "8", "department": " CSE", "semester": "S1", "section": "A", "academic_status": "ACTIVE"},
    ])
    assert [r[0] for r in roster.class_roster(st, "cse", "s1", "a").collect()] == ["1", "2", "3"]
    assert [r[0] for r in roster.class_roster(st, "cse", "s1", "ALL").collect()] == ["1", "2", "3", "7"]


def test_subjects_by_date_groups_sections_and_types(spark):
    slots = table(spark, "timetable_slots", [
        {"id": 1, "department": "CSE", "semester": "S1", "section": "B", "day": "Mon", "period_no": 3,
         "subject_id": "X", "type": "THEORY"},
        {"id": 2, "department": "CSE", "semester": "S1", "section": "A", "day": "mon ", "period_no": 1,
         "subject_id": "X", "type": "THEORY"},
        {"id": 3, "department": " cse", "semester": "S1", "section": "A", "day": "Mon", "period_no": 4,
         "subject_id": "Y", "type": "THEORY"},
        {"id": 4, "department": "CSE", "semester": "S1", "section": "A", "day": "Mon", "period_no": 5,
         "subject_id": "Y", "type": "LAB"},
    ])
    subj = table(spark, "subjects", [{"subject_id": "y", "subject_name": "Why", "department": "CSE",
                                      "semester": "S1", "type": None}])
    req = spark.createDataFrame([("CSE", "S1", D(2024, 1, 8)), ("CSE", "S1", D(2024, 1, 13))],
                                "department string, semester string, date date")
    out = timetable.subjects_by_date(req, slots, subj, table(spark, "semester_dates", []), table(spark, "holidays", []))
    got = sorted((r["subject_id"], r["subject_name"], r["type"], tuple(r["sections"]), r["first_period"])
                 for r in out.collect())
    assert got == [("X", "X", "THEORY", ("A", "B"), 1), ("Y", "Why", "LAB", ("A",), 5),
                   ("Y", "Why", "THEORY", ("A",), 4)]


def test_ge_and_gt_folds(spark):
    st = spark.createDataFrame([("k", 2, "a"), ("n", None, "z")], "k string, g int, v string")
    ch = spark.createDataFrame([(1, 0, "k", 2, "b"), (1, 1, "k", 1, "c"), (2, 0, "k", 2, "d"), (2, 1, "n", 9, "y")],
                               "u long, s long, k string, g int, v string")
    ch = with_order(ch, 1, "u", "s").drop("u", "s")
    ge = {r["k"]: (r["g"], r["v"]) for r in fold_merge(st, ch, ["k"], ["g", "v"], GE, [F.col("g")]).collect()}
    assert ge == {"k": (2, "d"), "n": (None, "z")}
    gt = {r["k"]: (r["g"], r["v"]) for r in fold_merge(st, ch, ["k"], ["g", "v"], GT, [F.col("g")]).collect()}
    assert gt == {"k": (2, "a"), "n": (None, "z")}


def test_attendance_ties_keep_stored_and_subject_is_insert_only(spark):
    t10, t11 = dt.datetime(2024, 1, 8, 10), dt.datetime(2024, 1, 8, 11)
    stored = table(spark, "attendance_daily", [{"sbrn": "s", "subject_id": "X", "subject": "X", "semester": "S1",
                                                "section": "A", "class_date": D(2024, 1, 8), "attended": 0,
                                                "last_updated": t10}])
    cols = "upload_id long, seq int, client_id string, received_at timestamp_ntz, sbrn string, subject_id string, " \
           "subject string, semester string, section string, class_date date, attended int, last_updated timestamp_ntz"
    ch = spark.createDataFrame([
        (1, 0, "c", t11, "s", "X", "X", "S1", "A", D(2024, 1, 8), 1, t10),
        (2, 0, "c", t11, "n", "X", "p", "S1", "A", D(2024, 1, 8), 0, t10),
        (2, 1, "c", t11, "n", "X", "q", "S1", "A", D(2024, 1, 8), 1, t11),
        (3, 0, "c", t11, "m", "X", None, "S1", "A", D(2024, 1, 8), 1, t11),
    ], cols)
    res = S.sync_attendance(stored, ch)
    got = {r["sbrn"]: (r["subject"], r["attended"], r["last_updated"]) for r in res.table.collect()}
    assert got == {"s": ("X", 0, t10), "n": ("p", 1, t11)}
    assert [r["upload_id"] for r in res.rejected.collect()] == [3]


def test_student_lock_keeps_status(spark):
    st = table(spark, "students", [{"sbrn": "21000000001", "version": 1, "academic_status": "DETAINED",
                                    "status_locked": 1, "name": "a", "sync_id": "old"}])
    up = uploads(spark, [("students", "students", [
        {"sbrn": "21000000001", "version": 2, "academic_status": "ACTIVE", "name": "b", "sync_id": "new"}])])
    row = S.sync_students(st, up).table.collect()[0]
    assert (row["version"], row["academic_status"], row["name"], row["sync_id"]) == (2, "DETAINED", "b", "old")


def test_student_version_rules(spark):
    vals = [None, 0, "0", "x", "3", 2.7, "2.7"]
    recs = []
    for i, v in enumerate(vals):
        p = {"sbrn": f"2400000000{i}"}
        if v is not None:
            p["version"] = v
        recs.append(p)
    recs.append({"sbrn": "230045", "session_year": " "})
    recs.append({"sbrn": "AB12", "session_year": None})
    recs.append({"sbrn": "7", "session_year": ""})
    recs.append({"sbrn": "2499", "academic_status": None, "is_deleted": None})
    recs.append({"sbrn": ""})
    out = {r["sbrn"]: r for r in S.student_records(uploads(spark, [("students", "students", recs)]))[0].collect()}
    assert [out[f"2400000000{i}"]["version"] for i in range(7)] == [1, 1, 0, 1, 3, 2, 1]
    assert out["24000000000"]["academic_status"] == "REGULAR" and out["24000000000"]["is_deleted"] == 0
    assert out["2499"]["academic_status"] is None and out["2499"]["is_deleted"] is None
    assert (out["230045"]["session_year"], out["AB12"]["session_year"], out["7"]["session_year"]) == ("2023", None, "")
    assert "" not in out


def test_subject_marks_cleaning(spark):
    marks = ["87.5", " 12 ", "AB", "", None, 40, "1d"]
    recs = [{"sbrn": "s", "semester": "S1", "subject_id": f"X{i}", "attempt": 1, "marks_obtained": m}
            for i, m in enumerate(marks)]
    stored = table(spark, "result_subjects", [])
    res = S.sync_result_subjects(stored, uploads(spark, [("result_subjects", "result_subjects", recs)]))
    got = {r["subject_id"]: r["marks_obtained"] for r in res.table.collect()}
    assert [got[f"X{i}"] for i in range(len(marks))] == [87.5, 12.0, None, None, None, 40.0, None]


def test_schema_type_names(spark):
    up = uploads(spark, [("schema", "rooms", [{"fee": "real", "scan": "BLOB", "remark": "VARCHAR(9)", "x": None,
                                              "": "TEXT", "room_id": "INTEGER"}]),
                         ("schema", "lab_batches", [{"code": "TEXT"}, {"code": "TEXT", "credits": "integer"}]),
                         ("schema", "empty_one", [{" ": "TEXT"}]),
                         ("schema", "rooms", ["[1, 2]"])])
    changes, rejected = evolve_schema(spark, up)
    got = [tuple(r) for r in changes.collect()]
    assert got == [(1, "rooms", "fee", "double", "added"), (1, "rooms", "scan", "binary", "added"),
                   (1, "rooms", "remark", "string", "added"), (1, "rooms", "x", "string", "added"),
                   (2, "lab_batches", "code", "string", "created"), (2, "lab_batches", "credits", "int", "added")]
    assert [r["upload_id"] for r in rejected.collect()] == [4]


def test_legacy_subjects_expand_per_mapped_semester(spark):
    from rollbook.operators.admin import legacy_subjects

    up = uploads(spark, [
        ("legacy", "legacy_subjects", [{"subject_id": "X", "subject_name": "first", "department": "D", "type": "T"},
                                       {"subject_id": "X", "subject_name": "second", "department": "D", "type": "T"},
                                       {"subject_id": "Y", "subject_name": "y", "department": "D", "type": "T"}]),
        ("legacy", "legacy_subject_semesters", [{"subject_id": "X", "semester": "S1"},
                                                {"subject_id": "X", "semester": "S2"},
                                                {"subject_id": "X", "semester": "S1"}]),
    ])
    stored = table(spark, "subjects", [{"subject_id": "X", "semester": "S2", "department": "D", "subject_name": "old"}])
    new, attempted = legacy_subjects(stored, up)
    assert sorted(map(tuple, new.collect())) == [("X", "first", "D", "S1", "T")]
    assert attempted.first()[0] == 6


def test_conform_rows_casts_defaults_and_violations(spark):
    from rollbook.operators.schema import conform_rows
    from rollbook.sources.tables import SPECS

    raw = spark.createDataFrame([("1", "CSE"), ("2", "CSE"), ("3", None), ("x", "ECE")], "id string, name string")
    ok, bad = conform_rows(raw, SPECS["departments"], dt.datetime(2024, 12, 1))
    assert sorted(map(tuple, ok.select("id", "name").collect()), key=repr) == [(1, "CSE"), (3, None), (None, "ECE")]
    assert [(r["id"], r["rule"]) for r in bad.collect()] == [(2, "duplicate_name")]
    assert ok.schema["last_updated"].dataType.typeName() == "timestamp_ntz"
    assert ok.collect()[0]["last_updated"] == dt.datetime(2024, 12, 1)


def test_student_uploads_with_unusable_versions_or_times_are_rejected(spark):
    ok = {"sbrn": "a", "version": 2, "last_updated": "2024-09-01T10:00:00"}
    bad = [{**ok, "version": 3_000_000_000}, {**ok, "version": "3000000000"}, {**ok, "version": -3e9}, {**ok, "last_updated": "soon"}, {**ok, "deleted_at": "soon"}]
    fine = [{**ok, "version": "junk"}, {**ok, "last_updated": " ", "deleted_at": ""}, {**ok, "sbrn": "", "version": 3_000_000_000}]
    sent = uploads(spark, [("students", "students", [ok, r]) for r in bad + fine])
    rejected = S.sync_students(table(spark, "students", []), sent).rejected
    assert sorted(map(tuple, rejected.collect())) == [(1, "bad_version"), (2, "bad_version"), (3, "bad_version"), (4, "bad_time"), (5, "bad_time")]
