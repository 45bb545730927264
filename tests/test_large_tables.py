"""Jobs whose work has to stay in proportion to their input.  All rows are made up for the tests."""

import datetime as dt
import os
import tempfile

from rollbook.operators import attendance as A
from rollbook.operators import sync as S
from rollbook.sources.tables import SPECS
from tests.edge_inputs import table
from tests.test_monthly_attendance import changes, day

T = dt.datetime(2024, 9, 1)


def stored_rows(spark, n):
    return table(spark, "attendance_daily", [
        {"sbrn": f"s{i}", "subject_id": "CS1", "subject": "CS1", "semester": "S1", "section": "all", "class_date": day(9, 2), "attended": 1,
         "last_updated": T} for i in range(n)])


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_rows_are_gathered_before_they_are_merged(spark):
    new = changes(spark, [(u, 0, day(10, 1), f"s{u % 3}", day(9, 2), 0, T + dt.timedelta(u)) for u in range(9)])
    ordered = S.with_order(new.select("upload_id", "seq", *SPECS["attendance_daily"].names), 1, "upload_id", "seq")
    merged = S.merge_attendance(stored_rows(spark, 4), ordered)
    assert "REPARTITION_BY_COL" in merged._jdf.queryExecution().executedPlan().toString()
    assert {(r.sbrn, r.attended, r.last_updated) for r in merged.collect()} == {
        ("s0", 0, T + dt.timedelta(6)), ("s1", 0, T + dt.timedelta(7)), ("s2", 0, T + dt.timedelta(8)), ("s3", 1, T)}


def test_term_report_counts_a_day_once(spark):
    rows = [("a", "CS1", "S1", "all", 1), ("a", "cs1 ", "s1", "A", 0), ("b", "CS1", "S1", "all", 0)]
    att = table(spark, "attendance_daily", [
        {"sbrn": s, "subject_id": c, "subject": c, "semester": sem, "section": sec, "class_date": day(9, 2), "attended": a, "last_updated": T}
        for s, c, sem, sec, a in rows])
    students = table(spark, "students", [{"sbrn": s, "department": "cse", "section": "A"} for s in "ab"])
    assert {tuple(r) for r in A.term_report(att, students).collect()} == {("a", "s1", "cs1", 1, 1, 1, 1.0), ("b", "s1", "cs1", 1, 1, 0, 0.0)}
