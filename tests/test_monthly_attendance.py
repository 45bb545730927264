"""Attendance kept in monthly parts, and what desktops receive of its changes."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rollbook.operators import sync as S
from rollbook.operators.missed import missed_changes
from rollbook.plans import monthly
from rollbook.sources.monthly import MonthlyAttendance
from rollbook.sources.tables import SPECS, read_table
from tests.edge_inputs import table
from tests.sequential_replay import upload_groups

KEY = S.ATT_KEY
CHANGE_SCHEMA = "upload_id long, seq int, received_at timestamp_ntz, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in SPECS["attendance_daily"].schema)


def files(root):
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def day(month, number):
    return dt.date(2024, month, number)


def changes(spark, rows):
    """rows: (upload, seq, received day, student, class date, attended, last_updated); made up for the tests."""
    full = [(u, s, dt.datetime.combine(r, dt.time(9)), sbrn, "CS1", "CS1", "S1", "all", date, attended, updated)
            for u, s, r, sbrn, date, attended, updated in rows]
    return spark.createDataFrame(full, CHANGE_SCHEMA)


def test_only_touched_months_are_written(spark):
    t = dt.datetime(2024, 9, 1)
    stored = table(spark, "attendance_daily", [
        {"sbrn": s, "subject_id": "CS1", "subject": "CS1", "semester": "S1", "section": "all", "class_date": d, "attended": a, "last_updated": t}
        for s, d, a in (("a", day(8, 5), 1), ("a", day(9, 5), 1), ("b", day(9, 5), 0), ("a", day(10, 1), 1))])
    root = tempfile.mkdtemp(prefix="run-monthly-")
    parts = MonthlyAttendance(spark, root)
    parts.load(stored)
    before = files(f"{root}/attendance_daily")
    new = changes(spark, [(1, 0, day(10, 2), "b", day(9, 5), 1, t + dt.timedelta(1)), (1, 1, day(10, 2), "c", day(9, 6), 1, None),
                          (2, 0, day(10, 2), "a", day(10, 1), 0, t - dt.timedelta(1)),
                          (3, 0, day(10, 2), "a", day(8, 5), 0, t + dt.timedelta(1)), (3, 1, day(10, 2), "a", day(8, 5), None, t)])
    report = {r["month"]: tuple(r)[1:5] for r in monthly.merge_changed_months(parts, new).drop("folder").collect()}
    # Upload 3 is rejected and touches nothing; upload 2 touches October without changing it.
    assert report == {day(8, 1): (0, 0, 0, 1), day(9, 1): (1, 1, 1, 3), day(10, 1): (1, 0, 0, 1)}
    assert before <= files(f"{root}/attendance_daily")
    folders = {r["month"]: r["folder"] for r in parts.table("months").collect()}
    assert f"v=-1" in folders[day(8, 1)] and "v=-1" not in folders[day(9, 1)] and "v=-1" not in folders[day(10, 1)]
    assert [tuple(r) for r in parts.side("rejected").collect()] == [(3, "null_attended")]
    assert {(r.sbrn, r.class_date): r.changed_by for r in parts.rows().where("changed_by is not null").collect()} == {
        ("b", day(9, 5)): 1, ("c", day(9, 6)): 1}


def test_monthly_table_equals_the_plain_merge_and_its_feed_misses_nothing(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-monthly-")
    stored, log = read_table(spark, sf001, "attendance_daily"), read_table(spark, sf001, "attendance_changes")
    monthly.attendance_by_month(spark, sf001, root)
    merged = {tuple(r[k] for k in KEY): r for r in S.sync_attendance(stored, log).table.collect()}
    parts = MonthlyAttendance(spark, root)
    assert {tuple(r[k] for k in KEY): r for r in parts.table("attendance_daily").collect()} == merged
    last = log.agg(F.max("upload_id")).first()[0]
    rows, report = monthly.reliable_attendance_feed_report(spark, sf001, last // 2, root)
    pulled = {tuple(r[k] for k in KEY): r for r in rows.drop("changed_by").collect()}
    assert report.get == {"count": len(pulled), "cursor": last} and pulled
    earlier = {tuple(r[k] for k in KEY): r for r in S.sync_attendance(stored, log.where(F.col("upload_id") <= last // 2)).table.collect()}
    assert {**earlier, **pulled} == merged
    assert monthly.changed_attendance(parts, last).count() == 0 and monthly.changed_attendance(parts, None).count() == len(merged)


def replay_days(stored, log):
    """Merge and pull day by day, as the service and a desktop would."""
    central = {tuple(r[k] for k in KEY): (r["attended"], r["last_updated"], None) for r in stored}
    copy = {k: v[:2] for k, v in central.items()}
    cursor = max((v[1] for v in copy.values() if v[1]), default=None)
    uploads = upload_groups(log)
    days = {u: max(r["received_at"] for r in rows).date() for u, rows in uploads.items()}
    for today in sorted(set(days.values())):
        for u in sorted(u for u, d in days.items() if d == today):
            if any(r[c] is None for r in uploads[u] for c in S.ATT_NOT_NULL):
                continue
            for r in uploads[u]:
                k, new = tuple(r[c] for c in KEY), (r["attended"], r["last_updated"], today)
                if k not in central or central[k][1] and new[1] and central[k][1] < new[1]:
                    central[k] = new
        pulled = {k: v[:2] for k, v in central.items() if cursor is None or v[1] and v[1] > cursor}
        copy.update(pulled)
        cursor = max((v[1] for v in pulled.values() if v[1]), default=cursor)
    return {k: (*v[:2], copy.get(k, (None,))[0], v[2]) for k, v in central.items() if k not in copy or copy[k][1] != v[1]}


@pytest.mark.parametrize("case", ["tables", "made up", "nothing stored"])
def test_missed_changes_equal_a_replay_day_by_day(spark, sf001, case):
    stored, log = read_table(spark, sf001, "attendance_daily"), read_table(spark, sf001, "attendance_changes")
    if case != "tables":
        t = dt.datetime(2024, 9, 1)
        log = changes(spark, [(u, s, day(9, 2 + u % 5), f"s{(u * 7 + s) % 11}", day(9, 1), u % 2, t + dt.timedelta((u * 5 + s * 3) % 9) if (u + s) % 6 else None)
                              for u in range(40) for s in range(3)])
        stored = stored.limit(0) if case == "nothing stored" else table(spark, "attendance_daily", [
            {"sbrn": f"s{i}", "subject_id": "CS1", "subject": "CS1", "semester": "S1", "section": "all", "class_date": day(9, 1), "attended": 1,
             "last_updated": t + dt.timedelta(i) if i else None} for i in range(4)])
    want = replay_days([r.asDict() for r in stored.collect()], [r.asDict() for r in log.collect()])
    got = {tuple(r[k] for k in KEY): (r["attended"], r["last_updated"], r["held"], r["merged_on"]) for r in missed_changes(stored, log).collect()}
    assert got == want and (want or case == "nothing stored")
