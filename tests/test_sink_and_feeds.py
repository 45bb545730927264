import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from rollbook.plans import admin, audit, feeds
from rollbook.sources import sink
from rollbook.sources.events import EVENT_SCHEMA, append_events, event_stream
from rollbook.sources.tables import STORED_TABLES, Snapshot
from tests.edge_inputs import table


def test_table_feed_rejects_login_table(spark, sf001):
    with pytest.raises(ValueError):
        feeds.table_feed(spark, sf001, "users")


def test_tables_written_together_appear_together(spark):
    root = tempfile.mkdtemp(prefix="run-sink-")
    sink.commit({"a": spark.range(1), "b": spark.range(1)}, root)
    broken = spark.range(2).selectExpr("raise_error('stopped by the test') AS id")
    with pytest.raises(Exception):
        sink.commit({"a": spark.range(2), "b": broken}, root)
    assert {n: df.count() for n, df in sink.committed(spark, root).items()} == {"a": 1, "b": 1}
    sink.commit({"a": spark.range(3), "b": spark.range(3)}, root)
    assert {n: df.count() for n, df in sink.committed(spark, root).items()} == {"a": 3, "b": 3}


def test_reset_tables_are_written_empty(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-sink-")
    rows = admin.reset_tables(spark, sf001, root).collect()
    assert all(r["rows_before"] > 0 and r["rows_after"] == 0 for r in rows) and len(rows) == 9
    assert all(df.count() == 0 for df in sink.committed(spark, root).values())


@pytest.mark.parametrize("name", ["faculty_feed", "timetable_feed", "attendance_feed", "table_feed"])
def test_feeds_report_count_and_cursor(spark, sf001, name):
    report = Observation(name)
    rows = getattr(feeds, name)(spark, sf001, since="2024-09-01", report=report).collect()
    assert report.get == {"count": len(rows), "latest_sync": max((r["last_updated"] for r in rows), default=None)}


def test_events_are_added_once_and_can_be_followed(spark):
    folder = tempfile.mkdtemp(prefix="run-events-") + "/events"
    first = spark.createDataFrame([("sync_uploads", 1, "table_updated", "students")] * 2, EVENT_SCHEMA)
    more = spark.createDataFrame([("sync_uploads", 1, "table_updated", "rooms"), ("sync_uploads", 2, "table_updated", "students")], EVENT_SCHEMA)
    assert append_events(first, folder).count() == 1
    assert append_events(first.unionByName(more), folder).count() == 3
    assert append_events(more, folder).count() == 3
    query = event_stream(spark, folder).writeStream.format("memory").queryName("followed_events").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("followed_events").count() == 3


def test_recorded_schemas_read_old_files(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-schemas-")
    changes = admin.sync_schema(spark, sf001, root).collect()
    schemas = admin.recorded_schemas(spark, root)
    assert changes and all(r["column_name"].lower() in map(str.lower, schemas[r["table_name"]].names) for r in changes)
    schemas["faculty"].add("office", "string")
    rows = Snapshot(spark, sf001, schemas)("faculty")
    assert rows.columns[-1] == "office" and rows.where("office is not null").count() == 0
    assert rows.drop("office").exceptAll(Snapshot(spark, sf001)("faculty")).count() == 0 < rows.count()


def test_quarantine_holds_every_violation(spark, data_root):
    for scale in ("sf0.001", "odd"):
        counts, quarantine = audit.validate_tables_result(spark, f"{data_root}/{scale}")
        held = {tuple(r)[:3]: r["n"] for r in quarantine.groupBy("table_name", "rule", "key_name").agg(F.sum("copies").alias("n")).collect()}
        assert held == {tuple(r)[:3]: r["violations"] for r in counts.collect() if r["violations"]}


def test_all_tables_feed_counts_and_cursors(spark, sf001):
    from pyspark.sql import functions as F

    from rollbook.sources.tables import STORED_TABLES, read_table

    rows, summary = feeds.all_tables_feed_result(spark, sf001, None)
    s = {r["table_name"]: r for r in summary.collect()}
    assert set(s) == set(STORED_TABLES)
    overall = None
    for name in STORED_TABLES:
        df = read_table(spark, sf001, name)
        assert s[name]["count"] == df.count()
        assert s[name]["tables"] == len(STORED_TABLES)
        if "last_updated" in df.columns:
            top = df.agg(F.max("last_updated")).first()[0]
            assert s[name]["latest_sync"] == top
            overall = top if overall is None or (top is not None and top > overall) else overall
        else:
            assert s[name]["latest_sync"] is None
    assert all(r["overall_latest_sync"] == overall for r in s.values())
    assert rows.count() == sum(r["count"] for r in s.values())
    later = feeds.all_tables_feed(spark, sf001, "2024-09-15T00:00:00+05:30")
    by_table = {r[0]: r[1] for r in later.groupBy("table_name").count().collect()}
    assert by_table["holidays"] == read_table(spark, sf001, "holidays").count()
    assert by_table.get("students", 0) == read_table(spark, sf001, "students").where(
        "last_updated > timestamp_ntz'2024-09-15 00:00:00'").count()
