"""Columns that clients add to stored tables, and the ids and checks of generic uploads.  All rows are made up."""

import datetime as dt

import pytest
from rollbook.operators import sync as S
from rollbook.operators.admin import append_students
from rollbook.operators.schema import conform_rows, evolve_schema
from rollbook.sources.tables import SPECS
from tests.edge_inputs import table, uploads

NOW = dt.datetime(2024, 12, 1)
T0 = "2024-09-01T10:00:00"
SLOT = {"department": "CSE", "semester": "S1", "section": "A", "day": "Mon", "period_no": 1}
KEYS = {
    "students": {"sbrn": "s1"},
    "faculty": {"faculty_id": "f1"},
    "result_subjects": {"sbrn": "s1", "semester": "S1", "subject_id": "X", "attempt": 1},
    "results_semester": {"sbrn": "s1", "semester": "S1", "attempt": 1},
    "attendance_daily": {"sbrn": "s1", "subject_id": "X", "semester": "S1", "section": "A", "class_date": "2024-09-02"},
}


def added_values(df, **where):
    return [(r["remark"], r["shoe.size"]) for r in df.collect() if all(r[k] == v for k, v in where.items())]


def test_an_explicit_null_is_not_replaced_by_a_default(spark):
    raw = spark.createDataFrame([("r1", None)], "room_id string, last_updated timestamp_ntz")
    assert conform_rows(raw, SPECS["rooms"], NOW)[0].first()["last_updated"] is None
    assert conform_rows(raw.drop("last_updated"), SPECS["rooms"], NOW)[0].first()["last_updated"] == NOW
