"""The ordered upload job against a replay that applies one upload after another to plain dicts."""

import datetime as dt
import json
import os
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import types as T

from rollbook.operators import ordered as O
from rollbook.sources.tables import STORED_TABLES, Snapshot
from rollbook.streaming import ordered as SO


def comparable(record):
    def value(v):
        if isinstance(v, (dt.date, dt.datetime)):
            return v.isoformat()
        return float(v) if isinstance(v, int) else v

    return json.dumps({k: value(v) for k, v in record.items()}, sort_keys=True)


def stored_tables(spark, base):
    snapshot = Snapshot(spark, base)
    return snapshot, {n: [r.asDict() for r in snapshot(n).collect()] if n in STORED_TABLES else [] for n in SO.TABLES}


@pytest.mark.parametrize("progress,lowest,version", [
    ([], 5, None),
    ([(0, 1, 4)], 5, 0),
    ([(0, 1, 4)], 4, None),                       # an upload continues
    ([(0, 1, 4), (1, 5, 9)], 7, 0),               # a late one
    ([(0, 1, 4), (1, 5, 9), (2, 3, 9)], 10, 2),
    ([(0, 1, 4), (1, 5, 9), (2, 3, 9)], 5, None),  # version 0 lacks upload 3, and the others hold later ones
])
def test_start_version(progress, lowest, version):
    assert SO.start_version(progress, lowest) == version


def test_department_names_are_taken_only_by_accepted_uploads(spark):
    wanted = [(1, 1, "a"), (2, 1, "a"), (2, 2, "b"), (3, 1, "b"), (4, 1, "c"), (4, 2, "c"), (5, 1, "old"), (6, 1, None)]
    records = spark.createDataFrame([(u, s, None, n) for u, s, n in wanted], "upload_id long, seq int, id int, name string")
    taken = spark.createDataFrame([("old",)], "name string")
    assert {r[0] for r in O.reject_taken_names(records, taken).select("upload_id").collect()} == {2, 4, 5}
