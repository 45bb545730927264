"""Small hand-built inputs for edge-case tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from rollbook.sources.tables import SPECS

UPLOAD_SCHEMA = ("upload_id long, seq int, client_id string, received_at timestamp_ntz, route string, "
                 "table_name string, payload string")
T0 = dt.datetime(2024, 10, 2, 9, 0)


def uploads(spark, batches):
    """batches: list of (route, table_name, [payload dict or raw text, ...]); upload ids 1, 2, ..."""
    rows = []
    for u, (route, table, recs) in enumerate(batches, start=1):
        for s, p in enumerate(recs):
            text = p if isinstance(p, str) else json.dumps(p)
            rows.append((u, s, "desk-test", T0, route, table, text))
    return spark.createDataFrame(rows, UPLOAD_SCHEMA)


def table(spark, name, rows):
    """A stored table from partial dicts; missing columns are NULL."""
    spec = SPECS[name]
    full = [tuple(r.get(c) for c in spec.names) for r in rows]
    return spark.createDataFrame(full, spec.schema)
