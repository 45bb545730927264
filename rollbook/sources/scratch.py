"""Intermediate tables in the folder that all executors share.

Iterative jobs and jobs that read a costly result several times write it here
and read it again, which cuts the lineage: a lost executor costs the tasks it
was running, not the work before them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from rollbook.session import ensure_checkpoint_dir


def saved(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as Parquet under the session's checkpoint folder and return the written table."""
    path = f"{ensure_checkpoint_dir(rows.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
