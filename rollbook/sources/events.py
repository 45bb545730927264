"""The table of table_updated events, which tells desktops what to pull.

It is a folder of Parquet files that only grows, so a notifier can follow it as
a stream.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

EVENT_SCHEMA = "source string, request_id long, event string, table_name string"
REQUEST = ["source", "request_id", "table_name"]


def events(spark: SparkSession, folder: str) -> DataFrame:
    """All events written so far."""
    try:
        return spark.read.schema(EVENT_SCHEMA).parquet(folder)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], EVENT_SCHEMA)


def append_events(new: DataFrame, folder: str) -> DataFrame:
    """Add the events of requests that have none yet, and return all events.

    Running a job again, or giving it the same requests twice, adds nothing.
    """
    new.dropDuplicates(REQUEST).join(events(new.sparkSession, folder), REQUEST, "left_anti")\
        .select("source", "request_id", "event", "table_name").write.mode("append").parquet(folder)
    return events(new.sparkSession, folder)


def event_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The events as a stream."""
    return spark.readStream.schema(EVENT_SCHEMA).parquet(folder)
