"""Client uploads: the ``sync_uploads`` log and the typed attendance change log.

Each ``sync_uploads`` row is one JSON record of one upload; ``(upload_id,
seq)`` is its arrival order and a record may be stored more than once as an
identical copy.  The payload text is parsed once into a VARIANT; every field
read after that goes through ``rollbook.functions.jsonvals``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions import jsonvals as J
from rollbook.functions.dates import parse_client_ts
from rollbook.functions.text import integer_text, is_blank

# The clock used for blank client timestamps when a job is run without one.
DEFAULT_NOW = _dt.datetime(2024, 12, 1, 0, 0, 0)


def now_col(now) -> Column:
    return F.lit(now if now is not None else DEFAULT_NOW).cast("timestamp_ntz")


def route_records(uploads: DataFrame, route: str, table_names: tuple[str, ...] | None = None) -> DataFrame:
    """Records of one route with the parsed payload ``v`` and ``valid`` (a JSON object).

    The route filter is a plain equality and reaches the Parquet scan.
    """
    rows = uploads.where(F.col("route") == F.lit(route))
    if table_names is not None:
        rows = rows.where(F.col("table_name").isin(*table_names))
    v = J.parse_payload(F.col("payload"))
    return rows.withColumn("v", v).withColumn("valid", J.is_object(F.col("payload"), F.col("v")))


def ts_field(v: Column, name: str) -> tuple[Column, Column]:
    """(value, bad) for a timestamp field: bad when non-blank text does not parse."""
    t = J.text(v, name)
    ts = parse_client_ts(t)
    return ts, (~is_blank(t)) & ts.isNull()


def int_field(v: Column, name: str) -> tuple[Column, Column]:
    """(value, bad) for an integer field as a strict column would accept it.

    A JSON integer or text holding an integer is accepted; a fractional
    number is rounded; other values are bad.  Absent and null give NULL.
    """
    num = J.typed(v, name, "double")
    val = (F.when(J.is_number(v, name), F.round(num).cast("long"))
           .when(J.is_string(v, name), integer_text(J.text(v, name)).cast("long")))
    fits = val.isNull() | val.between(-2147483648, 2147483647)
    present_value = J.present(v, name) & ~J.is_json_null(v, name)
    bad = present_value & (val.isNull() | ~fits)
    return F.when(fits, val).cast("int"), bad


def long_field(v: Column, name: str) -> tuple[Column, Column]:
    num = J.typed(v, name, "double")
    val = (F.when(J.is_number(v, name), F.round(num).cast("long"))
           .when(J.is_string(v, name), F.regexp_replace(J.text(v, name), r"^\s+|\s+$", "").try_cast("long")))
    present_value = J.present(v, name) & ~J.is_json_null(v, name)
    return val, present_value & val.isNull()


def double_field(v: Column, name: str) -> tuple[Column, Column]:
    """(value, bad) for a numeric field kept as given: a JSON number, or text
    that reads as a number with surrounding white space; other text is bad."""
    val = J.number_or_decimal_text(v, name)
    present_value = J.present(v, name) & ~J.is_json_null(v, name)
    return val, present_value & val.isNull()


def date_field(v: Column, name: str) -> tuple[Column, Column]:
    from rollbook.functions.dates import parse_ymd

    t = J.text(v, name)
    d = parse_ymd(F.regexp_replace(t, r"^\s+|\s+$", ""))
    return d, t.isNotNull() & d.isNull()


def field_of_type(v: Column, name: str, dtype) -> tuple[Column, Column]:
    """(value, bad) of a payload field for a column of ``dtype``."""
    from pyspark.sql import types as T

    if isinstance(dtype, T.TimestampNTZType):
        return ts_field(v, name)
    if isinstance(dtype, T.IntegerType):
        return int_field(v, name)
    if isinstance(dtype, T.LongType):
        return long_field(v, name)
    if isinstance(dtype, T.DoubleType):
        return double_field(v, name)
    if isinstance(dtype, T.DateType):
        return date_field(v, name)
    if isinstance(dtype, T.BinaryType):
        return J.text(v, name).cast("binary"), F.lit(False)
    return J.text(v, name), F.lit(False)
