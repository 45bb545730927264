"""Additive schema evolution from client schema descriptions, and start-up column repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from rollbook.operators.merge import drop_rejected, rejected_uploads
from rollbook.sources.tables import SPECS, TableSpec, default_value
from rollbook.sources.uploads import now_col, route_records

# Columns of the three arrival logs, which a client may also extend.
LOG_COLUMNS = {
    "attendance_changes": ("upload_id", "seq", "client_id", "received_at", "sbrn", "subject_id", "subject",
                           "semester", "section", "class_date", "attended", "last_updated"),
    "attendance_sheets": ("sheet_id", "received_at", "client_id", "department", "semester", "section", "subject",
                          "date", "attendance", "override"),
    "sync_uploads": ("upload_id", "seq", "client_id", "received_at", "route", "table_name", "payload"),
}

# Type names a client may send, upper-cased, and the Spark type each maps
# to; every other name (or null) maps to string.
TYPE_NAMES = {"TEXT": "string", "INTEGER": "int", "REAL": "double", "BLOB": "binary"}


def known_columns(spark: SparkSession) -> DataFrame:
    """(table_name, column_name) of every table known before any schema upload."""
    rows = [(t, c) for t, spec in SPECS.items() for c in spec.names]
    rows += [(t, c) for t, cols in LOG_COLUMNS.items() for c in cols]
    return spark.createDataFrame(rows, "table_name string, column_name string")


def evolve_schema(spark: SparkSession, uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply schema-route records in (upload_id, seq) order.

    Returns (changes, rejected).  changes has one row per created or added
    column in the order applied: an unknown table is created with its
    non-blank columns (action created) by the first record that has any; a
    known or created table gains each column whose exact name it lacks
    (action added).  Nothing is dropped or retyped.
    """
    rows = route_records(uploads, "schema")
    rejected = rejected_uploads(rows, ~F.col("valid"), F.lit("invalid_payload"))
    ok = drop_rejected(rows, rejected).select("upload_id", "seq", "table_name", "payload", "v")
    cols = ok.select("upload_id", "seq", "table_name",
                     F.posexplode(F.json_object_keys("payload")).alias("pos", "column_name"),
                     F.try_variant_get(F.col("v"), "$", "map<string,string>").alias("_m"))
    cols = cols.where(F.trim("column_name") != F.lit("")).select(
        "upload_id", "seq", "pos", "table_name", "column_name",
        F.coalesce(F.element_at(F.create_map(*[x for k, v in TYPE_NAMES.items() for x in (F.lit(k), F.lit(v))]),
                                F.upper(F.element_at("_m", F.col("column_name")))),
                   F.lit("string")).alias("column_type"))
    known = known_columns(spark)
    known_tables = known.select("table_name").distinct().withColumn("_known", F.lit(True))
    first = (cols.groupBy("table_name", "column_name")
             .agg(F.min(F.struct("upload_id", "seq", "pos", "column_type")).alias("f"))
             .join(known, ["table_name", "column_name"], "left_anti"))
    creator = (cols.groupBy("table_name").agg(F.min(F.struct("upload_id", "seq")).alias("c"))
               .join(known_tables, "table_name", "left"))
    out = first.join(creator, "table_name").select(
        F.col("f.upload_id").alias("upload_id"), "table_name", "column_name", F.col("f.column_type").alias("column_type"),
        F.when(F.col("_known").isNull() & (F.col("f.upload_id") == F.col("c.upload_id"))
               & (F.col("f.seq") == F.col("c.seq")), F.lit("created")).otherwise(F.lit("added")).alias("action"),
        F.col("f.seq").alias("_seq"), F.col("f.pos").alias("_pos"))
    return out.orderBy("upload_id", "_seq", "_pos").drop("_seq", "_pos"), rejected


def table_schemas(known: dict[str, StructType], changes: DataFrame) -> dict[str, StructType]:
    """The schema of every table after ``changes`` from ``evolve_schema``, new columns last.

    A name that differs from an earlier column only in case adds nothing, since Spark would take one for the other.
    """
    out = {name: StructType(list(schema.fields)) for name, schema in known.items()}
    for _, table, column, kind, _ in changes.collect():  # one row for each column
        schema = out.setdefault(table, StructType())
        if column.lower() not in map(str.lower, schema.names):
            schema.add(column, DataType.fromDDL(kind))
    return out


def widened(tables: dict[str, DataFrame], changes: DataFrame) -> dict[str, DataFrame]:
    """The tables with the columns that schema uploads have added to them, NULL in every stored row.

    ``changes`` comes from ``evolve_schema``.  Only column names of the given
    tables are read from it, so its size here is that of their schemas.  A
    name that differs from an earlier column only in case adds nothing, since
    Spark would take one for the other.
    """
    added = (changes.where((F.col("action") == "added") & F.col("table_name").isin(*tables))
             .select("table_name", "column_name", "column_type").collect())
    out = dict(tables)
    for name, column, kind in sorted(added):
        if column.lower() not in map(str.lower, out[name].columns):
            out[name] = out[name].select("*", F.lit(None).cast(kind).alias(column))
    return out


def backfill_columns(df: DataFrame, spec: TableSpec, now=None, skip: tuple = ("status_priority",)) -> DataFrame:
    """Bring an old snapshot to the spec's schema: missing columns take their defaults.

    Columns already present keep their values and types.
    """
    n = now_col(now)
    add = {c: default_value(spec, c, n) for c in spec.names if c not in df.columns and c not in skip}
    out = df.withColumns(add)
    return out.select(*[c for c in spec.names if c in out.columns], *[c for c in df.columns if c not in spec.names])


def conform_rows(df: DataFrame, spec: TableSpec, now=None, stored: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Cast rows to a table's declared types and defaults, and split off constraint violations.

    Returns (valid, violations).  Values are cast with ``try_cast`` (an
    unparsable value becomes NULL rather than failing the job), omitted
    columns take their defaults (an explicit NULL stays), and a row is a violation when a key or
    required column is NULL, with ``rule`` naming the first broken rule.
    For ``departments`` a name already used by an earlier row (by id) is a
    violation too, which keeps names unique.

    With the ``stored`` table given, new rows must also have keys that it lacks
    and that no other new row has.
    """
    n = now_col(now)
    cols = []
    for c, t in spec.columns:
        if c in df.columns:
            cols.append(F.col(c).try_cast(t).alias(c))
        else:
            cols.append(default_value(spec, c, n).alias(c))
    rows = df.select(*cols)
    rule = None
    for c in list(spec.key) + [r for r in spec.required if r not in spec.key]:
        if c == spec.generated:
            continue
        cond = F.col(c).isNull()
        label = F.lit(f"null_{c}")
        rule = F.when(cond, label) if rule is None else rule.when(cond, label)
    if spec.name == "departments":
        # The first id per name comes from a partial aggregate, so a name
        # repeated by many rows does not gather on one task.
        first = rows.where(F.col("name").isNotNull()).groupBy("name").agg(F.min("id").alias("_first_id"))
        rows = rows.join(first, "name", "left").select(*spec.names, "_first_id")
        cond = F.col("_first_id").isNotNull() & (F.col("id") != F.col("_first_id"))
        rule = F.when(cond, F.lit("duplicate_name")) if rule is None else rule.when(cond, F.lit("duplicate_name"))
    if stored is not None:
        key = list(spec.key)
        taken = stored.select(*key).distinct().withColumn("_taken", F.lit(True))
        often = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"))
        rows = rows.join(taken, key, "left").join(often, key, "left")
        cond = F.col("_taken") | (F.col("_rows") > 1)
        rule = F.when(cond, F.lit("duplicate_key")) if rule is None else rule.when(cond, F.lit("duplicate_key"))
    if rule is None:
        return rows, rows.limit(0).withColumn("rule", F.lit(None).cast("string"))
    tagged = rows.withColumn("rule", rule).select(*spec.names, "rule")
    return tagged.where(F.col("rule").isNull()).drop("rule"), tagged.where(F.col("rule").isNotNull())
