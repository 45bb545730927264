"""Table specs of the attendance service and readers for stored snapshots.

A spec holds a table's schema, primary key and column defaults.  Spark does
not enforce keys, so key uniqueness is an invariant that the merge jobs keep.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()
DT = T.DateType()
TS = T.TimestampNTZType()


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple  # ((name, DataType), ...)
    key: tuple
    # Defaults used when a column is filled for a new row.  "now" marks the
    # caller's clock, passed in explicitly by every job.
    defaults: dict = field(default_factory=dict)
    required: tuple = ()
    generated: str | None = None  # surrogate id column, if any
    has_last_updated: bool = True

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    def dtype(self, col: str) -> T.DataType:
        return dict(self.columns)[col]


STUDENT_COLUMNS = (
    ("sbrn", S), ("sync_id", S), ("name", S), ("department", S), ("semester", S), ("section", S),
    ("session_year", S), ("mobile_no", S), ("father_name", S), ("district", S), ("photo", S),
    ("dob", S), ("address", S), ("state", S), ("pincode", S), ("gender", S), ("sr_no", S),
    ("course", S), ("batch", S), ("admission_date", S), ("year_semester", S),
    ("academic_status", S), ("last_updated", TS), ("version", I), ("sync_pending", I),
    ("is_deleted", I), ("deleted_at", TS), ("status_locked", I), ("status_priority", I),
)

SPECS: dict[str, TableSpec] = {}


def _add(spec: TableSpec) -> None:
    SPECS[spec.name] = spec


_add(TableSpec("students", STUDENT_COLUMNS, ("sbrn",),
               {"academic_status": "REGULAR", "last_updated": "now", "version": 1,
                "sync_pending": 0, "is_deleted": 0, "status_locked": 0}))
_add(TableSpec("faculty", (("faculty_id", S), ("name", S), ("department", S), ("mobile", S), ("email", S),
                           ("designation", S), ("last_updated", TS), ("version", I), ("is_deleted", I)),
               ("faculty_id",), {"last_updated": "now", "version": 1, "is_deleted": 0}))
_add(TableSpec("subjects", (("subject_id", S), ("subject_name", S), ("department", S), ("semester", S),
                            ("type", S)),
               ("subject_id", "semester", "department"), required=("subject_name",), has_last_updated=False))
_add(TableSpec("rooms", (("room_id", S), ("room_name", S), ("capacity", I), ("last_updated", TS)),
               ("room_id",), {"last_updated": "now"}))
_add(TableSpec("departments", (("id", I), ("name", S), ("last_updated", TS)), ("id",),
               {"last_updated": "now"}, generated="id"))
_add(TableSpec("faculty_subject_map", (("faculty_id", S), ("subject_id", S), ("department", S), ("semester", S),
                                       ("section", S), ("last_updated", TS)),
               ("faculty_id", "subject_id", "semester", "department", "section"), {"last_updated": "now"}))
_add(TableSpec("timetable_slots", (("id", L), ("department", S), ("semester", S), ("section", S), ("day", S),
                                   ("period_no", I), ("period_len", I), ("type", S), ("subject_id", S),
                                   ("faculty_id", S), ("room", S), ("last_updated", TS), ("version", I),
                                   ("sync_pending", I)),
               ("id",), {"last_updated": "now", "version": 1, "sync_pending": 0},
               required=("department", "semester", "section", "day", "period_no"), generated="id"))
_add(TableSpec("semester_dates", (("department", S), ("semester", S), ("start_date", DT), ("end_date", DT)),
               ("department", "semester"), has_last_updated=False))
_add(TableSpec("holidays", (("date", DT), ("description", S)), ("date",), has_last_updated=False))
_add(TableSpec("attendance_daily", (("sbrn", S), ("subject_id", S), ("subject", S), ("semester", S),
                                    ("section", S), ("class_date", DT), ("attended", I),
                                    ("last_updated", TS)),
               ("sbrn", "subject_id", "semester", "section", "class_date"), {"last_updated": "now"},
               required=("subject", "attended")))
_add(TableSpec("activity_attendance", (("id", I), ("sbrn", S), ("activity_type", S), ("activity_name", S),
                                       ("date", DT), ("weightage", D), ("semester", S), ("section", S),
                                       ("last_updated", TS), ("version", I), ("sync_pending", I)),
               ("id",), {"weightage": 1.0, "last_updated": "now", "version": 1, "sync_pending": 0},
               required=("sbrn",), generated="id"))
_add(TableSpec("results_semester", (("id", L), ("sbrn", S), ("semester", S), ("attempt", I), ("total_marks", D),
                                    ("percentage", D), ("result_status", S), ("sgpa", D), ("created_at", TS),
                                    ("last_updated", TS), ("version", I)),
               ("sbrn", "semester", "attempt")))
_add(TableSpec("result_subjects", (("id", L), ("sbrn", S), ("semester", S), ("subject_id", S), ("attempt", I),
                                   ("marks_obtained", D), ("max_marks", D), ("grade", S), ("status", S),
                                   ("last_updated", TS), ("version", I)),
               ("sbrn", "semester", "subject_id", "attempt")))
_add(TableSpec("users", (("username", S), ("password", S), ("role", S)), ("username",), has_last_updated=False))

# Tables whose snapshots are stored as Parquet files and can be synced.
STORED_TABLES = ("students", "faculty", "subjects", "timetable_slots", "semester_dates", "holidays",
                 "attendance_daily", "results_semester", "result_subjects")
# Tables the generic upload may never write.
EXCLUDED_FROM_SYNC = ("users",)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a stored snapshot.  Columns come back in the file's order."""
    return spark.read.parquet(table_path(base_dir, name))


def read_stored(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a stored snapshot conformed to its spec (missing spec columns as NULL)."""
    df = read_table(spark, base_dir, name)
    spec = SPECS.get(name)
    if spec is None:
        return df
    return conform(df, spec)


def named(column: str) -> Column:
    """The column of exactly this name.  Columns that clients add may hold dots or spaces."""
    return F.col("`" + column.replace("`", "``") + "`")


def with_added_columns(spec: TableSpec, stored: DataFrame) -> TableSpec:
    """The spec with the columns that clients have added to the stored table."""
    added = tuple((f.name, f.dataType) for f in stored.schema if f.name not in spec.names)
    return replace(spec, columns=spec.columns + added)


def conform(df: DataFrame, spec: TableSpec, keep_extra: bool = True) -> DataFrame:
    """Select the spec's columns in spec order, casting and adding missing ones as NULL."""
    have = set(df.columns)
    cols = []
    for n, t in spec.columns:
        cols.append((named(n).cast(t) if n in have else F.lit(None).cast(t)).alias(n))
    if keep_extra:
        cols += [named(c) for c in df.columns if c not in dict(spec.columns)]
    return df.select(*cols)


def default_value(spec: TableSpec, col: str, now: Column) -> Column:
    """The column default as a typed literal; NULL when the column has none."""
    t = spec.dtype(col)
    d = spec.defaults.get(col)
    if d is None:
        return F.lit(None).cast(t)
    if d == "now":
        return now.cast(t)
    return F.lit(d).cast(t)


def empty_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    return spark.createDataFrame([], spec.schema)


class Snapshot:
    """The stored tables of one folder; calling it with a name reads that table.

    ``schemas`` are recorded table schemas.  A table is read under its recorded
    schema, so files written before a column was added give NULL for it.
    """

    def __init__(self, spark: SparkSession, base_dir: str, schemas: dict[str, T.StructType] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.schemas = schemas or {}

    def __call__(self, name: str) -> DataFrame:
        if name in self.schemas:
            rows = self.spark.read.schema(self.schemas[name]).parquet(table_path(self.base_dir, name))
            return conform(rows, SPECS[name]) if name in SPECS else rows
        return read_stored(self.spark, self.base_dir, name)
