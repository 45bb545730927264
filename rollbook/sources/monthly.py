"""Daily attendance kept in one folder for each calendar month.

A merge writes the months that it touches anew and leaves the files of all
others as they are.  The report of a merge is also the table of contents: for
every month, where its rows lie and what the merge did there.  So the figures
of untouched months are carried on without reading them.

Rows carry ``changed_by``, the upload that gave them their present values, and
``change``, what the merge that wrote them did: inserted, updated or nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.sources.tables import SPECS, conform
from rollbook.sources.versions import VersionedTables

DAILY = SPECS["attendance_daily"]
FIRST = -1  # version of the table as it was loaded


def month() -> Column:
    """The first day of a row's month."""
    return F.trunc("class_date", "month")


class MonthlyAttendance(VersionedTables):
    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, {})

    def load(self, stored: DataFrame) -> None:
        """Divide a stored attendance table into months, as the first version."""
        rows = conform(stored, DAILY, keep_extra=False).withColumns(
            {"changed_by": F.lit(None).cast("long"), "change": F.lit(None).cast("string")})
        self.replace(FIRST, rows, None, {})

    def rows(self, months: list[dt.date] | None = None, version: int | None = None) -> DataFrame:
        """Rows with ``changed_by`` and ``change``, of some months or all; only the folders of these months are read."""
        parts = self.table("months", version).select("month", "folder").collect()  # one row a month
        schema = self.spark.createDataFrame([], DAILY.schema).withColumns(
            {"changed_by": F.lit(None).cast("long"), "change": F.lit(None).cast("string")}).schema
        folders = [p["folder"] for p in parts if months is None or p["month"] in months]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def table(self, name: str, version: int | None = None) -> DataFrame:
        if name == "attendance_daily":
            return self.rows(version=version).select(*DAILY.names)
        return super().table(name, version)

    def replace(self, version: int, rows: DataFrame, uploads: DataFrame | None, sides: dict[str, DataFrame | None],
                touched: list[dt.date] = ()) -> DataFrame:
        """Write ``rows`` as the new content of the months ``touched`` and return the report.

        ``uploads`` counts the uploads that touched each month.  Months without rows are not listed.
        """
        folder = self.new_folder("attendance_daily", version)
        # Rows of a month come together in files of a good size; a month too large for one task gets several.
        rows.withColumn("month", month()).hint("rebalance", F.col("month")).write.partitionBy("month").parquet(folder)
        written = self.spark.read.schema(rows.withColumn("month", month()).schema).parquet(folder)
        figures = written.groupBy("month").agg(
            F.count_if(F.col("change") == "inserted").alias("inserted"), F.count_if(F.col("change") == "updated").alias("updated"),
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("attended") == 1).alias("present"), F.max("last_updated").alias("latest"))
        if uploads is None:
            uploads = self.spark.createDataFrame([], "month date, uploads long")
        report = figures.join(uploads, "month", "left").select(
            "month", F.coalesce("uploads", F.lit(0)).alias("uploads"), "inserted", "updated", "rows", "present", "latest",
            F.concat(F.lit(f"{folder}/month="), F.col("month").cast("string")).alias("folder"))
        if self.committed():
            nothing = {name: F.lit(0).cast("long") for name in ("uploads", "inserted", "updated")}
            report = report.unionByName(self.table("months").where(~F.col("month").isin(list(touched))).withColumns(nothing))
        self.commit(version, {"months": report.coalesce(1)}, sides)
        return self.table("months")
