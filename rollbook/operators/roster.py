"""Student roster reads: class lists, departments, semesters and session years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import fold_ci, fold_ci_null, is_blank


def roster_active(students: DataFrame) -> Column:
    """Students that may be marked: not locked, and status NULL or ACTIVE in any case.

    REGULAR, blank and padded statuses do not pass.
    """
    return ((F.coalesce(F.col("status_locked"), F.lit(0)) == F.lit(0))
            & (F.upper(F.coalesce(F.col("academic_status"), F.lit("ACTIVE"))) == F.lit("ACTIVE")))


def class_roster(students: DataFrame, department: str, semester: str, section: str) -> DataFrame:
    """Active students of a class ordered by roll number; section ``all`` lists every section.

    Department, semester and section compare lower-cased with NULL read as
    empty text; no trimming.  Soft-deleted students are listed.
    """
    cond = ((fold_ci_null("department") == F.lower(F.lit(department)))
            & (fold_ci_null("semester") == F.lower(F.lit(semester))))
    if section.lower() != "all":
        cond = cond & (fold_ci_null("section") == F.lower(F.lit(section)))
    return (students.where(cond & roster_active(students))
            .select("sbrn", "name", "department", "semester", "section").orderBy("sbrn"))


def list_departments(students: DataFrame) -> DataFrame:
    """Distinct non-NULL departments, byte-exact, ascending."""
    return students.where(F.col("department").isNotNull()).select("department").distinct().orderBy("department")


def list_semesters(students: DataFrame, department: str) -> DataFrame:
    """Distinct semesters (NULL kept, last) of a department matched lower-cased."""
    return (students.where(fold_ci("department") == F.lower(F.lit(department)))
            .select("semester").distinct().orderBy(F.col("semester").asc_nulls_last()))


def session_year_from_sbrn(sbrn: Column, current: Column) -> Column:
    """2000 plus the two leading digits of the roll number, as text.

    A roll number not starting with two digits gives NULL; a one-character
    roll number keeps the current value.
    """
    return (F.when(F.length(sbrn) == 1, current)
            .when(F.substring(sbrn, 1, 2).rlike(r"^[0-9]{2}$"),
                  (F.lit(2000) + F.substring(sbrn, 1, 2).cast("int")).cast("string")))


def backfill_session_year(students: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fill blank session years from the roll number.

    Returns (changes, new_students): one row per blank-year student with the
    old and new value, and the full table with the filled values.
    """
    blank = is_blank(F.col("session_year"))
    new = session_year_from_sbrn(F.col("sbrn"), F.col("session_year"))
    changes = students.where(blank).select("sbrn", F.col("session_year").alias("old_session_year"),
                                           new.alias("new_session_year"))
    table = students.withColumn("session_year", F.when(blank, new).otherwise(F.col("session_year")))
    return changes, table
