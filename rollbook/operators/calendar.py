"""The teaching calendar: weekday rules, holidays and term dates.

A date is off for a class year (department, semester) when it is a Sunday,
a second Saturday (dated 8 to 14), a holiday of the whole college, or
outside the inclusive start..end of that class year's term.  Term rows are
matched by lower-casing department and semester (no trimming); with no row
there is no limit, a NULL bound is open, and among several matching rows the
one with the smallest raw (department, semester) applies.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.dates import is_second_saturday, is_sunday
from rollbook.functions.text import fold_ci

TERM_FIRST = _dt.date(2024, 8, 1)
TERM_LAST = _dt.date(2024, 11, 30)


def term_lookup(semester_dates: DataFrame) -> DataFrame:
    """One term per folded (department, semester): ``_t_dep, _t_sem, _t_start, _t_end``."""
    return (semester_dates
            .groupBy(fold_ci("department").alias("_t_dep"), fold_ci("semester").alias("_t_sem"))
            .agg(F.min(F.struct("department", "semester", "start_date", "end_date")).alias("_t"))
            .select("_t_dep", "_t_sem", F.col("_t.start_date").alias("_t_start"), F.col("_t.end_date").alias("_t_end")))


def holiday_dates(holidays: DataFrame) -> DataFrame:
    """Distinct holiday dates as ``_h_date``.

    One row per calendar date at most, so the table is bounded by the days
    of the calendar and is broadcast to its joins.
    """
    return F.broadcast(holidays.where(F.col("date").isNotNull()).select(F.col("date").alias("_h_date")).distinct())


def with_calendar(df: DataFrame, date_col: str, dep: Column | None, sem: Column | None,
                  semester_dates: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``off_reason`` (NULL on working days) and ``working`` for each row.

    ``dep``/``sem`` give the class year of the row; pass None to decide by the
    weekday and holiday rules alone.  Reasons in order of precedence:
    sunday, second_saturday, holiday, outside_term.
    """
    d = F.col(date_col)
    out = df.join(holiday_dates(holidays), d == F.col("_h_date"), "left")
    if dep is not None:
        terms = term_lookup(semester_dates)
        out = (out.withColumns({"_k_dep": fold_ci(dep), "_k_sem": fold_ci(sem)})
               .join(terms, (F.col("_k_dep") == F.col("_t_dep")) & (F.col("_k_sem") == F.col("_t_sem")), "left"))
        outside = (F.col("_t_start").isNotNull() & (d < F.col("_t_start"))) | (
            F.col("_t_end").isNotNull() & (d > F.col("_t_end")))
    else:
        outside = F.lit(False)
    reason = (F.when(is_sunday(d), F.lit("sunday"))
              .when(is_second_saturday(d), F.lit("second_saturday"))
              .when(F.col("_h_date").isNotNull(), F.lit("holiday"))
              .when(outside, F.lit("outside_term")))
    out = out.withColumn("off_reason", reason).withColumn("working", F.col("off_reason").isNull())
    drop = ["_h_date"] + (["_k_dep", "_k_sem", "_t_dep", "_t_sem", "_t_start", "_t_end"] if dep is not None else [])
    return out.drop(*drop)


def date_range(first, last) -> Column:
    """Array of every date from ``first`` to ``last`` inclusive."""
    return F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 day"))


def working_days(timetable_slots: DataFrame, semester_dates: DataFrame, holidays: DataFrame,
                 first=TERM_FIRST, last=TERM_LAST) -> DataFrame:
    """Each raw class year of the timetable crossed with each date of the range, with ``working``.

    The dates are generated per class year with ``explode(sequence(...))``,
    so no Cartesian product is planned.
    """
    classes = timetable_slots.select("department", "semester").distinct()
    days = classes.select("department", "semester", F.explode(date_range(first, last)).alias("date"))
    out = with_calendar(days, "date", F.col("department"), F.col("semester"), semester_dates, holidays)
    return out.select("department", "semester", "date", "working")
