"""Attendance that a desktop never receives although it pulls the feed every day.

The feed hands out rows by their own time, so a row that arrives late with an
old time lies behind the desktop's cursor.  The day-by-day exchange has a closed
form.  A row's time only rises, so after each day the cursor is the newest time
in the table, which one total for each day gives.  And a row can only be pulled
on a day that changed it.  So changes are reduced to one row for each key and
day before anything is compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.merge import drop_rejected
from rollbook.operators.sync import ATT_KEY, attendance_rejections


def daily_states(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """What each changed key holds after each day that brought changes for it.

    ``state`` has last_updated, attended and the time and place in the merge order of the row it comes from; ``before`` is the
    state of the day before, NULL for a new row.  An upload belongs to the day of its latest receipt.
    """
    accepted = drop_rejected(changes, attendance_rejections(changes))
    days = accepted.groupBy("upload_id").agg(F.to_date(F.max("received_at")).alias("day"))
    # The earlier of two rows with equal times wins, so places in the order are negative.
    def row(day, upload, seq):
        return F.struct("last_updated", (-F.datediff(day, F.lit("1970-01-01").cast("date"))).alias("day"), (-upload.cast("long")).alias("upload"),
                        (-seq.cast("long")).alias("seq"), "attended")

    change = row(F.col("day"), F.col("upload_id"), F.col("seq"))
    place = F.struct(F.col("upload_id"), F.col("seq"))
    by_day = accepted.join(days, "upload_id").groupBy(*ATT_KEY, "day").agg(
        F.min_by(change, place).alias("first"), F.max(F.when(F.col("last_updated").isNotNull(), change)).alias("newest"))
    start = stored.dropDuplicates(ATT_KEY).select(*ATT_KEY, F.struct("last_updated", F.lit(1).alias("day"), F.lit(0).cast("long").alias("upload"),
                                             F.lit(0).cast("long").alias("seq"), "attended").alias("start"))
    days_of_key = Window.partitionBy(*ATT_KEY).orderBy("day")
    so_far = days_of_key.rowsBetween(Window.unboundedPreceding, 0)
    base = F.coalesce("start", F.first("first").over(so_far))
    # A row that begins without a time is never replaced.
    state = F.when(base["last_updated"].isNull(), base).otherwise(F.greatest(F.col("start"), F.max("newest").over(so_far)))
    states = by_day.join(start, list(ATT_KEY), "left").withColumn("state", state)
    return states.withColumn("before", F.coalesce(F.lag("state").over(days_of_key), "start")).select(*ATT_KEY, "day", "start", "state", "before")


def missed_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Rows that a desktop lacks, or holds with another time, after it has pulled the feed at the end of every day.

    It starts with a copy of ``stored``.  ``held`` is what it has instead, and ``merged_on`` the day that brought the present
    values.  Every missed row is older than the desktop's last cursor, or has no time.
    """
    changed = daily_states(stored, changes).where(F.col("before").isNull() | (F.col("state") != F.col("before")))
    # One row for each day of uploads and one for the start; the window over them is bounded by the calendar.
    newest = changed.groupBy("day").agg(F.max("state.last_updated").alias("newest")).unionByName(
        stored.agg(F.lit("0001-01-01").cast("date").alias("day"), F.max("last_updated").alias("newest")))
    earlier = Window.partitionBy(F.lit(0)).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    cursors = newest.select("day", F.max("newest").over(earlier).alias("cursor"))
    pulled = F.coalesce(F.col("state.last_updated") > F.col("cursor"), F.col("cursor").isNull())
    last = changed.join(F.broadcast(cursors), "day").groupBy(*ATT_KEY).agg(
        F.max_by(F.struct("state", "day", pulled.alias("pulled")), "day").alias("last"), F.first("start").alias("start"),
        F.max_by("state", F.when(pulled, F.col("day"))).alias("copy"))
    return last.where("not last.pulled").select(
        *ATT_KEY, "last.state.attended", "last.state.last_updated", F.coalesce("copy.attended", "start.attended").alias("held"),
        F.col("last.day").alias("merged_on"))
