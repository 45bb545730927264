"""Monthly attendance that takes in change uploads at once and merges them into its months now and then.

Writing months anew for every micro-batch would cost as much as the table each
time.  So a version only adds its uploads to the logs ``received`` and
``rejected``.  Whoever reads the table sees these waiting uploads merged, so
every version is whole.  The months are written again once as many rows wait
as such a merge reads besides, which keeps the work in proportion to the input.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators import sync as S
from rollbook.operators.merge import drop_rejected, with_order
from rollbook.sources.monthly import DAILY, FIRST, MonthlyAttendance, month


def in_months(months: list[dt.date]) -> Column:
    """Rows dated in one of ``months``; the range of dates lets the scan skip files."""
    if not months:
        return F.lit(False)
    last = max(months)
    end = last.replace(day=calendar.monthrange(last.year, last.month)[1])
    return F.col("class_date").between(F.lit(min(months)), F.lit(end)) & month().isin(months)


class WaitingAttendance(MonthlyAttendance):
    def written(self, version: int | None = None) -> int:
        """The last version, up to ``version``, whose months were written."""
        return max(r["version"] for r in self._listed() if r["name"] == "months" and (version is None or r["version"] <= version))

    def merged(self, version: int | None = None) -> tuple[DataFrame, list[dt.date]] | None:
        """The months that waiting uploads touch, as they are with them, and the list of these months; None if nothing waits.

        They are computed from the months as loaded and all accepted changes dated there, so the order of arrival does not matter.
        An upload that turned out to be rejected touches the months of its earlier rows too.
        """
        at = self.written(version)
        new = self.side("received", after=at, until=version)
        if new is None:
            return None
        log, rejected = self.side("received", until=version), self.side("rejected", until=version)
        dated, before = drop_rejected(new, rejected), self.side("received", until=at)
        if before is not None:
            dated = dated.unionByName(before.join(self.side("rejected", after=at, until=version).select("upload_id"), "upload_id", "left_semi"))
        # Bounded by the calendar.
        touched = [r[0] for r in dated.select(month()).where(F.col("class_date").isNotNull()).distinct().collect()]
        rows = drop_rejected(log.where(in_months(touched)), rejected)
        return S.merge_attendance_months(self.rows(touched, FIRST), with_order(rows, 1, "upload_id", "seq")), touched

    def table(self, name: str, version: int | None = None) -> DataFrame:
        waiting = self.merged(version) if name == "attendance_daily" else None
        if waiting is None:
            return super().table(name, version)
        rows, touched = waiting
        others = [r["month"] for r in self.table("months", version).select("month").collect() if r["month"] not in touched]
        return rows.unionByName(self.rows(others, version)).select(*DAILY.names)

    def many_wait(self) -> bool:
        """Whether more rows wait than a merge reads besides."""
        at = self.written()
        before, stored = self.side("received", until=at), super().table("months", FIRST).agg(F.sum("rows")).first()[0] or 0
        return self.side("received", after=at).count() > stored + (0 if before is None else before.count())

    def settle(self) -> None:
        """Write the months that waiting uploads touch."""
        waiting = self.merged()
        if waiting is not None:
            rows, touched = waiting
            log = drop_rejected(self.side("received").where(in_months(touched)), self.side("rejected"))
            uploads = log.select(month().alias("month"), "upload_id").distinct().groupBy("month").agg(F.count(F.lit(1)).alias("uploads"))
            self.replace(self.latest(), rows, uploads, {}, touched)
