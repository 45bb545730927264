"""Date and timestamp parsing plus the weekday rules of the teaching calendar."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.text import _c


def parse_ymd(x) -> Column:
    """Year-month-day digits with optional zero padding naming a real date, else NULL.

    ``2024-9-5`` and ``2024-09-05`` both parse; ``05/09/2024`` and
    ``2024-02-30`` give NULL.
    """
    c = _c(x)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(c, "yyyy-M-d"))


# Date-time part of a client timestamp.  Behind it may stand a second fraction,
# which some clients write, and a zone offset; both are dropped.
_TS_PREFIX = (r"^\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(?:[T ][0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?)?)"
              r"(?:\.[0-9]+)?\s*(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?\s*$")


def parse_client_ts(x) -> Column:
    """Client timestamp text to TIMESTAMP_NTZ; a zone offset is dropped; NULL if unparsable or followed by other text."""
    c = _c(x)
    head = F.regexp_extract(c, _TS_PREFIX, 1)
    return F.when(head != F.lit(""), F.regexp_replace(head, "T", " ").try_cast("timestamp_ntz"))


def weekday_abbr(d) -> Column:
    """English three-letter weekday name, lower-cased (``mon`` .. ``sun``)."""
    return F.lower(F.date_format(_c(d), "EEE"))


def is_sunday(d) -> Column:
    return F.weekday(_c(d)) == F.lit(6)


def is_second_saturday(d) -> Column:
    """The second Saturday of a month is the one dated 8 to 14."""
    c = _c(d)
    return (F.weekday(c) == F.lit(5)) & F.dayofmonth(c).between(8, 14)


def weekly_day_off(d) -> Column:
    """Sundays and second Saturdays are off for every department."""
    return is_sunday(d) | is_second_saturday(d)


def iso_ts_text(x) -> Column:
    """ISO-8601 text of a timestamp with microseconds kept (none when the fraction is zero)."""
    c = _c(x)
    frac = F.date_format(c, "SSSSSS")
    return F.when(
        c.isNotNull(),
        F.concat(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss"),
                 F.when(frac != F.lit("000000"), F.concat(F.lit("."), frac)).otherwise(F.lit(""))),
    )
