"""Key folding styles.

The service compares keys in three ways and the difference is observable:

* ``fold_ci``      lower-case only (padding still counts),
* ``fold_trim``    trim spaces, then lower-case,
* ``fold_ci_null`` lower-case with NULL read as the empty string.

Merge keys use none of them: they match byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def fold_ci(x) -> Column:
    return F.lower(_c(x))


def fold_trim(x) -> Column:
    return F.lower(F.trim(_c(x)))


def fold_ci_null(x) -> Column:
    return F.lower(F.coalesce(_c(x), F.lit("")))


def is_blank(x) -> Column:
    """NULL, empty or only white space."""
    c = _c(x)
    return c.isNull() | (F.regexp_replace(c, r"^\s+|\s+$", "") == F.lit(""))


def digits_only(x) -> Column:
    return F.regexp_replace(_c(x), r"[^0-9]", "")


def decimal_text(x) -> Column:
    """Parse text as a decimal number after trimming white space, else NULL.

    Only plain decimal notation (optional sign, digits, point, exponent) is
    accepted; Spark's cast would also accept suffixes such as ``1d``.
    """
    t = F.regexp_replace(_c(x), r"^\s+|\s+$", "")
    ok = t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    return F.when(ok, t.try_cast("double"))


def integer_text(x) -> Column:
    """Parse text holding an integer (surrounding white space allowed), else NULL."""
    t = F.regexp_replace(_c(x), r"^\s+|\s+$", "")
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))
