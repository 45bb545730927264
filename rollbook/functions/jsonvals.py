"""Reading client JSON payloads with their value types.

Payloads are parsed once into a VARIANT with ``try_parse_json``; fields are
then read with ``variant_get``.  A VARIANT keeps the difference between an
absent field (SQL NULL) and an explicit ``null`` (a variant null), and it
keeps the JSON type of each value, which the cleaning rules depend on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.text import _c, integer_text


def parse_payload(x) -> Column:
    """VARIANT of a JSON payload text, NULL when the text is not valid JSON."""
    return F.expr(f"try_parse_json({x})") if isinstance(x, str) else F.try_parse_json(x)


def is_object(payload_text, v) -> Column:
    """True when the payload parsed and is a JSON object."""
    return v.isNotNull() & F.ltrim(_c(payload_text)).startswith("{")


def _vget(v: Column, name: str, typ: str = "variant") -> Column:
    return F.try_variant_get(v, f"$.{name}" if name.isidentifier() else f'$["{name}"]', typ)


def field(v: Column, name: str) -> Column:
    """The field as a VARIANT: SQL NULL when absent, a variant null when explicit null."""
    return _vget(v, name)


def present(v: Column, name: str) -> Column:
    """The key occurs in the object (with any value, null included)."""
    return _vget(v, name).isNotNull()


def is_json_null(v: Column, name: str) -> Column:
    return F.coalesce(F.is_variant_null(_vget(v, name)), F.lit(False))


def json_type(v: Column, name: str) -> Column:
    """Type name of the value: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID, OBJECT..., ARRAY...."""
    return F.schema_of_variant(_vget(v, name))


def text(v: Column, name: str) -> Column:
    """The value as text (numbers in their JSON spelling); NULL when absent or null."""
    return _vget(v, name, "string")


def typed(v: Column, name: str, typ: str) -> Column:
    """The value cast to a SQL type, NULL when absent, null or not castable."""
    return _vget(v, name, typ)


def is_number(v: Column, name: str) -> Column:
    t = json_type(v, name)
    return (t == F.lit("BIGINT")) | t.startswith("DECIMAL") | (t == F.lit("DOUBLE")) | (t == F.lit("FLOAT"))


def is_string(v: Column, name: str) -> Column:
    return json_type(v, name) == F.lit("STRING")


def number_or_decimal_text(v: Column, name: str) -> Column:
    """A JSON number as a double; text read as a decimal number after trimming; else NULL."""
    from rollbook.functions.text import decimal_text

    return (F.when(is_number(v, name), typed(v, name, "double"))
            .when(is_string(v, name), decimal_text(text(v, name))))


def lenient_version(v: Column, name: str = "version") -> Column:
    """Student-upload version rule.

    A JSON integer gives itself, or 1 when it is 0; a fractional number
    truncates toward zero (2.7 gives 2; 0.0 gives 1); text holding an integer
    gives that integer ("0" gives 0); any other text, boolean, absent or null
    gives 1.  A number too large for the column gives 1 too; ``version_beyond_int``
    tells such records apart.
    """
    num = typed(v, name, "double")
    as_num = F.when(num == F.lit(0.0), F.lit(1)).otherwise(F.floor(F.abs(num)) * F.signum(num)).try_cast("int")
    return (F.when(is_number(v, name), F.coalesce(as_num, F.lit(1)))
            .when(is_string(v, name), F.coalesce(integer_text(text(v, name)), F.lit(1)))
            .otherwise(F.lit(1)))


def version_beyond_int(v: Column, name: str = "version") -> Column:
    """True where the version is a whole number, or text holding one, that an INT column cannot take."""
    number = typed(v, name, "double")
    digits = F.regexp_replace(text(v, name), r"^\s+|\s+$", "")
    value = F.when(is_number(v, name), number).when(is_string(v, name) & digits.rlike(r"^[+-]?[0-9]+$"), digits.try_cast("double"))
    return F.coalesce(~(F.floor(F.abs(value)) * F.signum(value)).between(-2147483648, 2147483647), F.lit(False))
