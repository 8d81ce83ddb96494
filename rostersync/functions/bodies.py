"""Reading the partner's JSON answers with Spark's VARIANT type.

Bodies come in mixed shapes: objects, arrays, ``null``, codes as numbers or as
strings, and fields under several spellings.  ``try_parse_json`` turns the raw
text into a VARIANT once; these helpers read fields from it with the exact,
case-sensitive semantics the jobs need.  The raw text is kept alongside for
logging, since a VARIANT does not preserve key order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_SCHEMA = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(body: Column | str) -> Column:
    """VARIANT of a JSON text; null for null or malformed text."""
    return F.try_parse_json(_c(body))


def shape(body: Column | str, parsed: Column | str | None = None) -> Column:
    """'object', 'array', 'null' (no body or JSON null) or 'other' (scalar or not JSON)."""
    body = _c(body)
    v = parse(body) if parsed is None else _c(parsed)
    first = F.regexp_extract(body, r"^[ \t\r\n]*(.)", 1)
    return (F.when(body.isNull(), "null")
            .when(v.isNull(), "other")
            .when(F.is_variant_null(v), "null")
            .when(first == "{", "object")
            .when(first == "[", "array")
            .otherwise("other"))


def field(v: Column | str, name: str) -> Column:
    """The VARIANT value of a top-level field (null when absent)."""
    return F.try_variant_get(_c(v), f"$.{name}", "variant")


def field_text(v: Column | str, name: str) -> Column:
    """A field as text: a string as it is, a number as its decimal text, an
    object or array as JSON text; null when absent or JSON null."""
    return F.try_variant_get(_c(v), f"$.{name}", "string")


def first_text(v: Column | str, names: list[str] | tuple[str, ...]) -> Column:
    """Text of the first of ``names`` that is present and not JSON null."""
    return F.coalesce(*[field_text(v, n) for n in names])


def first_is_number(v: Column | str, names: list[str] | tuple[str, ...]) -> Column:
    """Whether the field :func:`first_text` picks is a JSON number; null when none is present."""
    return F.coalesce(*[F.when(field_text(v, n).isNotNull(), is_number(field(v, n))) for n in names])


def is_number(value: Column) -> Column:
    """True when a VARIANT holds a JSON number (a numeric string does not count)."""
    return F.coalesce(F.schema_of_variant(value).rlike(_NUMERIC_SCHEMA), F.lit(False))


def number_equals(v: Column | str, name: str, expected: int) -> Column:
    """True when field ``name`` is the JSON number ``expected`` ("3" is not 3)."""
    f = field(_c(v), name)
    return F.coalesce(
        is_number(f) & (F.try_variant_get(f, "$", "double") == F.lit(float(expected))),
        F.lit(False))


def as_long(text: Column) -> Column:
    """A numeric text as bigint; null when it is not a whole number."""
    return F.when(text.rlike(r"^\s*-?[0-9]+\s*$"), F.trim(text).try_cast("bigint"))


def array_length(body: Column | str) -> Column:
    """Element count of a JSON array body; null for any other body."""
    return F.json_array_length(_c(body))
