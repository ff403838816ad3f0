"""Column functions for decoding JSON message bodies.

A body is parsed once, as the first element of an array that ends in a marker.  So it
counts as an object only if it is one whole JSON object: text after it, a second object or
``NaN`` break the array or move the marker.  Fields whose JSON kind matters are kept as
VARIANT, which tells a number from a quoted number and top-level fields from nested ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer written in decimal, optionally negative; used for values sent
# either bare or as quoted digits.  Patterns end in \z: in Java regular
# expressions "$" also matches before a final line break.
INTEGER_TEXT = r"^-?[0-9]+\z"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_blank(value) -> Column:
    """True when the message body is null, empty or only white space."""
    v = _c(value)
    return v.isNull() | v.rlike(r"^\s*\z")


def where_parsed(df, condition: Column):
    """Filter a frame whose projection of parsed fields carries ``__task``.

    Filters on parsed fields would otherwise be pushed below the projection
    that parses the body and parse it once per field; the non-deterministic
    ``__task`` column (``spark_partition_id()``) keeps them above it.
    """
    return df.where(condition & (F.col("__task") >= 0)).drop("__task")


_END = "__end"


def _with_marker(value) -> Column:
    return F.concat(F.lit("["), _c(value), F.lit(',{"' + _END + '":"e"}]'))


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


def object_fields(value, names: list[str], typed: list[str] = ()) -> Column:
    """One strict parse of the body: an array whose first element has the top-level fields.

    Fields in ``names`` are text: strings unquoted, other values as their JSON text.  Those in
    ``typed`` are VARIANT.  Use :func:`first_object` for the fields and :func:`is_object` to
    tell whether the body is an object at all.
    """
    fields = [f"`{n}`:string" for n in [*names, _END]] + [f"`{n}`:variant" for n in typed]
    return F.from_json(_with_marker(value), f"array<struct<{','.join(fields)}>>", _STRICT)


def object_map(value) -> Column:
    """Like :func:`object_fields`, with all top-level fields as a map of texts."""
    return F.from_json(_with_marker(value), "array<map<string,string>>", _STRICT)


_NUMBER = r"-?[0-9][0-9.eE+-]*"


def numbers_quoted(value) -> Column:
    """The body with every number outside strings put in quotes, to read numbers as they are written.

    Spark's parser rewrites numbers such as ``1.50`` and ``1e3``.  Whether the body is valid
    must be told from the body itself.
    """
    marked = F.regexp_replace(_c(value), rf'("(?:[^"\\]|\\.)*+")|({_NUMBER})', "$1\x01$2\x01")
    return F.translate(F.replace(marked, F.lit("\x01\x01"), F.lit("")), "\x01", '"')


def first_object(parsed) -> Column:
    """The body's fields in a parse of :func:`object_fields` or :func:`object_map`."""
    return F.get(_c(parsed), F.lit(0))


def is_object(value, parsed) -> Column:
    """True when the body parsed by :func:`object_fields` or :func:`object_map` is one JSON object."""
    p = _c(parsed)
    return F.coalesce(_c(value).rlike(r"^[ \t\r\n]*\{") & (F.size(p) == 2)
                      & (F.get(p, F.lit(1))[_END] == "e"), F.lit(False))


def kind(field: Column) -> Column:
    """JSON kind of a VARIANT field as Spark names it (STRING, BIGINT, VOID, ...); NULL when absent."""
    return F.schema_of_variant(field)


def text(field: Column) -> Column:
    """A VARIANT field as text; NULL when absent, null, an object or an array."""
    return F.try_variant_get(field, "$", "string")


def string(field: Column) -> Column:
    """A VARIANT field only when it is a JSON string, else NULL."""
    return F.when(kind(field) == "STRING", text(field))


def integer(field: Column, dtype: str = "bigint") -> Column:
    """A VARIANT field as an integer when it is a bare integer or quoted digits, else NULL."""
    return F.when(kind(field).isin("STRING", "BIGINT"), integer_text(text(field), dtype))


def integer_text(text, dtype: str = "bigint") -> Column:
    """A field's text as an integer when it is written as a decimal integer, else NULL."""
    t = _c(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(dtype))
