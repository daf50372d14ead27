"""Strict, non-throwing parsing of raw event lines.

Everything here is a JVM-side Column expression, so parsing stays inside
whole-stage code generation and never calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoptrail.schemas import EVENT_FIELDS

# JSON reader options for strict RFC 8259 objects: only double quotes, no
# NaN/Infinity literals, no comments, no unquoted names, no leading zeros and no
# raw control characters inside strings.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# A record is parsed inside a one-element JSON array. Spark's reader ignores
# anything after the first complete value, so the line is parsed as the first
# element of an array whose second carries a hash of the line. Text that closes
# the array early, or adds an element, keeps that hash from its place.
_WRAPPED_RECORD = T.ArrayType(
    T.StructType([T.StructField(f, T.StringType()) for f in EVENT_FIELDS])
)

# Decimal numbers as text: optional sign, digits with an optional fraction,
# optional exponent. NaN, Infinity and thousands separators are not numbers.
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# ISO-8601 date-time with seconds, optional fraction and a zone: Z or +hh:mm.
ISO_INSTANT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"
)

INT_MAX = 2147483647


def is_blank(line: Column) -> Column:
    """True for an empty line or one made only of spaces."""
    return line.isNull() | (F.trim(line) == "")


def wrapped_records(line: Column, fields=EVENT_FIELDS) -> Column:
    """The line parsed inside a JSON array, followed by an object with the
    line's hash; NULL when it does not parse. See :func:`sole_record`."""
    schema = _WRAPPED_RECORD
    if tuple(fields) != EVENT_FIELDS:
        schema = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in fields]))
    mark = F.concat(F.lit(f',{{"{fields[0]}":"'), F.xxhash64(line).cast("string"), F.lit('"}]'))
    return F.from_json(F.concat(F.lit("["), line, mark), schema, STRICT_JSON_OPTIONS)


def sole_record(line: Column, wrapped: Column, field: str = EVENT_FIELDS[0]) -> Column:
    """The line's object from ``wrapped`` (see :func:`wrapped_records`), or
    NULL unless the line is exactly that object. ``field`` holds the hash."""
    whole = (F.size(wrapped) == 2) & (F.get(wrapped, F.lit(1))[field] == F.xxhash64(line).cast("string"))
    return F.when(whole, F.get(wrapped, F.lit(0)))


def strict_record(line: Column, fields=EVENT_FIELDS) -> Column:
    """The line as a struct of its named fields as text, or NULL if malformed.

    A line is a record only when it is exactly one JSON object with nothing but
    white space after it. Values keep their JSON text: strings are unquoted with
    escapes decoded, numbers and booleans keep their literal form, a missing
    key or JSON null gives NULL. Keys match exactly; other keys are ignored.
    """
    return sole_record(line, wrapped_records(line, fields), fields[0])


def number_spelling(line: Column, field: str, value: Column) -> Column:
    """``value`` of a field as the line spells it, where it is a number.

    The JSON reader gives numbers in their shortest form (2.5 for 2.50).
    """
    spelled = F.regexp_extract(line, f'"{field}"\\s*:\\s*(-?[0-9][0-9.eE+-]*)', 1)
    same = spelled.try_cast("double") == value.try_cast("double")
    return F.when(value.rlike(NUMERIC_TEXT) & same, spelled).otherwise(value)


def numeric_double(text: Column) -> Column:
    """Decimal number text as a double; NULL for anything else."""
    return F.when(text.rlike(NUMERIC_TEXT), F.trim(text).try_cast("double"))


def truncated_int(value: Column) -> Column:
    """A double truncated toward zero to an int; NULL when negative or too large."""
    return F.when((value > -1.0) & (value < INT_MAX + 1.0), value.try_cast("int"))


def iso_instant(text: Column) -> Column:
    """ISO-8601 text with a zone (Z or an offset) as a timestamp; else NULL.

    Impossible dates such as February 31 give NULL rather than an error.
    """
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))
