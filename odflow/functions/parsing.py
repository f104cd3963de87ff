"""Strict conversions from delivered text to typed values, as Column expressions.

Spark's own casts accept more than the feed format allows (``'51.5d'`` and
``'0x1p3'`` parse as doubles through Java, ``'-nan'`` does not parse at all),
so each conversion first checks the text against an explicit pattern and only
then casts. Everything stays in built-in functions. Trim once, in a projection
of its own, and convert the trimmed text: the conversions test it several
times.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from odflow import schemas

# Surrounding white space removed before any text is converted.
_EDGE_SPACE = r"^\s+|\s+$"
# An integer id: optional sign and decimal digits.
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
# A decimal number with optional sign, fraction and exponent.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Special values accepted for coordinates, in any letter case, optional sign.
_NAN_TEXT = r"(?i)^[+-]?nan$"
_POS_INF_TEXT = r"(?i)^[+]?inf(inity)?$"
_NEG_INF_TEXT = r"(?i)^-inf(inity)?$"

# JSON white space allowed around an exported record.
_JSON_SPACE = "[ \t\r\n]*"
# Spark's JSON reader accepts single-quoted strings and NaN/Infinity by
# default; neither is JSON, so both are switched off for export records.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def trimmed(text: Column) -> Column:
    """The text without surrounding white space."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def trimmed_text_to_long(t: Column) -> Column:
    """``text_to_long`` for text already trimmed with ``trimmed``."""
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("bigint"))


def trimmed_text_to_double(t: Column) -> Column:
    """``text_to_double`` for text already trimmed with ``trimmed``."""
    return (
        F.when(t.rlike(_DECIMAL_TEXT), t.try_cast("double"))
        .when(t.rlike(_NAN_TEXT), F.lit(float("nan")))
        .when(t.rlike(_POS_INF_TEXT), F.lit(float("inf")))
        .when(t.rlike(_NEG_INF_TEXT), F.lit(float("-inf")))
    )


def text_to_long(text: Column) -> Column:
    """Signed 64-bit integer from text such as ``' 14 '`` or ``'+14'``; else NULL.

    ``'14.0'``, ``''``, words and values outside the 64-bit range give NULL.
    """
    return trimmed_text_to_long(trimmed(text))


def text_to_double(text: Column) -> Column:
    """Nearest double to a decimal number in text, or nan/inf/infinity; else NULL."""
    return trimmed_text_to_double(trimmed(text))


def json_record_array(record: Column, fields: str = schemas.EXPORT_RECORD_IDS) -> Column:
    """The record parsed inside a JSON array, followed by an end marker.

    The parser ignores whatever follows the first complete value. If the
    record is more than one object, or closes the array itself, the marker
    does not come out as the second element. The marker holds a hash of the
    record, so no record can bring its own. The result is an array of structs
    with ``fields`` (default: the two station ids), or NULL when the text is not
    valid JSON; ``fields`` must include ``record_end``. Compute it in
    a projection of its own and pass it to ``json_record_ids``.
    """
    return F.from_json(F.concat(F.lit("["), record, F.lit(', {"record_end": '), F.xxhash64(record), F.lit("}]")), fields, STRICT_JSON)


def json_record_ids(record: Column, parsed: Column) -> Column:
    """The parsed fields of a raw JSON hire record, or NULL if malformed.

    ``parsed`` is ``json_record_array(record)``. Returns the struct of the
    fields when the record, ignoring surrounding JSON white space, is exactly
    one JSON object; a missing key gives a NULL field. Any other line (empty,
    truncated, an array, two objects, trailing text) gives NULL.
    """
    is_object = (
        record.rlike("^" + _JSON_SPACE + r"\{")
        & record.rlike(r"\}" + _JSON_SPACE + "$")
        & F.coalesce((F.size(parsed) == 2) & (json_value_as_long(F.get(parsed, F.lit(1))["record_end"]) == F.xxhash64(record)), F.lit(False))
    )
    return F.when(is_object, F.get(parsed, F.lit(0)))


def json_value_missing(value: Column) -> Column:
    """True when a JSON field is absent or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def json_value_is_integer(value: Column) -> Column:
    """True when a JSON field holds an integer in the signed 64-bit range.

    Larger integers are stored as decimals and fail; so do quoted numbers,
    fractions (``14.0``), exponents and booleans.
    """
    return F.coalesce(F.schema_of_variant(value) == "BIGINT", F.lit(False))


def json_value_as_long(value: Column) -> Column:
    """The integer held by a JSON field already known to be an integer."""
    return F.try_variant_get(value, "$", "bigint")
