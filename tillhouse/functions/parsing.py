"""Strict parsing of strings into typed values.

Spark's casts are lenient: they trim, round, and complete partial dates. A value that needs such coercion is
probably corrupt, so each value must match its type's exact format before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

# Expected formats of typed values in landing files and event payloads.
INTEGER_PATTERN = r"[+-]?[0-9]+"
DOUBLE_PATTERN = INTEGER_PATTERN + r"(\.[0-9]+)?([eE][+-]?[0-9]+)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
TIMESTAMP_PATTERN = f"{DATE_PATTERN} {TIME_PATTERN}"
UTC_INSTANT_PATTERN = f"{DATE_PATTERN}T{TIME_PATTERN}Z"

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Group 1: all non-numeric input since the previous match, including strings. Group 2: the next complete JSON number.
_NEXT_JSON_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)


def get_type_pattern(data_type: DataType) -> str:
    """Return the regex that a string must fully match to be parsed as ``data_type``."""
    if isinstance(data_type, IntegralType):
        return INTEGER_PATTERN
    if isinstance(data_type, DecimalType):
        return INTEGER_PATTERN + (
            rf"(\.[0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
        )
    if isinstance(data_type, DoubleType):
        return DOUBLE_PATTERN
    if isinstance(data_type, DateType):
        return DATE_PATTERN
    if isinstance(data_type, TimestampNTZType):
        return TIMESTAMP_PATTERN
    raise TypeError(f"Text can't be read as {data_type.simpleString()}.")


def parse_as(text: Column, data_type: DataType, pattern: str | None = None) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is malformed or out of range."""
    if isinstance(data_type, StringType):
        return text
    return F.when(
        text.rlike(rf"\A(?:{pattern or get_type_pattern(data_type)})\z"),
        text.try_cast(data_type),
    )


def parse_utc_instant(text: Column) -> Column:
    """Text such as ``2026-07-04T18:32:36Z`` as a timestamp without a zone."""
    return parse_as(text, TimestampNTZType(), UTC_INSTANT_PATTERN)


def parse_json_object(text: Column) -> Column:
    """Parse a JSON object's top-level fields into a map. Returns null unless ``text`` is exactly one valid object.

    Each value is a struct of ``text`` (unescaped for strings, JSON for other types) and an ``is_number`` flag. Numbers
    keep their original digits at any nesting depth. Looking up a duplicate key returns its first value.
    """
    # The input is very unlikely to contain its own checksum, so use that as a sentinel for the text inserted here.
    sentinel = F.crc32(text).cast("string")
    prefix, suffix = F.concat(F.lit("<#"), sentinel, F.lit("#")), F.concat(
        F.lit("#"), sentinel, F.lit("#>")
    )

    # ``from_json`` would round-trip numbers through a double, so encode them as sentinel-delimited strings.
    replacement = F.concat(F.lit('$1"'), prefix, F.lit("$2"), suffix, F.lit('"'))
    encoded_json = F.regexp_replace(text, F.lit(_NEXT_JSON_NUMBER_PATTERN), replacement)
    # It also stops after the first value and ignores trailing garbage. Parse the input as the
    # first element of a two-element array to verify that nothing follows the object.
    wrapped_json = F.concat(
        F.lit("["), encoded_json, F.lit(',{"end":'), sentinel, F.lit("}]")
    )
    parsed = F.from_json(wrapped_json, "array<map<string,string>>", STRICT_JSON_OPTIONS)

    def decode_value(_: Column, value: Column) -> Column:
        stripped = value
        for delimiter in (
            F.concat(F.lit('"'), prefix),
            F.concat(suffix, F.lit('"')),
            prefix,
            suffix,
        ):
            stripped = F.replace(stripped, delimiter)
        decoded = F.when(value.contains("<#"), stripped).otherwise(value)
        return F.struct(
            decoded.alias("text"),
            (value.startswith("<#") & value.startswith(prefix)).alias("is_number"),
        )

    def unwrap_object(objects: Column) -> Column:
        is_valid = (F.size(objects) == 2) & (
            F.try_element_at(F.get(objects, 1), F.lit("end")) == sentinel
        )
        return F.when(is_valid, F.transform_values(F.get(objects, 0), decode_value))

    # Bind the result to a lambda variable via a one-element array, so the JSON is parsed only once.
    return F.transform(F.array(parsed), unwrap_object)[0]
