"""Strict JSON parsing.

``from_json`` coerces a number to a string where a string is expected, and rejects a whole array if one
element is not an object. Parsing to ``VARIANT`` preserves each value's type, so a field of the wrong
type becomes null without affecting the others. For duplicate keys the last value is used, regardless
of the session configuration.
"""

from __future__ import annotations

from collections.abc import Iterable
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_END_SENTINEL = "tillhouse:end-of-text"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


class JsonType(Enum):
    """The declared type of a field. The enum value is the corresponding SQL type."""

    TEXT = "STRING"
    INTEGER = "BIGINT"
    NUMBER = "DOUBLE"
    STAMP = "TIMESTAMP_NTZ"
    DAY = "DATE"
    INTEGERS = "ARRAY<BIGINT>"


def parse(json_col: str, field_names: Iterable[str]) -> Column:
    """Parse a JSON string column into a variant with at least the named fields; null for invalid JSON."""
    return F.expr(
        f"coalesce({_fast_parse_sql(json_col)}, {_named_fields_sql(_validate_json_sql(json_col), field_names)})"
    )


def parse_array(json_col: str, field_names: Iterable[str]) -> Column:
    """Parse each element of a JSON array as ``parse`` does; null if the input is not a JSON array."""
    elements_sql = f"from_json({_validate_json_sql(json_col)}, 'array<string>', {_STRICT_JSON_OPTIONS})"
    # String elements are returned unquoted, so one containing JSON must not be mistaken for an object.
    quoted_sql = "regexp_extract(to_json(array(element)), '(?s)^.(.*).$')"
    object_sql = f"""if(contains({json_col}, '"{{') AND contains({json_col}, {quoted_sql}), NULL, element)"""
    fallback_sql = f"transform({elements_sql}, element -> {_named_fields_sql(object_sql, field_names)})"
    return F.expr(
        f"transform(array({_fast_parse_sql(json_col)}), "
        f"whole -> if(whole IS NULL, {fallback_sql}, try_variant_get(whole, '$', 'array<variant>')))[0]"
    )


def _wrap_with_sentinel(json_col: str) -> str:
    """Build SQL that wraps the input in a two-element JSON array ending with a sentinel.

    Spark ignores trailing content, as in ``[1] oops``, so the input is valid only if parsing reaches the sentinel.
    """
    return f"""'[' || {json_col} || ',"{_END_SENTINEL}"]'"""


def _fast_parse_sql(json_col: str) -> str:
    """Build the fast-path parsing SQL. With Spark's defaults, a duplicate key at any depth yields null."""
    unwrap_sql = f"CASE WHEN try_variant_get(pair, '$[1]', 'string') = '{_END_SENTINEL}' THEN variant_get(pair, '$[0]') END"
    return f"transform(array(try_parse_json({_wrap_with_sentinel(json_col)})), pair -> {unwrap_sql})[0]"


def _validate_json_sql(json_col: str) -> str:
    """Build SQL that returns the input if it is valid JSON (duplicate keys allowed), and null otherwise."""
    return f"if(get(from_json({_wrap_with_sentinel(json_col)}, 'array<string>', {_STRICT_JSON_OPTIONS}), 1) = '{_END_SENTINEL}', {json_col}, NULL)"


def _named_fields_sql(json_sql: str, field_names: Iterable[str]) -> str:
    schema = ", ".join(f"`{name}` VARIANT" for name in field_names)
    return (
        f"to_variant_object(from_json({json_sql}, '{schema}', {_STRICT_JSON_OPTIONS}))"
    )


def field(variant_col: str, name: str, json_type: JsonType) -> Column:
    """Extract a field from a parsed document; null if it is missing or has the wrong type or format."""
    return F.expr(_field_sql(variant_col, name, json_type))


def extract_field_array(array_col: str, name: str, json_type: JsonType) -> Column:
    """Extract the named field from each element of an array of parsed documents."""
    return F.expr(
        f"transform({array_col}, element -> {_field_sql('element', name, json_type)})"
    )


def _field_sql(variant_col: str, name: str, json_type: JsonType) -> str:
    def extract_as(sql_type: str) -> str:
        return f"try_variant_get({variant_col}, '$.{name}', '{sql_type}')"

    if json_type is JsonType.TEXT:
        # Only strings cast to binary, which avoids a second lookup for the most common field type.
        return f"string({extract_as('binary')})"
    actual_type = f"schema_of_variant({extract_as('variant')})"
    type_check = {
        JsonType.INTEGER: f"{actual_type} = 'BIGINT'",
        JsonType.NUMBER: f"substring_index({actual_type}, '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE')",
        JsonType.STAMP: rf"{extract_as('string')} RLIKE r'\A{_TIMESTAMP_PATTERN}\z'",
        JsonType.DAY: rf"{extract_as('string')} RLIKE r'\A{_DATE_PATTERN}\z'",
        JsonType.INTEGERS: f"{actual_type} IN ('ARRAY<BIGINT>', 'ARRAY<VOID>')",
    }[json_type]
    return f"CASE WHEN {type_check} THEN {extract_as(json_type.value)} END"


def to_document(*columns: Column | str) -> Column:
    """Serialize the columns as a flat JSON object, including null fields."""
    options = {"ignoreNullFields": "false", "timestampNTZFormat": TIMESTAMP_FORMAT}
    return F.to_json(F.struct(*columns), options)
