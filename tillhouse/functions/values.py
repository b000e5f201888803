"""Parse raw strings into ids, amounts and dates.

A value is *missing* if it is null or one of ``MISSING_TOKENS``, and *present* otherwise. A present
value that does not match its type's format is *malformed*. Missing and malformed values parse to null.
No result depends on the session's time zone or ANSI mode.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null markers found in CSV files exported from spreadsheets and pandas.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The full years within the nanosecond timestamp range, so that any dataframe tool can load our dates.
FIRST_YEAR, LAST_YEAR = 1678, 2261


class ValueType(Enum):
    """The logical type of a raw column. The enum value is the corresponding SQL type."""

    TEXT = "STRING"
    ID = "BIGINT"
    AMOUNT = "DECIMAL(18,2)"
    DATE = "DATE"


_TIME_PATTERN = r"(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"
_VALUE_PATTERNS = {
    ValueType.ID: r"[+-]?[0-9]{1,18}(?:\.0*)?",
    ValueType.AMOUNT: r"[+-]?[0-9]{1,12}(?:\.[0-9]*)?",
    ValueType.DATE: r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}" + f"(?: {_TIME_PATTERN})?",
}
_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)


def _full_match_sql(column: str, pattern: str) -> str:
    return rf"{column} RLIKE r'\A *{pattern} *\z'"


def matches_pattern(column: str, pattern: str) -> Column:
    """Check whether the entire value matches a regular expression, ignoring leading and trailing spaces."""
    return F.expr(_full_match_sql(column, pattern))


def is_missing(column: str) -> Column:
    """Check whether the value is null or a missing-value token. Never returns null."""
    return F.expr(f"{column} IS NULL OR {column} IN ({_MISSING_TOKENS_SQL})")


def any_present(array_col: str) -> Column:
    """Check whether a string array contains any non-missing value."""
    return F.expr(f"exists({array_col}, item -> item NOT IN ({_MISSING_TOKENS_SQL}))")


def parse_value(column: str, value_type: ValueType) -> Column:
    """Parse the value as the given type, returning null if it is missing or malformed.

    Text is never trimmed. Amounts are rounded to the nearest cent, ties away from zero. Dates drop their
    time component. The format is validated first because a plain cast accepts ``2024`` or ``1e3``.
    """
    if value_type is ValueType.TEXT:
        return F.expr(
            f"CASE WHEN {column} NOT IN ({_MISSING_TOKENS_SQL}) THEN {column} END"
        )
    if value_type is ValueType.ID:
        return _parse_id(column)
    is_valid = _full_match_sql(column, _VALUE_PATTERNS[value_type])
    if value_type is ValueType.DATE:
        is_valid += f" AND ltrim({column}) >= '{FIRST_YEAR}' AND ltrim({column}) < '{LAST_YEAR + 1}'"
    return F.expr(
        f"CASE WHEN {is_valid} THEN try_cast({column} AS {value_type.value}) END"
    )


def _parse_id(column: str) -> Column:
    """Parse an id. Nearly all ids are plain digits and skip the regular expression, which dominates the cost.

    ``unhex`` is a cheap check that the string has no sign, decimal point or whitespace. The hex letters
    that it accepts fail the cast.
    """
    return F.expr(f"""
        CASE
          WHEN octet_length({column}) BETWEEN 1 AND 18 AND unhex({column}) IS NOT NULL
            THEN try_cast({column} AS BIGINT)
          WHEN {_full_match_sql(column, _VALUE_PATTERNS[ValueType.ID])} THEN try_cast(substring_index({column}, '.', 1) AS BIGINT)
        END
        """)


def has_valid_value(column: str, value_type: ValueType) -> Column:
    """Check whether the value parses to a non-null result. Never returns null."""
    is_valid = (
        matches_pattern(column, _VALUE_PATTERNS[value_type])
        if value_type is ValueType.AMOUNT
        else parse_value(column, value_type).isNotNull()
    )
    return F.expr(f"{column} IS NOT NULL") & is_valid


def is_malformed(column: str, value_type: ValueType) -> Column:
    """Check whether the value is present but cannot be parsed as the given type. Never returns null."""
    return ~(is_missing(column) | has_valid_value(column, value_type))
