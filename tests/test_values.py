"""Tests for parsing raw text values. The malformed values are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, collect_rows
from tillhouse.functions import json_text
from tillhouse.functions.json_text import JsonType
from tillhouse.functions.money import format_count, format_euros
from tillhouse.functions.periods import Grain
from tillhouse.functions.values import (
    MISSING_TOKENS,
    ValueType,
    has_valid_value,
    is_missing,
    is_malformed,
    parse_value,
)

PARSE_CASES = {
    ValueType.ID: {
        **dict.fromkeys(["3", "003", "3.0", "3.", " +3 "], 3),
        "-9007199254740993": -9007199254740993,
        **dict.fromkeys(["3.5", "1e2", "3\n", "\t3", "٣", " ", "1" * 19]),
        **dict.fromkeys(["abc", "12f", "1D", "0x1", "0" * 19, "1 2", "+", "3\x00"]),
        "9" * 18: 10**18 - 1,
    },
    ValueType.AMOUNT: {
        "12.": Decimal("12.00"),
        " 0.005 ": Decimal("0.01"),
        "-0.005": Decimal("-0.01"),
        "0.004" + "9" * 60: Decimal("0.00"),
        "999999999999.995": Decimal("1000000000000.00"),
        **dict.fromkeys([".5", "12,5", "12.5 €", "1e3", "Infinity", "1" * 13]),
    },
    ValueType.DATE: {
        **dict.fromkeys(
            ["2024-02-29", "2024-2-29 1:2:3", " 2024-02-29 23:59:59 "],
            date(2024, 2, 29),
        ),
        "1678-01-01": date(1678, 1, 1),
        "2261-12-31": date(2261, 12, 31),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024",
                "2024-01-05 junk",
                "2024-01-05T10:00:00",
                "2024-01-05 24:00:00",
            ]
        ),
        **dict.fromkeys(
            [
                "2024-01-05 10:00",
                "2024-01-05 10:00:60",
                "1677-12-31",
                "2262-01-01",
                "05/01/2024",
            ]
        ),
    },
    ValueType.TEXT: {text: text for text in [" ", "na", " NA", "Suède "]},
}


def evaluate(spark, raw_values, *columns):
    rows = (
        create_df(spark, [(text,) for text in raw_values], "raw STRING")
        .select(*columns)
        .collect()
    )
    return dict(
        zip(
            raw_values,
            (row[0] if len(row) == 1 else tuple(row) for row in rows),
            strict=True,
        )
    )


@pytest.mark.parametrize("kind", ValueType)
def test_raw_values_are_parsed_and_validated_by_type(spark, kind):
    expected = {
        text: (value, value is not None, value is None, False)
        for text, value in PARSE_CASES[kind].items()
    }
    expected |= dict.fromkeys([None, *MISSING_TOKENS], (None, False, False, True))
    columns = [
        parse_value("raw", kind),
        has_valid_value("raw", kind),
        is_malformed("raw", kind),
        is_missing("raw"),
    ]
    assert evaluate(spark, list(expected), *columns) == expected


def test_week_spanning_year_boundary_is_one_period(spark):
    days = create_df(spark, [(date(2025, 1, 5),), (None,)], "day DATE")
    period_starts = days.select(
        *[grain.start("day").alias(grain.column) for grain in Grain]
    )
    labels = period_starts.select(*[grain.label(grain.column) for grain in Grain])
    assert collect_rows(labels) == [
        ("2025", "2025-01", "2024-12-30/2025-01-05", "2025-01-05"),
        (None,) * 4,
    ]


def test_number_formatting_matches_python(spark):
    amounts = [0.0, -0.5, 0.125, 0.375, 2.675, 1234.5, -1234567.891, 1e15]
    amount = F.col("amount")
    formatted_df = create_df(
        spark, [(value,) for value in amounts], "amount DOUBLE"
    ).select(
        format_euros(amount, thousands=True),
        format_euros(amount, thousands=False),
        format_count(amount.cast("bigint")),
    )
    assert collect_rows(formatted_df) == [
        (f"€{value:,.2f}", f"€{value:.2f}", f"{int(value):,}") for value in amounts
    ]


def test_parse_array_accepts_only_valid_json_arrays(spark):
    invalid = ["[1", "[1] x", "[1]]", "[1],[2]", "['a']", "[NaN]", "{}", ""]
    expected = {
        " [1, {}] ": 2,
        '[{"a":1,"a":2}, 3]': 2,
        "[]": 0,
        **dict.fromkeys(invalid),
    }
    assert (
        evaluate(
            spark, list(expected), F.array_size(json_text.parse_array("raw", ["a"]))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("json_type", "expected"),
    [
        (
            JsonType.TEXT,
            {'"12"': "12", '""': "", "12": None, "true": None, '["a"]': None},
        ),
        (JsonType.INTEGER, {"-12": -12, "12.0": None, '"12"': None, "1" * 25: None}),
        (
            JsonType.NUMBER,
            {"12": 12.0, "0.1": 0.1, "1e2": 100.0, '"NaN"': None, "false": None},
        ),
        (JsonType.INTEGERS, {"[]": [], "[1,2]": [1, 2], '[1,"2"]': None}),
    ],
)
@pytest.mark.parametrize("before", ["", '"x":1,"x":2,', '"a":false,'])
def test_json_field_returns_null_on_type_mismatch(spark, json_type, expected, before):
    documents = create_df(
        spark, [(f'{{{before}"a":{value}}}',) for value in expected], "raw STRING"
    )
    parsed = documents.withColumn("parsed", json_text.parse("raw", ["a"]))
    fields = parsed.select(json_text.field("parsed", "a", json_type))
    assert [value for (value,) in collect_rows(fields)] == list(expected.values())
