"""Validate, cast and deduplicate raw text rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.values import has_valid_value, parse_value
from tillhouse.runtime import materialize
from tillhouse.specs import ARRIVAL_COLUMNS, FileSpec


def typed(raw_df: DataFrame, spec: FileSpec) -> DataFrame:
    """Cast columns to the spec's types, keeping the arrival columns. Missing or unparseable values become null."""
    parsed_cols = [
        parse_value(name, value_type).alias(name)
        for name, value_type in spec.columns.items()
    ]
    return raw_df.select(*ARRIVAL_COLUMNS, *parsed_cols)


def filter_required_values(raw_df: DataFrame, spec: FileSpec) -> DataFrame:
    """Keep the raw rows that have a valid value in every required column. Empty rows are always dropped."""
    for name in spec.required:
        raw_df = raw_df.filter(has_valid_value(name, spec.columns[name]))
    return raw_df


def usable(raw_df: DataFrame, spec: FileSpec) -> DataFrame:
    """Return the typed rows that have all required values, without deduplicating. Supports streaming DataFrames."""
    return typed(filter_required_values(raw_df, spec), spec)


def keep_first(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the lowest ``seq``.

    Implemented as an aggregation, so each task shuffles one row per key regardless of skew, and
    columns that the caller does not use are pruned.
    """
    agg_exprs = [
        F.expr(f"min_by({name}, seq) AS {name}") for name in rows.columns if name != key
    ]
    return rows.groupBy(key).agg(*agg_exprs).selectExpr(*rows.columns)


def clean(raw_df: DataFrame, spec: FileSpec) -> DataFrame:
    """Return the valid, typed rows, deduplicated on each of the spec's unique columns by keeping the first row.

    The columns are applied in order: a customer row dropped for a duplicate id is ignored when deduplicating by email.
    """
    return reduce(keep_first, spec.unique, usable(raw_df, spec))


def filter_new_rows(rows: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the rows whose ``seq`` is not already in ``existing_df``.

    Only existing rows at or above the minimum incoming ``seq`` can match. Data skipping prunes the rest
    using file statistics, so the cost scales with the batch size rather than the table size.
    """
    min_seq = rows.agg(F.min("seq")).first()[0] if existing_df.inputFiles() else None
    if min_seq is None:
        return rows
    return rows.join(
        materialize(existing_df.select("seq").filter(F.col("seq") >= min_seq)),
        "seq",
        "left_anti",
    )
