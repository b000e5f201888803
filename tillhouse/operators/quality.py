"""Data quality checks on raw rows, and reports on the rows that cleaning rejects."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.periods import Grain
from tillhouse.functions.values import (
    ValueType,
    has_valid_value,
    is_missing,
    is_malformed,
    parse_value,
)
from tillhouse.operators.cleaning import keep_first, usable, filter_required_values
from tillhouse.operators.joins import lookup
from tillhouse.operators.quantiles import with_cumulative_counts, quantile
from tillhouse.runtime import bounded_tasks, materialize
from tillhouse.specs import FileSpec

TYPED_KINDS = (ValueType.ID, ValueType.AMOUNT, ValueType.DATE)
NUMERIC_KINDS = (ValueType.ID, ValueType.AMOUNT)


class StrictLoadError(ValueError):
    """Raised in strict mode for input that lenient mode would skip or parse as null."""


def rejection_reason(spec: FileSpec) -> Column:
    """Return a raw row's row-level rejection reason: ``empty``, ``no_id``, ``no_email``, or null."""
    is_empty = reduce(and_, map(is_missing, spec.columns))
    reasons = (
        F.when(
            ~has_valid_value(name, spec.columns[name]),
            F.when(is_empty, "empty").otherwise(reason),
        )
        for name, reason in spec.required.items()
    )
    return F.coalesce(*reasons)


def get_unusable_rows(raw_df: DataFrame, spec: FileSpec) -> DataFrame:
    """Return the raw rows that lack a valid required value, with the same schema as ``get_rejected_rows``."""
    return raw_df.select(
        "seq",
        *spec.columns,
        rejection_reason(spec).alias("reason"),
        F.expr("bigint(NULL) AS kept_seq"),
    ).filter("reason IS NOT NULL")


def get_rejected_rows(raw_df: DataFrame, spec: FileSpec) -> DataFrame:
    """Return each raw row that cleaning drops, once, with the first ``reason`` that applies.

    For a duplicate, ``kept_seq`` identifies the row retained by that deduplication step, even if a later
    step drops it too.
    """
    rejected = get_unusable_rows(raw_df, spec)
    remaining = filter_required_values(raw_df, spec).select(
        "seq",
        F.struct(*spec.columns).alias("raw"),
        *[parse_value(key, spec.columns[key]).alias(key) for key in spec.unique],
    )
    for key, reason in spec.unique.items():
        duplicate_keys = (
            remaining.groupBy(key)
            .agg(F.expr("min(seq) AS kept_seq"), F.expr("count(*) AS copies"))
            .filter("copies > 1")
        )
        duplicate_rows = (
            lookup(remaining, duplicate_keys, [key], spread_by="seq", how="inner")
            .filter("seq != kept_seq")
            .selectExpr("seq", "raw.*", f"'{reason}' AS reason", "kept_seq")
        )
        rejected = rejected.unionByName(duplicate_rows)
        remaining = keep_first(remaining, key)
    return rejected


def find_type_violations(
    raw_df: DataFrame, spec: FileSpec, kinds: tuple[ValueType, ...] = TYPED_KINDS
) -> DataFrame:
    """Return one row per value that fails strict type validation for the given ``kinds``.

    Rows with a missing required value are dropped before type conversion, so they are not checked.
    """

    def build_violation(name: str, problem: str, raw_value: str) -> Column:
        return F.expr(
            f"struct('{name}' AS column_name, '{problem}' AS problem, {raw_value} AS raw_value)"
        )

    violations = [
        F.when(
            is_malformed(name, spec.columns[name]),
            build_violation(name, "unreadable", name),
        )
        for name in spec.columns_of(*kinds)
    ] + [
        F.when(is_missing(name), build_violation(name, "missing", "string(NULL)"))
        for name in spec.strictly_required
    ]
    rows_to_check = raw_df.filter(~reduce(or_, map(is_missing, spec.required)))
    return (
        rows_to_check.select("seq", F.explode(F.array(*violations)).alias("finding"))
        .filter("finding IS NOT NULL")
        .selectExpr(f"'{spec.name}' AS table_name", "seq", "finding.*")
    )


def require_no_violations(violations: DataFrame) -> None:
    """Raise ``StrictLoadError`` for the first row scanned from ``find_type_violations`` output, if any."""
    violation = violations.first()
    if violation:
        value_suffix = (
            "" if violation.raw_value is None else f" ({violation.raw_value!r})"
        )
        raise StrictLoadError(
            f"{violation.table_name}.{violation.column_name} is {violation.problem}{value_suffix} at seq {violation.seq}"
        )


def profile_columns(raw_df: DataFrame, spec: FileSpec) -> DataFrame:
    """Profile each declared column: missing, malformed and distinct counts, maximum length and most frequent value.

    A single scan counts the distinct raw values, so each is checked only once. Ids and timestamps have
    high cardinality, so the profile is materialized eagerly, in tasks of bounded size.
    """
    raw_values = raw_df.unpivot([], list(spec.columns), "column_name", "text")
    # Add a zero count per column so that every column is reported even when the table is empty.
    zero_counts = raw_df.sparkSession.range(1).select(
        F.explode(F.lit(list(spec.columns))), F.expr("string(NULL)"), F.lit(0)
    )
    is_unparseable = reduce(
        or_,
        (
            F.expr(f"column_name = '{name}'") & is_malformed("text", spec.columns[name])
            for name in spec.columns_of(*TYPED_KINDS)
        ),
    )
    profile = (
        raw_values.groupBy("column_name", "text")
        .count()
        .union(zero_counts)
        .withColumns(
            {"value": parse_value("text", ValueType.TEXT), "unreadable": is_unparseable}
        )
        .groupBy("column_name")
        .agg(
            F.expr("sum(count) AS nb_rows"),
            F.expr("sum(if(value IS NULL, count, 0)) AS nb_missing"),
            F.expr("sum(if(unreadable, count, 0)) AS nb_unreadable"),
            F.expr("count(value) AS nb_distinct"),
            F.expr("max(length(value)) AS max_length"),
            F.expr(
                "min(struct(-count AS rarity, value)) FILTER (WHERE value IS NOT NULL) AS top"
            ),
        )
        .selectExpr(
            f"'{spec.name}' AS table_name",
            "* EXCEPT (top)",
            "top.value AS top_value",
            "-top.rarity AS top_count",
        )
    )
    with bounded_tasks(raw_df):
        return materialize(profile)


def delivery_delays(
    raw_df: DataFrame, spec: FileSpec, grace_days: int = 7
) -> DataFrame:
    """Summarize the delay in days from event date to delivery for usable rows, per delivery month.

    A row is late if its delay exceeds ``grace_days``, and early if it is dated after its delivery.
    """
    (date_column,) = spec.columns_of(ValueType.DATE)
    histogram = (
        usable(raw_df, spec)
        .groupBy(
            Grain.MONTH.start("delivered_on").alias("mois"),
            F.datediff("delivered_on", date_column).alias("days"),
        )
        .count()
    )
    return (
        with_cumulative_counts(histogram, ["mois"], "days")
        .groupBy(F.lit(spec.name).alias("table_name"), "mois")
        .agg(
            F.expr("sum(count) AS nb_rows"),
            F.expr("sum(if(days IS NULL, count, 0)) AS nb_undated"),
            F.expr("sum(if(days < 0, count, 0)) AS nb_early"),
            F.expr(f"sum(if(days > {grace_days}, count, 0)) AS nb_late"),
            quantile("days", 50).alias("p50_days"),
            quantile("days", 95).alias("p95_days"),
            quantile("days", 99).alias("p99_days"),
        )
    )
