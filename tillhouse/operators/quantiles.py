"""Exact quantiles and ranks that scale to arbitrarily large groups.

Spark's exact ``percentile`` holds all of a group's values in one task's memory. Here the caller builds
a histogram, ``with_cumulative_counts`` adds cumulative counts, and ``quantile`` selects a value by rank::

    histogram = df.groupBy("produit", "montant").count()
    with_cumulative_counts(histogram, ["produit"], "montant").groupBy("produit").agg(quantile("montant", 50))
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.runtime import materialize

# Log-scale buckets grow by about 3% each, so a typical distribution spans dozens of them.
BUCKETS_PER_LOG_UNIT = 32


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``nb_up_to`` and ``nb_values`` to a histogram with one ``count`` per group and value.

    ``nb_up_to`` counts the group's values less than or equal to the row's, and ``nb_values`` is the group
    total. Rows with null values are retained but excluded from both counts. Each bucket of values is
    sorted independently and offset by the counts of lower buckets, so no task sorts a whole group.
    """
    bucket_keys = [*keys, "_band"]
    bucketed = histogram.selectExpr(
        "*",
        f"coalesce(floor(asinh(double({value_col})) * {BUCKETS_PER_LOG_UNIT}), 0) AS _band",
        f"if({value_col} IS NULL, 0, count) AS _weight",
    ).withColumn("_slot", F.struct(*bucket_keys))

    group_window = Window.partitionBy(*keys)
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.expr("sum(_weight) AS _weight"))
        .select(
            F.struct(*bucket_keys).alias("_slot"),
            (
                F.sum("_weight").over(group_window.orderBy("_band")) - F.col("_weight")
            ).alias("_below"),
            F.sum("_weight").over(group_window).alias("nb_values"),
        )
    )
    bucket_running_count = F.sum("_weight").over(
        Window.partitionBy("_slot").orderBy(value_col)
    )
    return (
        bucketed.join(offsets, "_slot")
        .withColumn("nb_up_to", F.col("_below") + bucket_running_count)
        .drop("_slot", "_band", "_weight", "_below")
    )


def quantile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the smallest value with at least ``percent`` % of the values at or below it."""
    return F.expr(
        f"min(CASE WHEN nb_up_to * 100 >= nb_values * {percent} THEN {value_col} END)"
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per group, ordered by ``order_by``, as the BIGINT column ``output_col``.

    Rows are range-partitioned in that order. Each partition is numbered independently and offset by the
    group's row count in preceding partitions, so no task sorts a whole group.
    """
    partition_key = F.struct(*keys, F.spark_partition_id().alias("_range"))
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn("_slot", partition_key)
    )
    group_window = Window.partitionBy(*(F.col("_slot")[key] for key in keys)).orderBy(
        "_slot._range"
    )
    offsets = (
        partitioned.groupBy("_slot")
        .count()
        .select("_slot", F.sum("count").over(group_window) - F.col("count"))
    )
    local_row_number = F.row_number().over(
        Window.partitionBy("_slot").orderBy(*order_by)
    )
    return (
        partitioned.join(offsets.toDF("_slot", "_before"), "_slot")
        .withColumn(output_col, F.col("_before") + local_row_number)
        .drop("_slot", "_before")
    )
