"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.runtime import materialize, estimate_size_in_bytes

# Keys above this share of the rows are salted. Adaptive query execution (AQE) handles milder skew.
HOT_SHARE = 0.01

# Salts are hash partitioned, so with only one per partition, collisions would leave the load uneven.
_SALTS_PER_PARTITION = 8

# Frequent-item summaries are merged in one task, so their number must scale with cluster size, not data size.
_SUMMARIES_PER_CORE = 4

# Maximum number of keys to push down as an IN list. Larger key sets use a min/max range filter.
_LISTED_KEYS = 1000

# Maximum dimension size per partition for a shuffle hash join, because the hash table cannot spill.
_HASHED_BYTES_PER_PARTITION = 16 * 2**20


def frequent_values(rows: DataFrame, column: str, share: float) -> list:
    """Return every value that occurs in more than ``share`` of the rows, possibly with false positives.

    Runs in a single pass without shuffling the rows, and returns at most ``1 / share`` values.
    """
    spark = rows.sparkSession
    # An autoscaling cluster starts with few cores, so use the shuffle partition count as a lower bound.
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_summaries = max(
        spark.sparkContext.defaultParallelism * _SUMMARIES_PER_CORE, shuffle_partitions
    )
    return (
        rows.select(column)
        .coalesce(num_summaries)
        .freqItems([column], share)
        .first()[0]
    )


def fits_broadcast(rows: DataFrame, multiplier: int = 1) -> bool:
    """Return whether the estimated size is at most ``multiplier`` times the session's broadcast threshold."""
    return (
        estimate_size_in_bytes(rows)
        <= multiplier * rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``facts`` many-to-one to ``dimension`` using a left, inner or left semi join.

    The dimension is broadcast if it fits the broadcast threshold. Otherwise, hot keys (including null)
    are salted with a hash of ``spread_by`` to distribute their facts across all partitions, and only the
    dimension rows for those keys are replicated. If the result will be aggregated anyway, aggregate the
    facts first and use a plain join.
    """
    keys = list(keys)
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), keys, how)

    # Equal numbers of different types hash differently, so cast both sides to the fact key types before hashing.
    typed_keys = (
        f"try_cast({key} AS {sql_type})" for key, sql_type in facts.select(keys).dtypes
    )
    key_hash = f"xxhash64({', '.join(typed_keys)})"
    hot_key_hashes = frequent_values(
        facts.selectExpr(f"{key_hash} AS key_hash"), "key_hash", HOT_SHARE
    )
    if not hot_key_hashes:
        return facts.join(dimension, keys, how)

    num_salts = (
        int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * _SALTS_PER_PARTITION
    )
    salt_count_sql = (
        f"if({key_hash} IN ({', '.join(map(str, hot_key_hashes))}), {num_salts}, 1)"
    )
    salted_facts = facts.selectExpr(
        "*", f"int(pmod(xxhash64({spread_by}), {salt_count_sql})) AS _salt"
    )
    salted_dimension = dimension.selectExpr(
        "*", f"explode(sequence(0, {salt_count_sql} - 1)) AS _salt"
    )
    return salted_facts.join(salted_dimension, [*keys, "_salt"], how).drop("_salt")


def lookup_in_one_pass(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join like ``lookup``, for fact tables that are too large to scan for hot keys first.

    AQE detects skew from the join's shuffle statistics and splits skewed partitions across tasks. For
    this to work, the dimension must not come directly from an aggregation, so it is materialized, and
    the caller's next step must not group or join by the same keys. Falls back to the salted ``lookup``
    if AQE skew join handling is disabled.

    A shuffle hash join lets each task hash only its dimension partition and stream the facts without
    sorting. A sort-merge join is used only when the dimension partitions are too large to hold in memory.
    """
    aqe_flags = (
        facts.sparkSession.conf.get(f"spark.sql.adaptive.{name}")
        for name in ("enabled", "skewJoin.enabled")
    )
    if fits_broadcast(dimension) or any(value.lower() != "true" for value in aqe_flags):
        return lookup(facts, dimension, keys, spread_by=spread_by, how=how)
    dim_df = materialize(dimension)
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if (
        not fits_broadcast(dim_df)
        and estimate_size_in_bytes(dim_df)
        <= num_partitions * _HASHED_BYTES_PER_PARTITION
    ):
        dim_df = dim_df.hint("shuffle_hash")
    return facts.join(dim_df, list(keys), how)


def build_pruning_filter(keys: DataFrame, column: str) -> Column:
    """Build a predicate for file and row group pruning. It matches all the given keys, and possibly others."""
    key_values = [key for (key,) in keys.select(column).take(_LISTED_KEYS + 1)]
    if len(key_values) <= _LISTED_KEYS:
        return F.col(column).isin(key_values)
    return F.col(column).between(*keys.agg(F.min(column), F.max(column)).first())


def asof_join(
    rows: DataFrame,
    events: DataFrame,
    *,
    key: str,
    time: str,
    event_time: str,
    forward: bool = False,
) -> DataFrame:
    """As-of join: add the latest ``event_time`` for the same key at or before each row's ``time``.

    With ``forward``, add the earliest one at or after it. The result is null if there is no match or
    ``time`` is null.

    To avoid a range join, rows and events are unioned and sorted within hourly buckets per key, which
    also spreads hot keys across partitions. A summary with one row per bucket propagates matches across
    hours. Events in hours without rows contribute only to that summary.
    """
    nearest_agg, sort_order = (F.min, F.desc) if forward else (F.max, F.asc)
    bucket_keys = [key, "_hour"]

    def bucket_by_hour(df: DataFrame, column: str, *extra_cols: str) -> DataFrame:
        hour_sql = f"({column} - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL '1' HOUR"
        return df.selectExpr(
            key, f"coalesce({hour_sql}, 0) AS _hour", f"{column} AS _at", *extra_cols
        )

    bucketed_rows = bucket_by_hour(rows, time, "struct(*) AS _row")
    bucketed_events = bucket_by_hour(
        events.dropna(subset=[key, event_time]), event_time, event_time
    )

    row_buckets = bucketed_rows.select(*bucket_keys).distinct()
    cross_hour_window = (
        Window.partitionBy(key)
        .orderBy(sort_order("_hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cross_hour_matches = (
        bucketed_events.unionByName(row_buckets, allowMissingColumns=True)
        .groupBy(*bucket_keys)
        .agg(nearest_agg(event_time).alias(event_time))
        .select(
            *bucket_keys,
            nearest_agg(event_time).over(cross_hour_window).alias("_carried"),
        )
    )

    # The default frame of an ordered window includes ties, which makes the match inclusive.
    same_hour_window = Window.partitionBy(*bucket_keys).orderBy(sort_order("_at"))
    same_hour_events = bucketed_events.distinct().join(
        row_buckets, bucket_keys, "left_semi"
    )
    return (
        bucketed_rows.unionByName(same_hour_events, allowMissingColumns=True)
        .withColumn("_near", nearest_agg(event_time).over(same_hour_window))
        .filter("_row IS NOT NULL")
        .join(cross_hour_matches, bucket_keys, "left")
        .selectExpr(
            "_row.*",
            f"if(_at IS NULL, NULL, coalesce(_near, _carried)) AS {event_time}",
        )
    )
