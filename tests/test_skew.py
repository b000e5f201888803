"""Test skew-handling operators against brute-force implementations and check their partition balance."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    get_executed_plan,
    create_df,
    collect_rows,
)
from tillhouse.operators import revenue, sketches, totals
from tillhouse.operators.components import connected_components
from tillhouse.operators.history import build_country_history
from tillhouse.operators.joins import lookup, lookup_in_one_pass, asof_join
from tillhouse.operators.quantiles import (
    with_cumulative_counts,
    quantile,
    with_row_number,
)
from tillhouse.plans import gold
from tillhouse.runtime import session_settings


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
@pytest.mark.parametrize(
    ("join", "key_type"),
    [(lookup, "bigint"), (lookup, "int"), (lookup_in_one_pass, "bigint")],
)
def test_lookup_distributes_hot_key_across_partitions(spark, hot_key, join, key_type):
    facts = spark.range(30_000).selectExpr(
        "id AS seq", f"if(id < 10000, {hot_key}, id) AS key"
    )
    dimension = spark.range(25_000).selectExpr(f"{key_type}(id) AS key", "-id AS value")
    with session_settings(
        spark, {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}
    ):
        joined = collect_rows(
            join(facts, dimension, ["key"], spread_by="seq").withColumn(
                "task", F.spark_partition_id()
            )
        )

    assert_same_rows([row[:-1] for row in joined], facts.join(dimension, "key", "left"))
    assert max(Counter(row[-1] for row in joined).values()) < 1.5 * 30_000 / 8


def sales_moved_to_new_customers(purchases, customers):
    inserted_customers = customers.withColumn("sign", F.lit(1))
    return gold.SALES.difference(
        gold.SilverChange(customers, inserted_customers, purchases, purchases.limit(0))
    )


@pytest.mark.parametrize(
    "report",
    [
        sales_moved_to_new_customers,
        totals.with_country,
        totals.country_sales,
        totals.daily_sales,
        revenue.distribution_by_country,
        sketches.amount_quantiles,
        sketches.daily_buyer_sketches,
    ],
)
def test_skewed_customer_uses_aqe_skew_join_without_hot_key_detection(
    spark, monkeypatch, report
):
    purchases = spark.range(30_000, numPartitions=8).selectExpr(
        "id AS seq",
        "if(id % 3 = 0, 1, id) AS id_client",
        "date_from_unix_date(int(pmod(xxhash64(id), 900))) AS date_achat",
        "CAST(pmod(xxhash64(-id), 5000) AS DECIMAL(18, 2)) AS montant",
    )
    customers = (
        spark.range(25_000)
        .groupBy(F.col("id").alias("id_client"))
        .agg(F.expr("string(max(id % 3)) AS pays"))
    )
    skew_join_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    monkeypatch.delattr("tillhouse.operators.joins.frequent_values")
    with session_settings(spark, {**NO_BROADCAST, **skew_join_settings}):
        assert "Join(skew=true) [id_client" in get_executed_plan(
            report(purchases, customers)
        )


def test_with_country_uses_sort_merge_join_only_above_hash_join_limit(
    spark, monkeypatch
):
    purchases = spark.range(300).selectExpr(
        "id AS seq", "nullif(id % 100, 7) AS id_client"
    )
    customers = spark.range(80).selectExpr(
        "id AS id_client", "string(nullif(id % 3, 0)) AS pays"
    )
    expected = collect_rows(
        purchases.join(customers, "id_client", "left").select(
            "seq", "id_client", "pays"
        )
    )
    with session_settings(spark, NO_BROADCAST):
        hash_join_df = totals.with_country(purchases, customers)
        assert "Sort" not in get_executed_plan(hash_join_df)
        monkeypatch.setattr("tillhouse.operators.joins._HASHED_BYTES_PER_PARTITION", 1)
        sort_merge_df = totals.with_country(purchases, customers)
        assert "SortMergeJoin" in get_executed_plan(sort_merge_df)
    assert_same_rows(hash_join_df, expected)
    assert_same_rows(sort_merge_df, expected)


def test_row_numbers_are_contiguous_across_range_partitions(spark):
    rng = Random(8)
    rows = [
        (rng.choice(["a", "a", "a", "b", None]), rng.randrange(5), row_id)
        for row_id in range(500)
    ]
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), -row[1], row[2]))
    groups = groupby(sorted_rows, key=lambda row: row[0])
    expected = [
        (*row, row_number)
        for _, group in groups
        for row_number, row in enumerate(group, 1)
    ]

    df = create_df(spark, rows, "key STRING, score INT, number INT")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(
            with_row_number(df, ["key"], [F.desc("score"), "number"], "place"), expected
        )


def test_lookup_respects_broadcast_threshold(spark):
    facts = spark.range(100_000).selectExpr("id AS seq", "id AS key")

    def get_lookup_plan(dimension_row_count: int) -> str:
        return get_executed_plan(
            lookup(
                facts,
                spark.range(dimension_row_count).toDF("key"),
                ["key"],
                spread_by="seq",
            )
        )

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert "BroadcastHashJoin" in get_lookup_plan(10)
        assert "BroadcastHashJoin" not in get_lookup_plan(50_000)


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_brute_force_search(spark, forward):
    rng = Random(3)

    def generate_rows(count):
        times = [
            None,
            *(
                datetime(2025, 1, 1) + timedelta(minutes=20 * step)
                for step in range(400)
            ),
        ]
        return [(rng.choice("aaab"), rng.choice(times)) for _ in range(count)]

    rows = [*generate_rows(300), ("c", datetime(2025, 1, 1))]
    events = generate_rows(120)

    def find_nearest_time(key, time):
        candidates = [
            ts
            for k, ts in events
            if k == key and ts and time and (ts >= time if forward else ts <= time)
        ]
        return (min if forward else max)(candidates, default=None)

    actual = asof_join(
        create_df(spark, rows, "key STRING, time TIMESTAMP_NTZ"),
        create_df(spark, events, "key STRING, event TIMESTAMP_NTZ"),
        key="key",
        time="time",
        event_time="event",
        forward=forward,
    )
    assert_same_rows(
        actual, [(key, time, find_nearest_time(key, time)) for key, time in rows]
    )


def test_quantiles_match_nearest_rank_method(spark):
    rng = Random(4)
    groups = {
        "wide": [rng.randrange(-50_000, 50_000) for _ in range(999)],
        "tied": [rng.choice([5, 5, 5, 2000]) for _ in range(40)],
        None: [1, 2, 3, 4],
        "single": [9],
    }
    percents = (1, 25, 50, 95, 100)
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("nothing", None)]
    histogram = (
        create_df(spark, rows, "key STRING, value BIGINT")
        .groupBy("key", "value")
        .count()
    )

    actual = (
        with_cumulative_counts(histogram, ["key"], "value")
        .groupBy("key")
        .agg(*[quantile("value", p) for p in percents])
    )

    expected = [
        (
            key,
            *[
                sorted(values)[math.ceil(len(values) * percent / 100) - 1]
                for percent in percents
            ],
        )
        for key, values in groups.items()
    ]
    assert_same_rows(actual, [*expected, ("nothing", *[None] * len(percents))])


@pytest.mark.parametrize("rows_per_block", [1, 4, 10_000])
def test_country_history_collapses_consecutive_rows_with_same_country(
    spark, rows_per_block
):
    rng = Random(5)
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(90)]
    rows = [
        (rng.choice([1, 1, 1, 2, seq]), seq, rng.choice(days), rng.choice("AAAB"))
        for seq in range(-150, 150)
    ]
    expected = []
    for customer_id, customer_rows in groupby(sorted(rows), key=lambda row: row[0]):
        version_starts = [
            next(run) for _, run in groupby(customer_rows, key=lambda row: row[3])
        ]
        for version, (start, end) in enumerate(pairwise([*version_starts, None]), 1):
            expected.append((customer_id, version, start[3], start[2], end and end[2]))

    df = create_df(
        spark, rows, "id_client BIGINT, seq BIGINT, delivered_on DATE, pays STRING"
    )
    assert_same_rows(build_country_history(df, rows_per_block), expected)


def test_connected_components_match_breadth_first_search(spark):
    rng = Random(6)
    chain = list(pairwise(range(1000)))
    star = [(-1, leaf) for leaf in range(-600, -1)]
    sparse = [
        (rng.randrange(5000, 5400), rng.randrange(5000, 5400)) for _ in range(250)
    ]
    edges = [*chain, *star, *sparse, *sparse, (9999, 9999)]

    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    expected, unvisited = set(), set(neighbours)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while (
            frontier := {
                neighbour for node in frontier for neighbour in neighbours[node]
            }
            - component
        ):
            component = component | frontier
        expected.add(frozenset(component))
        unvisited -= component

    nodes_by_root = defaultdict(set)
    for node, root in collect_rows(
        connected_components(create_df(spark, edges, "a BIGINT, b BIGINT"))
    ):
        nodes_by_root[root].add(node)
    assert set(map(frozenset, nodes_by_root.values())) == expected
    assert all(root in nodes for root, nodes in nodes_by_root.items())
