"""Tests that physical plans use scans, shuffles and joins that scale to large tables."""

from __future__ import annotations

import re

import pytest

from tests.support import NO_BROADCAST, get_executed_plan
from tillhouse.plans import gold
from tillhouse.queries.catalogue import QUERIES
from tillhouse.queries.common import clean_tables
from tillhouse.runtime import session_settings


@pytest.fixture
def plan_of(spark, small_data):
    with session_settings(
        spark, {**NO_BROADCAST, "spark.sql.maxMetadataStringLength": "10000"}
    ):
        yield lambda name: get_executed_plan(QUERIES[name](spark, small_data))


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def get_shuffle_inputs(plan: str) -> list[str]:
    """Return the name of each shuffle exchange's child operator."""
    return re.findall(r"- Exchange .*\n[ :+-]*(?:\*\(\d+\) )?(\w+)", plan)


def test_revenue_query_prunes_columns_and_parses_dates_once(plan_of):
    plan = plan_of("ca_by_month")
    assert get_scanned_columns(plan) == [{"id_achat", "date_achat", "montant"}]
    assert "PushedFilters: [IsNotNull(id_achat)]" in plan
    assert plan.count("try_cast(date_achat") == 1


def test_purchases_are_aggregated_before_any_shuffle(plan_of):
    plan = plan_of("ca_by_year_country")
    purchases_branch = plan[: plan.index("FileScan parquet [id_achat")]
    assert set(get_shuffle_inputs(purchases_branch)) == {"HashAggregate"}
    assert {"seq", "id_client", "email", "pays"} in get_scanned_columns(plan)


def test_small_customer_table_avoids_shuffling_purchases_by_customer(spark, small_data):
    plan = get_executed_plan(QUERIES["ca_by_day_country"](spark, small_data))
    purchases_branch = plan[: plan.index("FileScan parquet [id_achat")]
    assert set(get_shuffle_inputs(purchases_branch)) == {"HashAggregate"}
    assert "hashpartitioning(id_client" not in purchases_branch


def test_ranking_applies_group_limit_before_shuffle_and_scans_each_table_once(plan_of):
    plan = plan_of("top_customers_by_country")
    assert "WindowGroupLimit" in get_shuffle_inputs(plan)
    assert len(get_scanned_columns(plan)) == 2


def test_unused_response_body_column_is_pruned(plan_of):
    assert not any(
        "body" in columns for columns in get_scanned_columns(plan_of("refresh_lag"))
    )


def test_only_duplicate_responses_are_shuffled_with_bodies(spark, large_data):
    plan = get_executed_plan(
        QUERIES["dashboard_tables"](spark, large_data).where("doc_no = 1")
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert (
        plan.index("LeftAnti")
        < plan.index("Exchange hashpartitioning")
        < plan.index("LeftSemi")
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
def test_gold_scans_purchases_once(spark, small_data, settings):
    with session_settings(spark, settings):
        sources = {kpi.source for kpi in gold.KPIS.values()}
        plans = [
            get_executed_plan(source.compute(*clean_tables(spark, small_data)))
            for source in sources
        ]
    assert "".join(plans).count("FileScan parquet [id_achat") == 1


@pytest.mark.parametrize(
    "name",
    [
        "ca_by_country_at_purchase",
        "ca_cleaning_impact",
        "dashboard_tables",
        "revenue_forecast",
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(plan_of, name):
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan_of(name))
