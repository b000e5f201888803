"""Tests that approximate aggregates stay within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tests.support import collect_rows, run_sql
from tillhouse.queries import estimates
from tillhouse.queries.common_sql import CLEAN_CTES


@pytest.fixture(params=["large_data", "odd_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def is_close_count(estimate: int, exact: int) -> bool:
    return estimate >= 1 and abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_customer_counts_are_within_tolerance(spark, data_dir):
    sql = f"""
        WITH {CLEAN_CTES} SELECT year(date_inscription), pays, count(DISTINCT id_client) FROM customer_rows
        WHERE id_client IS NOT NULL AND date_inscription IS NOT NULL AND pays IS NOT NULL GROUP BY 1, 2
    """
    actual = sorted(
        collect_rows(estimates.approx_clients_by_year_country(spark, data_dir))
    )
    for (*key, estimate), (*exact_key, exact) in zip(
        actual, sorted(run_sql(data_dir, sql).fetchall()), strict=True
    ):
        assert key == exact_key
        assert is_close_count(estimate, exact)


def test_buyer_counts_from_merged_sketches_are_within_tolerance(spark, data_dir):
    sql = f"""
        WITH {CLEAN_CTES}
        SELECT grain, date_trunc(grain, date_achat)::DATE, pays, count(*), count(DISTINCT id_client)
        FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS grain FROM located)
        WHERE date_achat IS NOT NULL AND pays IS NOT NULL GROUP BY 1, 2, 3
    """
    actual = sorted(collect_rows(estimates.approx_buyers_by_period(spark, data_dir)))
    for (*key, estimate), (*exact_key, exact) in zip(
        actual, sorted(run_sql(data_dir, sql).fetchall()), strict=True
    ):
        assert key == exact_key
        assert is_close_count(estimate, exact)


def test_approx_amount_quantiles_are_within_rank_error(spark, data_dir):
    sql = f"""
        WITH {CLEAN_CTES} SELECT date_trunc('month', date_achat)::DATE, pays, list(montant::DOUBLE ORDER BY montant)
        FROM located WHERE date_achat IS NOT NULL AND pays IS NOT NULL AND montant IS NOT NULL GROUP BY 1, 2
    """
    actual = sorted(collect_rows(estimates.approx_amount_quantiles(spark, data_dir)))
    for row, (month, country, amounts) in zip(
        actual, sorted(run_sql(data_dir, sql).fetchall()), strict=True
    ):
        count, quantiles = len(amounts), row[3:]
        assert row[:3] == (month, country, count)
        assert amounts[0] <= quantiles[0] <= quantiles[1] <= quantiles[2] <= amounts[-1]
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert bisect_left(amounts, estimate) <= (probability + 0.005) * count + 1
            assert bisect_right(amounts, estimate) >= (probability - 0.005) * count - 1
