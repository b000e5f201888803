"""Approximate queries that trade a small, bounded error for lower compute cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import cleaning, sketches
from tillhouse.plans import gold
from tillhouse.queries.common import clean_purchases, clean_tables, read_raw, new_lake
from tillhouse.specs import CUSTOMERS


def approx_clients_by_year_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per sign-up year and country, before cleaning."""
    return sketches.signups_preview(
        cleaning.typed(read_raw(spark, data_dir, CUSTOMERS), CUSTOMERS)
    )


def approx_buyers_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per country by day, week, month and year, from stored daily sketches."""
    daily_sketches_df = sketches.daily_buyer_sketches(*clean_tables(spark, data_dir))
    return sketches.buyers_by_period(
        new_lake(spark).replace(gold.BUYER_SKETCHES, daily_sketches_df)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of purchase amounts per month and country."""
    return sketches.amount_quantiles(*clean_tables(spark, data_dir))


def approx_heavy_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts that each make at least 0.1% of all purchases and so skew the KPIs."""
    return sketches.heavy_buyers(clean_purchases(spark, data_dir))
