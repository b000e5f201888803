"""Revenue analysis queries that supplement the published KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import revenue, totals
from tillhouse.queries.common import clean_purchases, clean_tables, read_raw
from tillhouse.specs import CUSTOMERS, PURCHASES


def purchases_with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each purchase with the buyer's country, keeping purchases with no matching customer."""
    return totals.with_country(*clean_tables(spark, data_dir)).drop("delivered_on")


def ca_cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly revenue by country before and after cleaning; duplicates inflate the raw totals."""
    return revenue.cleaning_impact(
        read_raw(spark, data_dir, PURCHASES), read_raw(spark, data_dir, CUSTOMERS)
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split monthly revenue into the amounts included in and excluded from the country KPIs."""
    return revenue.reconciliation(*clean_tables(spark, data_dir))


def orphan_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyers missing from the cleaned customer table, with the cause and the affected revenue."""
    return revenue.find_orphan_buyers(
        clean_purchases(spark, data_dir), read_raw(spark, data_dir, CUSTOMERS)
    )


def ca_cube_country_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, distinct buyers and revenue over a cube of year, country and product."""
    return revenue.cube(*clean_tables(spark, data_dir))


def ca_running_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue by country with rolling seven-day and year-to-date totals."""
    return revenue.running_revenue_by_country(*clean_tables(spark, data_dir))


def ca_month_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth in monthly revenue by country."""
    return revenue.year_over_year(*clean_tables(spark, data_dir))


def distribution_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales by country, including the mean and the exact median and 95th percentile."""
    return revenue.distribution_by_country(*clean_tables(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases whose amount is an outlier for their product; cleaning does not remove these."""
    return revenue.outliers(clean_purchases(spark, data_dir))


def ca_resend_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the KPIs overstate monthly revenue by double-counting resent and corrected purchases."""
    return revenue.resend_impact(clean_purchases(spark, data_dir))


def ca_growth_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down yearly revenue growth by new, reactivated, retained and churned buyers."""
    return revenue.growth_bridge(clean_purchases(spark, data_dir))
