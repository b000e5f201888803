"""Customer queries: rankings, cohorts, country history and identity resolution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import cleaning, customers, history, identity
from tillhouse.plans import bronze, silver
from tillhouse.queries.common import clean_purchases, clean_tables, read_raw, new_lake
from tillhouse.specs import CUSTOMERS

# By default, customers are scored on their purchases before this date.
AS_OF = date(2026, 1, 1)


def _read_typed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.typed(read_raw(spark, data_dir, CUSTOMERS), CUSTOMERS)


def top_customers_by_country(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the top customers by revenue per country and year, with their revenue share."""
    return customers.top_by_country(*clean_tables(spark, data_dir), top)


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for each sign-up month cohort."""
    return customers.cohort_retention(*clean_tables(spark, data_dir))


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Score each customer with purchases from 1 to 5 on recency, frequency and monetary value."""
    return customers.rfm_scores(
        customers.activity(*clean_tables(spark, data_dir), as_of)
    )


def clients_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each customer's country history with validity dates (SCD Type 2)."""
    lake = new_lake(spark)
    bronze.register_external_tables(lake, data_dir, [CUSTOMERS])
    return silver.store_country_history(lake)


def ca_by_country_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue attributed to each buyer's country as of the purchase date."""
    customers_df = cleaning.usable(read_raw(spark, data_dir, CUSTOMERS), CUSTOMERS)
    return history.revenue_by_country_at_purchase(
        clean_purchases(spark, data_dir), customers_df
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids into connected components linked by shared emails."""
    return identity.resolve_identities(_read_typed_customers(spark, data_dir))


def ca_by_identity_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly revenue and distinct buyers per country after identity resolution."""
    return identity.revenue_by_identity_country(
        clean_purchases(spark, data_dir), _read_typed_customers(spark, data_dir)
    )
