"""Queries that train a model on the cleaned tables and return its predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import anomalies, forecast, recommendations, repurchase, segments
from tillhouse.operators import customers, totals
from tillhouse.queries.common import clean_tables
from tillhouse.queries.customers import AS_OF

# Default end date: the latest day for which sales data is expected to be complete.
LAST_DAY = date(2025, 12, 31)


def revenue_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2025, 12, 4)
) -> DataFrame:
    """Forecast daily revenue by country for four weeks from ``start`` and return it alongside the actuals."""
    return forecast.backtest(
        totals.country_sales(*clean_tables(spark, data_dir)), start
    )


def revenue_anomalies(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Detect anomalies in each country's daily revenue for review before publishing."""
    return anomalies.detect_anomalies(
        totals.country_sales(*clean_tables(spark, data_dir)), last_day
    )


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment(customers.activity(*clean_tables(spark, data_dir), as_of))


def repeat_purchase_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2025, 10, 1),
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return each buyer's repurchase probability and actual outcome from ``cutoff`` through ``last_day``."""
    return repurchase.predict(*clean_tables(spark, data_dir), cutoff, last_day)


def product_recommendations(
    spark: SparkSession, data_dir: str, before: date = date(2025, 10, 1)
) -> DataFrame:
    """Recommend three products each customer has not yet bought, training on purchases prior to ``before``."""
    return recommendations.recommend(*clean_tables(spark, data_dir), before)
