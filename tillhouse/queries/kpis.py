"""Queries for the nineteen KPI tables, each computed independently from the bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.periods import Grain
from tillhouse.operators import kpis, totals
from tillhouse.queries.common import clean_customers, clean_purchases, clean_tables


def _signups(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_customers(spark, data_dir).selectExpr(
        "date_inscription", "pays", "1 AS nb_clients"
    )


def _revenue_by_country(spark: SparkSession, data_dir: str, grain: Grain) -> DataFrame:
    return kpis.revenue_by_period_and_country(
        totals.sales_with_country(*clean_tables(spark, data_dir), grain), grain
    )


def clients_by_year_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers by sign-up year and country."""
    return kpis.signups_by_year_and_country(_signups(spark, data_dir))


def clients_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sign-ups by calendar year."""
    return kpis.signups_by_period(_signups(spark, data_dir), Grain.YEAR)


def clients_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sign-ups by calendar month."""
    return kpis.signups_by_period(_signups(spark, data_dir), Grain.MONTH)


def clients_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sign-ups by week (Monday to Sunday)."""
    return kpis.signups_by_period(_signups(spark, data_dir), Grain.WEEK)


def clients_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sign-ups by day."""
    return kpis.signups_by_period(_signups(spark, data_dir), Grain.DAY)


def clients_growth_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sign-up growth as published: relative to the previous row by (year, country), across countries."""
    return kpis.signup_growth(_signups(spark, data_dir))


def clients_growth_by_year_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly sign-up growth within each country."""
    return kpis.signup_growth(_signups(spark, data_dir), per_country=True)


def ca_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by calendar year, including unknown buyers."""
    return kpis.revenue_by_period(clean_purchases(spark, data_dir), Grain.YEAR)


def ca_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by calendar month, including unknown buyers."""
    return kpis.revenue_by_period(clean_purchases(spark, data_dir), Grain.MONTH)


def ca_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by week (Monday to Sunday), including unknown buyers."""
    return kpis.revenue_by_period(clean_purchases(spark, data_dir), Grain.WEEK)


def ca_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by day, including unknown buyers."""
    return kpis.revenue_by_period(clean_purchases(spark, data_dir), Grain.DAY)


def ca_by_year_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by calendar year and buyer country."""
    return _revenue_by_country(spark, data_dir, Grain.YEAR)


def ca_by_month_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by calendar month and buyer country."""
    return _revenue_by_country(spark, data_dir, Grain.MONTH)


def ca_by_week_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by week (Monday to Sunday) and buyer country."""
    return _revenue_by_country(spark, data_dir, Grain.WEEK)


def ca_by_day_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by day and buyer country."""
    return _revenue_by_country(spark, data_dir, Grain.DAY)


def ca_growth_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue by calendar year and its growth over the previous year with sales."""
    return kpis.revenue_growth(clean_purchases(spark, data_dir), Grain.YEAR)


def ca_growth_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue by calendar month and its growth over the previous month with sales."""
    return kpis.revenue_growth(clean_purchases(spark, data_dir), Grain.MONTH)


def ca_growth_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue by week (Monday to Sunday) and its growth over the previous week with sales."""
    return kpis.revenue_growth(clean_purchases(spark, data_dir), Grain.WEEK)


def ca_growth_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue by day and its growth over the previous day with sales."""
    return kpis.revenue_growth(clean_purchases(spark, data_dir), Grain.DAY)


def distribution_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all sales in one row: count, total revenue, and minimum and maximum amount."""
    return kpis.sales_summary(totals.aggregate_sales(clean_purchases(spark, data_dir)))
