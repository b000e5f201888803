"""The shop's KPIs: sign-ups, revenue and their growth by period and country.

Each function takes aggregates from ``operators.totals``. Grouped results exclude rows with a null
date, or a null country when grouping by country. Periods without rows are not filled in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import growth_rate, sum_revenue
from tillhouse.functions.periods import Grain
from tillhouse.operators.frames import prevent_filter_pushdown


def with_growth(
    df: DataFrame,
    value_column: str,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``taux_croissance``: the growth of ``value_column`` over the previous row, as a fraction.

    Each window partition is sorted in one task, so pass data that is already aggregated by period.
    """
    previous_value = F.lag(value_column).over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn("taux_croissance", growth_rate(value_column, previous_value))


def signups_by_period(signups: DataFrame, grain: Grain) -> DataFrame:
    """Count customers per sign-up period, including those with a null country."""
    return (
        signups.filter("date_inscription IS NOT NULL")
        .groupBy(grain.start("date_inscription").alias("date_inscription"))
        .agg(F.expr("sum(nb_clients) AS nb_clients"))
        .orderBy("date_inscription")
    )


def signups_by_year_and_country(signups: DataFrame) -> DataFrame:
    """Count distinct customers per sign-up year and country. Assumes customers were deduplicated by id."""
    return (
        signups.filter("date_inscription IS NOT NULL AND pays IS NOT NULL")
        .groupBy(F.expr("year(date_inscription) AS annee_inscription"), "pays")
        .agg(F.expr("sum(nb_clients) AS nb_clients"))
        .orderBy("annee_inscription", "pays")
    )


def signup_growth(signups: DataFrame, *, per_country: bool = False) -> DataFrame:
    """Compute yearly sign-ups by country with their growth rate.

    The published table compares each row with the previous row in year and country order, which usually
    belongs to another country. Set ``per_country`` to compare with the same country's previous year.
    """
    yearly_signups = signups_by_year_and_country(signups)
    sort_keys = ["annee_inscription", "pays"]
    return with_growth(
        yearly_signups, "nb_clients", sort_keys, ["pays"] if per_country else []
    ).orderBy(*sort_keys)


def revenue_by_period(sales: DataFrame, grain: Grain) -> DataFrame:
    """Aggregate revenue per period, regardless of buyer. ``sales`` may also be individual purchases."""
    return (
        prevent_filter_pushdown(sales, "date_achat")
        .filter("date_achat IS NOT NULL")
        .groupBy(grain.start("date_achat").alias(grain.column))
        .agg(sum_revenue().alias("chiffre_affaires"))
        .orderBy(grain.column)
    )


def revenue_by_period_and_country(country_sales: DataFrame, grain: Grain) -> DataFrame:
    """Aggregate revenue per period and country, sorted by descending revenue within each period."""
    return (
        country_sales.groupBy(grain.start("date_achat").alias(grain.column), "pays")
        .agg(sum_revenue().alias("chiffre_affaires"))
        .orderBy(grain.column, F.desc("chiffre_affaires"), "pays")
    )


def revenue_growth(sales: DataFrame, grain: Grain) -> DataFrame:
    """Compute revenue per period and its growth over the last period that had a purchase."""
    period_revenue = revenue_by_period(sales, grain)
    return with_growth(period_revenue, "chiffre_affaires", [grain.column]).orderBy(
        grain.column
    )


def sales_summary(sales: DataFrame) -> DataFrame:
    """Return one row with the sales count, total revenue, and minimum and maximum amount, even for empty input."""
    return sales.agg(
        F.expr("coalesce(sum(nb_achats), 0) AS total_ventes"),
        sum_revenue().alias("total_chiffre_affaires"),
        F.expr("double(min(min_depense)) AS min_depense"),
        F.expr("double(max(max_depense)) AS max_depense"),
    )
