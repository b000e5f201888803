"""Additive totals that pre-aggregate customers and purchases before any KPI is computed.

Totals keep their source column names (``date_achat``, ``montant``) and exact amounts, so they can be
rolled up to a coarser grain or merged with the totals of a later delivery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.periods import Grain
from tillhouse.operators.frames import prevent_filter_pushdown
from tillhouse.operators.joins import fits_broadcast, lookup_in_one_pass

_MIN_MAX_AGGREGATES = {"min_depense": "min", "max_depense": "max"}


def aggregate_signups(customers: DataFrame) -> DataFrame:
    """Compute ``nb_clients`` per sign-up day and country, including null keys."""
    return customers.groupBy("date_inscription", "pays").agg(
        F.expr("count(*) AS nb_clients")
    )


def aggregate_sales(purchases: DataFrame, *keys: str) -> DataFrame:
    """Compute ``nb_achats``, ``montant``, ``min_depense`` and ``max_depense`` per group, including null keys."""
    return purchases.groupBy(*keys).agg(
        F.expr("count(*) AS nb_achats"),
        F.expr("sum(montant) AS montant"),
        F.expr("min(montant) AS min_depense"),
        F.expr("max(montant) AS max_depense"),
    )


def aggregate_sales_by_buyer(
    purchases: DataFrame, grain: Grain, *keys: str
) -> DataFrame:
    """Compute ``nb_achats`` and ``montant`` per buyer and period; ``date_achat`` is the period's first day.

    Use before shuffle joins on the buyer to limit skew: even the busiest account has one row per period.
    """
    period = grain.start("date_achat").alias("date_achat")
    return (
        prevent_filter_pushdown(purchases, "id_client", "date_achat")
        .groupBy("id_client", period, *keys)
        .agg(F.expr("count(*) AS nb_achats"), F.expr("sum(montant) AS montant"))
    )


def countries(customers: DataFrame) -> DataFrame:
    """Return ``id_client`` and ``pays`` for customers with a non-null country."""
    return customers.select("id_client", "pays").filter("pays IS NOT NULL")


def join_sales_to_buyers(
    purchases: DataFrame, buyers: DataFrame, grain: Grain, how: str = "inner"
) -> DataFrame:
    """Join sales in the ``aggregate_sales_by_buyer`` schema to ``buyers`` (many-to-one) for further aggregation.

    If ``buyers`` fits the broadcast threshold, it is broadcast to avoid shuffling the purchases. Otherwise,
    purchases are pre-aggregated per buyer and period so that a high-volume account cannot skew the join.
    """
    if not fits_broadcast(buyers):
        return aggregate_sales_by_buyer(purchases, grain).join(buyers, "id_client", how)
    return _unaggregated_sales(purchases, grain).join(
        F.broadcast(buyers), "id_client", how
    )


def _unaggregated_sales(purchases: DataFrame, grain: Grain) -> DataFrame:
    return prevent_filter_pushdown(purchases, "id_client", "date_achat").select(
        "id_client",
        grain.start("date_achat").alias("date_achat"),
        F.expr("1L AS nb_achats"),
        "montant",
    )


def sales_with_country(
    purchases: DataFrame, customers: DataFrame, grain: Grain
) -> DataFrame:
    """Add the buyer's ``pays`` to sales for further aggregation, dropping rows without a period or country.

    Few buyers purchase twice in a day or a week. At those grains, pre-aggregating per buyer would cost a
    shuffle and barely reduce the row count, so individual purchases are joined.
    """
    buyers = countries(customers)
    if grain in (Grain.DAY, Grain.WEEK):
        unaggregated = _unaggregated_sales(purchases, grain)
        joined = lookup_in_one_pass(
            unaggregated, buyers, ["id_client"], spread_by="date_achat", how="inner"
        )
    else:
        joined = join_sales_to_buyers(purchases, buyers, grain)
    return joined.filter("date_achat IS NOT NULL")


def country_sales(
    purchases: DataFrame, customers: DataFrame, grain: Grain = Grain.DAY
) -> DataFrame:
    """Compute ``nb_achats`` and ``montant`` per period and buyer country, excluding null keys."""
    return merge_totals(
        sales_with_country(purchases, customers, grain).drop("id_client"),
        ["date_achat", "pays"],
    )


def daily_sales(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Apply ``aggregate_sales`` per day and buyer country, including null keys, in one pass over the purchases."""
    parsed = prevent_filter_pushdown(purchases, "id_client", "date_achat")
    joined = lookup_in_one_pass(
        parsed, countries(customers), ["id_client"], spread_by="date_achat"
    )
    return aggregate_sales(joined, "date_achat", "pays")


def merge_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge totals by ``keys``, taking the min of ``min_depense``, the max of ``max_depense`` and summing the rest."""
    measures = [name for name in totals.columns if name not in keys]
    agg_exprs = [
        F.expr(f"{_MIN_MAX_AGGREGATES.get(name, 'sum')}({name}) AS {name}")
        for name in measures
    ]
    return totals.groupBy(*keys).agg(*agg_exprs)


def with_country(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the buyer's ``pays`` to each purchase without duplicating rows; null if no customer matches."""
    parsed = prevent_filter_pushdown(purchases, "id_client")
    joined = lookup_in_one_pass(
        parsed, countries(customers), ["id_client"], spread_by="seq"
    )
    return joined.selectExpr(*purchases.columns, "pays")
