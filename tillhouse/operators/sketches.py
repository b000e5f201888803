"""Approximate aggregations using bounded-size sketches, for when an exact result needs too costly a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.periods import Grain
from tillhouse.operators import totals
from tillhouse.operators.frames import prevent_filter_pushdown
from tillhouse.operators.joins import frequent_values

# HyperLogLog with 2^14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
HLL_PRECISION = 14

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 1000


def signups_preview(typed_customers: DataFrame) -> DataFrame:
    """Estimate distinct customer IDs per sign-up year and country from typed rows, before deduplication."""
    required_cols = ["id_client", "date_inscription", "pays"]
    return (
        prevent_filter_pushdown(typed_customers, *required_cols)
        .dropna(subset=required_cols)
        .groupBy(F.expr("year(date_inscription) AS annee_inscription"), "pays")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("id_client", HLL_PRECISION)).alias(
                "nb_clients"
            )
        )
    )


def daily_buyer_sketches(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the purchase count and an HLL sketch of distinct ``buyers`` per day and country."""
    return (
        totals.sales_with_country(purchases, customers, Grain.DAY)
        .groupBy(F.col("date_achat").alias("jour"), "pays")
        .agg(
            F.expr("sum(nb_achats) AS nb_achats"),
            F.hll_sketch_agg("id_client", HLL_PRECISION).alias("buyers"),
        )
    )


def buyers_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into purchase counts and estimated distinct buyers per country at every grain."""
    periods = [
        F.struct(F.lit(grain.value).alias("grain"), grain.start("jour").alias("debut"))
        for grain in Grain
    ]
    return (
        daily_sketches.select(
            F.inline(F.array(*periods)), "pays", "nb_achats", "buyers"
        )
        .groupBy("grain", "debut", "pays")
        .agg(
            F.expr("sum(nb_achats) AS nb_achats"),
            F.expr("hll_sketch_estimate(hll_union_agg(buyers)) AS nb_acheteurs"),
        )
    )


def amount_quantiles(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of amounts per month and buyer country."""
    return (
        totals.with_country(
            prevent_filter_pushdown(purchases, "date_achat", "montant"), customers
        )
        .dropna(subset=["date_achat", "pays", "montant"])
        .groupBy(Grain.MONTH.start("date_achat").alias("mois"), "pays")
        .agg(
            F.expr("count(*) AS nb_montants"),
            F.expr(
                f"percentile_approx(double(montant), array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS p"
            ),
        )
        .selectExpr(
            "mois", "pays", "nb_montants", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
        )
    )


def heavy_buyers(purchases: DataFrame, share_denominator: int = 1000) -> DataFrame:
    """Return buyers accounting for at least ``1 / share_denominator`` of the purchases with a buyer ID.

    A frequent-items sketch finds the candidates, and a second scan counts only those. Neither scan
    shuffles a count for every buyer, and the result is exact.
    """
    buyers = (
        prevent_filter_pushdown(purchases, "id_client")
        .select("id_client")
        .filter("id_client IS NOT NULL")
    )
    candidates = frequent_values(buyers, "id_client", 1 / (2 * share_denominator))
    candidate_id_expr = f"if(id_client IN ({', '.join(['NULL', *map(str, candidates)])}), id_client, NULL)"
    return (
        buyers.groupBy(F.expr(candidate_id_expr).alias("id_client"))
        .agg(F.expr("count(*) AS nb_achats"))
        .selectExpr("*", "sum(nb_achats) OVER () AS nb_total")
        .filter(
            f"id_client IS NOT NULL AND nb_achats * {share_denominator} >= nb_total"
        )
    )
