"""Customer and purchase reports. All of them exclude purchases with no matching customer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import to_euros, sum_revenue
from tillhouse.functions.periods import Grain, calendar_months_between
from tillhouse.operators import totals
from tillhouse.operators.frames import prevent_filter_pushdown
from tillhouse.operators.quantiles import with_cumulative_counts, quantile
from tillhouse.runtime import materialize


def profiles(
    purchases: DataFrame, customers: DataFrame, num_recent: int = 5
) -> DataFrame:
    """Return every customer with their purchase totals and the ids of their last ``num_recent`` dated purchases."""
    purchases = prevent_filter_pushdown(purchases, "id_client", "date_achat")
    buyer_totals = purchases.groupBy("id_client").agg(
        F.expr("count(*) AS nb_achats"),
        F.expr("sum(montant) AS montant"),
        F.expr("min(date_achat) AS premier_achat"),
        F.expr("max(date_achat) AS dernier_achat"),
    )
    # Spark applies the rank limit in each task before the shuffle, so few rows are shuffled even for a hot key.
    recency_window = Window.partitionBy("id_client").orderBy(
        F.desc("date_achat"), F.desc("seq")
    )
    recent_purchases = (
        purchases.filter("date_achat IS NOT NULL")
        .withColumn("rang", F.row_number().over(recency_window))
        .filter(f"rang <= {num_recent}")
        .groupBy("id_client")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(rang, id_achat))).id_achat AS derniers_achats"
            )
        )
    )
    return (
        customers.join(buyer_totals, "id_client", "left")
        .join(recent_purchases, "id_client", "left")
        .select(
            "id_client",
            "email",
            "pays",
            F.expr("coalesce(nb_achats, 0) AS nb_achats"),
            to_euros(F.col("montant")).alias("chiffre_affaires"),
            "premier_achat",
            "dernier_achat",
            F.expr("coalesce(derniers_achats, array()) AS derniers_achats"),
        )
    )


def top_by_country(
    purchases: DataFrame, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` customers by revenue per year and country, with revenue share. Lower ids win ties."""
    group_keys = ["annee", "pays"]
    buyer_totals = (
        totals.aggregate_sales_by_buyer(purchases, Grain.YEAR)
        .filter("date_achat IS NOT NULL")
        .join(totals.countries(customers), "id_client")
        .selectExpr(
            "date_achat AS annee",
            "pays",
            "id_client",
            "coalesce(montant, 0) AS montant",
        )
    )
    # Spark applies the rank limit in each task before the shuffle, so no task sorts all of a country's rows.
    revenue_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("montant"), "id_client"
    )
    return (
        buyer_totals.withColumn("rang", F.row_number().over(revenue_window))
        .filter(f"rang <= {top_n}")
        .join(
            buyer_totals.groupBy(*group_keys).agg(sum_revenue().alias("of_country")),
            group_keys,
        )
        .selectExpr(
            *group_keys,
            "rang",
            "id_client",
            "double(montant) AS chiffre_affaires",
            "try_divide(double(montant), of_country) AS revenue_share",
        )
    )


def cohort_retention(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the share of each monthly sign-up cohort that made a purchase, by months since sign-up."""
    cohort_members = customers.filter("date_inscription IS NOT NULL").select(
        "id_client", Grain.MONTH.start("date_inscription").alias("cohorte")
    )
    return (
        totals.aggregate_sales_by_buyer(purchases, Grain.MONTH)
        .filter("date_achat IS NOT NULL")
        .join(cohort_members, "id_client")
        .groupBy(
            "cohorte",
            calendar_months_between("cohorte", "date_achat").alias("age_mois"),
        )
        .agg(
            F.expr("count(*) AS nb_acheteurs"), sum_revenue().alias("chiffre_affaires")
        )
        .join(
            cohort_members.groupBy("cohorte").agg(F.expr("count(*) AS nb_clients")),
            "cohorte",
        )
        .selectExpr(
            "cohorte",
            "age_mois",
            "nb_clients",
            "nb_acheteurs",
            "nb_acheteurs / nb_clients AS taux_retention",
            "chiffre_affaires",
        )
    )


def activity(purchases: DataFrame, customers: DataFrame, as_of: date) -> DataFrame:
    """Compute recency in days, purchase count and revenue per customer from purchases before ``as_of``."""
    return (
        prevent_filter_pushdown(purchases, "id_client", "date_achat")
        .filter(F.col("date_achat") < as_of)
        .groupBy("id_client")
        .agg(
            F.datediff(F.lit(as_of), F.max("date_achat")).alias("recence"),
            F.expr("count(*) AS nb_achats"),
            sum_revenue().alias("chiffre_affaires"),
        )
        .join(customers.select("id_client"), "id_client")
    )


def rfm_scores(customer_activity: DataFrame) -> DataFrame:
    """Score recency, frequency and monetary value from 1 to 5 by the share of customers who rank strictly lower.

    A customer outranks at least 20% of all customers exactly when their value exceeds the 20th percentile,
    and likewise for the other quintiles. Twelve exact quantiles therefore replace three global rankings.
    """
    metrics = {
        "score_r": "-recence",
        "score_f": "nb_achats",
        "score_m": "chiffre_affaires",
    }
    activity_df = materialize(customer_activity)
    metric_values = activity_df.selectExpr(
        *[f"double({metric}) AS {score}" for score, metric in metrics.items()]
    )
    histogram = (
        metric_values.unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    quintiles = F.array(*[quantile("merit", percent) for percent in (20, 40, 60, 80)])
    cutoffs = dict(
        with_cumulative_counts(histogram, ["score"], "merit")
        .groupBy("score")
        .agg(quintiles)
        .collect()
    )

    def build_score_column(score: str) -> Column:
        indicators = [
            f"int(double({metrics[score]}) > double('{cutoff!r}'))"
            for cutoff in cutoffs.get(score, [])
        ]
        return F.expr(" + ".join(["1", *indicators]))

    return activity_df.withColumns(
        {score: build_score_column(score) for score in metrics}
    )
