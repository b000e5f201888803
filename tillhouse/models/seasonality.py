"""Weekly seasonality of each country's revenue, shared by forecasting and anomaly detection.

The input is ``operators.totals.country_sales`` at daily grain. Missing days for a country count as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A baseline day has shop-wide revenue within this factor of the rolling median for the same weekday.
OUTLIER_FACTOR = 2.0
BASELINE_WINDOW_DAYS = 28

# Purchase count at which a country's own weekday factors and the shop-wide ones have equal weight.
WEEKDAY_PRIOR_PURCHASES = 20_000


def get_baseline_days(daily_sales: DataFrame) -> DataFrame:
    """Return ``date_achat``, ``weekday`` and ``shop_revenue`` per day, excluding outliers (promotions, outages)."""
    weekday_window = (
        Window.partitionBy("weekday")
        .orderBy(F.unix_date("date_achat"))
        .rangeBetween(-BASELINE_WINDOW_DAYS, BASELINE_WINDOW_DAYS)
    )
    return (
        daily_sales.groupBy("date_achat")
        .agg(F.expr("double(sum(montant)) AS shop_revenue"))
        .withColumn("weekday", F.weekday("date_achat"))
        .withColumn(
            "usual", F.percentile_approx("shop_revenue", 0.5).over(weekday_window)
        )
        .filter(
            f"usual > 0 AND shop_revenue BETWEEN usual / {OUTLIER_FACTOR} AND usual * {OUTLIER_FACTOR}"
        )
        .drop("usual")
    )


def compute_weekday_factors(
    daily_sales: DataFrame, baseline_days: DataFrame
) -> DataFrame:
    """Return a ``factor`` per country and ``weekday``: that weekday's revenue relative to the country's daily mean.

    Estimates for small countries are noisy, so they are shrunk toward the shop-wide factors. The factor
    defaults to 1 when there is no data.
    """
    shop_stats = baseline_days.groupBy("weekday").agg(
        F.expr("count(*) AS nb_days"), F.expr("avg(shop_revenue) AS shop_mean")
    )
    country_stats = (
        daily_sales.join(baseline_days, "date_achat")
        .groupBy("pays", "weekday")
        .agg(
            F.expr("sum(nb_achats) AS nb_achats"),
            F.expr("greatest(double(sum(montant)), 0) AS montant"),
        )
    )
    over_country = "OVER (PARTITION BY pays)"
    return (
        daily_sales.select("pays")
        .distinct()
        .selectExpr("pays", "explode(sequence(0, 6)) AS weekday")
        .join(shop_stats, "weekday", "left")
        .join(country_stats, ["pays", "weekday"], "left")
        .withColumn("own_mean", F.expr("montant / nb_days"))
        .fillna(0, ["own_mean", "shop_mean", "nb_achats"])
        .selectExpr(
            "pays",
            "weekday",
            f"coalesce(try_divide(own_mean, avg(own_mean) {over_country}), 1) AS own",
            f"coalesce(try_divide(shop_mean, avg(shop_mean) {over_country}), 1) AS shop",
            f"sum(nb_achats) {over_country} / (sum(nb_achats) {over_country} + {WEEKDAY_PRIOR_PURCHASES}) AS trust",
        )
        .selectExpr("pays", "weekday", "trust * own + (1 - trust) * shop AS factor")
    )
