"""Forecast each country's daily revenue as level x weekday factor x seasonal factor.

The level is an exponentially weighted mean over baseline days. The seasonal factor is the shop-wide
ratio of revenue over the horizon to the level, both taken a year earlier. All steps are aggregations
and joins on daily totals, so the cost does not depend on purchase volume or on skew between countries.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import to_euros
from tillhouse.models.seasonality import get_baseline_days, compute_weekday_factors
from tillhouse.runtime import materialize

HALF_LIFE_DAYS = 21

# Use 52 weeks to keep weekdays aligned year over year.
YEAR = timedelta(weeks=52)

# The seasonal factor is shrunk toward 1: it has half weight at this many baseline days, and more beyond that.
SEASON_PRIOR_DAYS = 3


def _decay_weight(origin: date) -> Column:
    """Return an exponential decay weight for dates before ``origin``, and null on or after it."""
    age = F.datediff(F.lit(origin), "date_achat")
    return F.when(age > 0, F.pow(F.lit(0.5), age / HALF_LIFE_DAYS))


def _estimate_seasonal_factor(
    baseline_days: DataFrame, start: date, horizon_days: int
) -> float:
    prior_year_start = start - YEAR
    weight = _decay_weight(prior_year_start)
    level = F.try_divide(F.sum(weight * F.col("shop_revenue")), F.sum(weight))
    in_horizon = F.datediff("date_achat", F.lit(prior_year_start)).between(
        0, horizon_days - 1
    )
    ratio, days_in_horizon, days_in_level = baseline_days.agg(
        F.try_divide(F.avg(F.when(in_horizon, F.col("shop_revenue"))), level),
        F.count_if(in_horizon),
        F.sum(weight),
    ).first()
    if not ratio:
        return 1.0
    sample_size = min(days_in_horizon, days_in_level)
    return ratio ** (sample_size / (sample_size + SEASON_PRIOR_DAYS))


def forecast(daily_sales: DataFrame, start: date, horizon_days: int = 28) -> DataFrame:
    """Return ``jour``, ``pays`` and ``prevision`` for ``horizon_days`` from ``start``, using only earlier data."""
    history = daily_sales.filter(F.col("date_achat") < start)
    baseline_days = materialize(get_baseline_days(history))
    weights = baseline_days.withColumn("weight", _decay_weight(start))

    # The level is weighted revenue divided by the weighted factors of the same days, including zero-sales days.
    weighted_revenue = (
        history.join(weights, "date_achat")
        .groupBy("pays")
        .agg(F.expr("sum(weight * double(montant)) AS earned"))
    )
    weekday_weights = weights.groupBy("weekday").agg(F.expr("sum(weight) AS weight"))
    level = (
        "greatest(try_divide(earned, sum(weight * factor) OVER (PARTITION BY pays)), 0)"
    )
    weekday_baseline = (
        compute_weekday_factors(history, baseline_days)
        .join(weekday_weights, "weekday", "left")
        .join(weighted_revenue, "pays", "left")
        .selectExpr("pays", "weekday", f"{level} * factor AS usual")
    )

    horizon_dates = F.sequence(F.lit(start), F.lit(start + timedelta(horizon_days - 1)))
    return (
        weekday_baseline.withColumn("jour", F.explode(horizon_dates))
        .filter("weekday(jour) = weekday")
        .select(
            "jour",
            "pays",
            F.round(
                F.col("usual")
                * _estimate_seasonal_factor(baseline_days, start, horizon_days),
                2,
            ).alias("prevision"),
        )
    )


def backtest(daily_sales: DataFrame, start: date, horizon_days: int = 28) -> DataFrame:
    """Join the ``forecast`` with the actual revenue for the same days."""
    daily_sales = materialize(daily_sales)
    actuals = daily_sales.withColumnRenamed("date_achat", "jour")
    return (
        forecast(daily_sales, start, horizon_days)
        .join(actuals, ["jour", "pays"], "left")
        .select(
            "jour",
            "pays",
            to_euros(F.col("montant")).alias("chiffre_affaires"),
            "prevision",
        )
    )
