"""Detect anomalies in daily revenue per country, such as failed exports and promotions.

For a day with sales, expected revenue is the rolling median of the surrounding sales days times the
country's weekday factor. Residuals are computed after a square-root transform, which stabilizes the
variance of a sum of purchases, and are scaled by the country's median absolute deviation (MAD). Medians
keep the model robust to the anomalies themselves.

A failed export produces no rows, so zero-sales days are scored too, against the sales days before the gap,
regardless of its length. Zero-sales days are never included in a baseline.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.models.seasonality import get_baseline_days, compute_weekday_factors
from tillhouse.operators.frames import union_tables
from tillhouse.runtime import materialize

SURROUNDING_DAYS = 14

# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


def _country_day_window() -> WindowSpec:
    return Window.partitionBy("pays").orderBy("jour")


def _filter_to_trading_period(
    daily_sales: DataFrame, last_day: date | None
) -> tuple[DataFrame, date | None]:
    """Return the rows within the trading period, and the period's end date.

    Mistyped dates fall years away from the rest, so dates are split into periods at gaps of over a year.
    The period with the most purchases sets the start date, and also the end date if ``last_day`` is None.
    """
    # An unpartitioned window is safe here, as there is only one row per day.
    date_window = Window.orderBy("date_achat")
    is_new_period = (
        F.datediff("date_achat", F.lag("date_achat").over(date_window)) > 365
    )
    periods = (
        daily_sales.groupBy("date_achat")
        .agg(F.sum("nb_achats").alias("nb_achats"))
        .withColumn("opens", is_new_period)
        .withColumn("stretch", F.count_if("opens").over(date_window))
        .groupBy("stretch")
        .agg(
            F.expr(
                "struct(sum(nb_achats), min(date_achat) AS opening, max(date_achat) AS closing) AS days"
            )
        )
    )
    start_date, end_date = periods.selectExpr(
        "max(days).opening", "max(days).closing"
    ).first()
    return (
        daily_sales.filter(
            F.col("date_achat").between(start_date, last_day or end_date)
        ),
        last_day or end_date,
    )


def _rolling_median(expr: str, start: int, end: int) -> Column:
    """Return the median of ``expr`` over a country's sales days, between row offsets ``start`` and ``end``."""
    return F.expr(f"percentile_approx({expr}, 0.5)").over(
        _country_day_window().rowsBetween(start, end)
    )


def _score_sales_days(sales_days: DataFrame) -> DataFrame:
    by_country = Window.partitionBy("pays")
    level = _rolling_median(
        "try_divide(chiffre_affaires, factor)", -SURROUNDING_DAYS, SURROUNDING_DAYS
    )
    # Floor the scale at the sampling noise of sqrt(revenue): half the square root of the mean purchase amount.
    noise_floor = (
        F.sqrt(
            F.sum(F.abs("chiffre_affaires")).over(by_country)
            / F.sum("nb_achats").over(by_country)
        )
        / 2
    )
    mad = F.expr("percentile_approx(abs(distance), 0.5)").over(by_country)
    return (
        sales_days.withColumn(
            "ca_attendu", F.greatest(level * F.col("factor"), F.lit(0.0))
        )
        .withColumn(
            "distance",
            F.expr(
                "sign(chiffre_affaires) * sqrt(abs(chiffre_affaires)) - sqrt(ca_attendu)"
            ),
        )
        .withColumn(
            "score",
            F.try_divide("distance", F.greatest(mad * _MAD_TO_SIGMA, noise_floor)),
        )
    )


def _score_zero_sales_days(
    sales_days: DataFrame, weekday_factors: DataFrame, last_day: date | None
) -> DataFrame:
    """Score zero-sales days by the probability of seeing no purchases during the whole gap.

    With n purchases expected over the gap, the Poisson probability is exp(-n), or about sqrt(2n) standard
    deviations. The rate is estimated from only k purchases, which raises the probability to (1 + n / k) ** -k.
    An outage in a small country is thus eventually flagged, while gaps in one that sells once a month are not.
    """
    next_sale = F.coalesce(
        F.lead("jour").over(_country_day_window()),
        F.date_add(F.lit(last_day).cast("date"), 1),
    )
    lookback = -2 * SURROUNDING_DAYS, 0
    gap_sum, gap_max, gap_count = (
        agg("pause").over(_country_day_window().rowsBetween(*lookback))
        for agg in (F.sum, F.max, F.count)
    )
    # Exclude the longest gap, as it may be an earlier outage.
    mean_gap = F.try_divide(gap_sum - gap_max, gap_count - 1)

    def daily_rate(column: str) -> Column:
        return _rolling_median(f"try_divide({column}, factor)", *lookback) / mean_gap

    # With intermittent sales, a day's purchases may be one basket, so cap the rate using the share of zero-sales days.
    max_rate = F.when(_rolling_median("pause", *lookback) > 1, -F.log1p(-1 / mean_gap))
    weighted_gap_days = F.sum("factor").over(Window.partitionBy("pays", "last_sale"))
    return (
        sales_days.withColumns(
            {
                "pause": F.datediff("jour", F.lag("jour").over(_country_day_window())),
                "resumes": next_sale,
            }
        )
        .select(
            "pays",
            F.col("jour").alias("last_sale"),
            F.expr("datediff(resumes, jour) - 1 AS silent_days"),
            daily_rate("chiffre_affaires").alias("usual_revenue"),
            F.least(daily_rate("nb_achats"), max_rate).alias("usual_purchases"),
            (gap_sum - gap_max).alias("observed_days"),
        )
        .filter("silent_days > 0")
        .withColumn(
            "jour",
            F.expr(
                "explode(sequence(date_add(last_sale, 1), date_add(last_sale, silent_days)))"
            ),
        )
        .withColumn("weekday", F.weekday("jour"))
        .join(weekday_factors, ["pays", "weekday"])
        .withColumn("missed_days", weighted_gap_days)
        .selectExpr(
            "jour",
            "pays",
            "0L AS nb_achats",
            "0D AS chiffre_affaires",
            "greatest(usual_revenue * factor, 0) AS ca_attendu",
            "-sqrt(2 * usual_purchases * observed_days * log1p(try_divide(missed_days, observed_days))) AS score",
        )
    )


def score_days(daily_sales: DataFrame, last_day: date | None = None) -> DataFrame:
    """Return daily expected revenue (``ca_attendu``) and z-scores, from each country's first sale to ``last_day``."""
    daily_sales, last_day = _filter_to_trading_period(
        materialize(daily_sales), last_day
    )
    weekday_factors = materialize(
        compute_weekday_factors(daily_sales, get_baseline_days(daily_sales))
    )
    sales_days = daily_sales.selectExpr(
        "date_achat AS jour",
        "pays",
        "weekday(date_achat) AS weekday",
        "nb_achats",
        "coalesce(double(montant), 0) AS chiffre_affaires",
    ).join(weekday_factors, ["pays", "weekday"])
    scored = union_tables(
        [
            _score_sales_days(sales_days),
            _score_zero_sales_days(sales_days, weekday_factors, last_day),
        ]
    )
    rounded_cols = ["round(ca_attendu, 2) AS ca_attendu", "round(score, 3) AS score"]
    return scored.selectExpr(
        "jour", "pays", "nb_achats", "chiffre_affaires", *rounded_cols
    )


def detect_anomalies(
    daily_sales: DataFrame, last_day: date | None = None, threshold: float = 4.0
) -> DataFrame:
    """Return the days whose absolute score exceeds ``threshold``, labelled ``spike``, ``drop`` or ``no_sales``.

    Set ``last_day`` to the latest day expected to have sales, or a failed export on that day goes undetected.
    """
    label = "CASE WHEN score > 0 THEN 'spike' WHEN nb_achats = 0 THEN 'no_sales' ELSE 'drop' END AS anomaly"
    return (
        score_days(daily_sales, last_day)
        .filter(F.abs("score") > threshold)
        .selectExpr("*", label)
        .orderBy("jour", "pays")
    )
