"""Predict which customers will buy again within a horizon, using logistic regression.

Training features are computed as of one horizon before the cut-off, and the label is whether the customer
bought between then and the cut-off. To prevent leakage, purchases on or after the cut-off are never used
in features or training labels.
"""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import prevent_filter_pushdown
from tillhouse.runtime import materialize

_LOOKBACK_DAYS = (30, 90, 180, 365)

_FEATURES = (
    "log1p(recency)",
    "sqrt(recency)",
    "log1p(tenure)",
    "log1p(nb_achats)",
    # Expected number of purchases since the last one, at the customer's historical purchase rate.
    "log1p(recency * (nb_achats - 1) / (tenure - recency + 30))",
    *(f"log1p(nb_last_{days})" for days in _LOOKBACK_DAYS),
)

logger = logging.getLogger(__name__)


def _build_purchase_features(
    purchases: DataFrame, customers: DataFrame, origins: list[date], horizon_days: int
) -> DataFrame:
    """Build point-in-time features per customer and ``origin``, with a ``bought`` label over ``horizon_days``."""
    lookback_counts = [
        F.expr(f"count_if(age BETWEEN 1 AND {days}) AS nb_last_{days}")
        for days in _LOOKBACK_DAYS
    ]
    return (
        prevent_filter_pushdown(purchases, "id_client")
        .select("id_client", "date_achat", F.explode(F.lit(origins)).alias("origin"))
        .withColumn("age", F.datediff("origin", "date_achat"))
        .groupBy("id_client", "origin")
        .agg(
            F.expr("count_if(age > 0) AS nb_achats"),
            F.expr("min(age) FILTER (WHERE age > 0) AS recency"),
            F.expr("max(age) FILTER (WHERE age > 0) AS tenure"),
            F.expr(f"bool_or(age BETWEEN {1 - horizon_days} AND 0) AS bought"),
            *lookback_counts,
        )
        .filter("nb_achats > 0")
        .join(customers.select("id_client"), "id_client")
    )


def predict(
    purchases: DataFrame, customers: DataFrame, cutoff: date, last_day: date
) -> DataFrame:
    """Predict the ``probability`` of a purchase from ``cutoff`` to ``last_day`` for each customer who bought earlier.

    ``bought`` holds the observed outcome for that period, for model evaluation. If the history is too
    short to train on, a warning is logged and the prediction falls back to a probability that decays
    with the time since the last purchase.
    """
    horizon_days = (last_day - cutoff).days + 1
    if horizon_days < 1:
        raise ValueError(f"the last day, {last_day}, is before the cut-off, {cutoff}")
    train_origin = cutoff - timedelta(horizon_days)
    features = materialize(
        _build_purchase_features(
            purchases, customers, [train_origin, cutoff], horizon_days
        )
    ).withColumns(
        {
            "features": array_to_vector(F.expr(f"array({', '.join(_FEATURES)})")),
            "label": F.expr("double(bought)"),
        }
    )
    train_df, scoring_df = (
        features.filter(F.col("origin") == origin) for origin in (train_origin, cutoff)
    )

    if not train_df.agg(F.expr("min(label) < max(label)")).first()[0]:
        logger.warning(
            "the history before %s lacks returning or lapsed buyers; predicting from recency alone",
            cutoff,
        )
        return scoring_df.selectExpr(
            "id_client",
            "bought",
            f"{horizon_days} / ({horizon_days} + recency) AS probability",
        )
    model = LogisticRegression(maxIter=30, regParam=0.001, tol=1e-4).fit(train_df)
    purchase_probability = vector_to_array("probability")[1]
    return model.transform(scoring_df).select(
        "id_client", "bought", purchase_probability.alias("probability")
    )
