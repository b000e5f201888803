"""Segment customers by recency, frequency and monetary value (RFM), using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.runtime import materialize

# Log-transform the features so that a few very large accounts do not dominate the clustering.
_FEATURES = (
    "log1p(recence)",
    "log1p(nb_achats)",
    "log1p(greatest(chiffre_affaires, 0))",
)


def segment(
    customer_activity: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Add a ``segment`` column to the output of ``operators.customers.activity``, numbered from 0 by ascending spend."""
    df = materialize(customer_activity)
    feature_stats = df.agg(
        *[F.expr(f"struct(avg({x}), stddev_pop({x}))") for x in _FEATURES]
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return df.withColumn("segment", F.lit(0))

    scaled_cols = [
        (F.expr(x) - mean) / stddev if stddev else F.lit(0.0)
        for x, (mean, stddev) in zip(_FEATURES, feature_stats, strict=True)
    ]
    features = df.withColumn("features", array_to_vector(F.array(*scaled_cols)))
    model = KMeans(k=num_segments, seed=seed, maxIter=30, tol=0.01).fit(features)

    centroid_spend = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment_id = F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    return model.transform(features).select(
        *df.columns, segment_id.cast("int").alias("segment")
    )
