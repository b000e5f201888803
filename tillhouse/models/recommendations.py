"""Recommend products bought by similar customers.

Customers are clustered by the set of products they bought, and products are ranked within each cluster
by the share of members who bought them. This avoids pairwise customer or product comparisons: for a
customer who bought ``n`` products, the top ``k`` new ones are always within the cluster's top ``n + k``.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import prevent_filter_pushdown
from tillhouse.operators.joins import lookup
from tillhouse.operators.quantiles import with_row_number
from tillhouse.runtime import materialize

# Pseudo-count of average customers added to each cluster, to smooth small clusters toward global popularity.
PRIOR_CUSTOMERS = 20


def recommend(
    purchases: DataFrame,
    customers: DataFrame,
    before: date,
    suggestions: int = 3,
    num_clusters: int = 24,
    seed: int = 42,
) -> DataFrame:
    """Return ``rang``, ``produit`` and ``score`` for the top products that each customer has not bought.

    Only purchases earlier than ``before`` are used. The score is the estimated share of customers in
    the same cluster who bought the product.
    """
    customer_products = materialize(
        prevent_filter_pushdown(purchases, "id_client", "produit")
        .filter((F.col("date_achat") < before) & F.col("produit").isNotNull())
        .select("id_client", "produit")
        .distinct()
        .join(customers.select("id_client"), "id_client")
    )
    return recommend_from_clusters(
        customer_products,
        materialize(_cluster_customers(customer_products, num_clusters, seed)),
        suggestions,
    )


def recommend_from_clusters(
    customer_products: DataFrame, assignments: DataFrame, suggestions: int
) -> DataFrame:
    """Return the top new products per customer, given their purchased products and cluster assignments."""
    rankings = materialize(_rank_products_by_cluster(customer_products, assignments))
    candidates = assignments.selectExpr(
        "id_client", "taste", f"explode(sequence(1, nb_owned + {suggestions})) AS place"
    )
    rank_window = Window.partitionBy("id_client").orderBy("place")
    return (
        lookup(
            candidates, rankings, ["taste", "place"], spread_by="id_client", how="inner"
        )
        .join(customer_products, ["id_client", "produit"], "left_anti")
        .withColumn("rang", F.row_number().over(rank_window))
        .filter(f"rang <= {suggestions}")
        .select("id_client", "rang", "produit", "score")
    )


def _cluster_customers(
    customer_products: DataFrame, num_clusters: int, seed: int
) -> DataFrame:
    """Return each customer's cluster (``taste``) and product count (``nb_owned``), using one feature per product."""
    baskets = materialize(
        customer_products.groupBy("id_client").agg(
            F.expr("int(count(*)) AS nb_owned"),
            F.expr("collect_list(produit) AS basket"),
        )
    )
    num_products = customer_products.select("produit").distinct().count()
    if not num_products:
        return baskets.selectExpr("id_client", "nb_owned", "0 AS taste")
    vectorizer = CountVectorizer(
        vocabSize=num_products, binary=True, inputCol="basket", outputCol="features"
    )
    features = vectorizer.fit(baskets).transform(baskets)
    k_means = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=10,
        distanceMeasure="cosine",
        predictionCol="taste",
    )
    return (
        k_means.fit(features)
        .transform(features)
        .select("id_client", "nb_owned", "taste")
    )


def _rank_products_by_cluster(
    customer_products: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return the ``score`` and rank (``place``) of every product in every cluster."""
    # Safe to collect: there is only one row per cluster.
    cluster_sizes = dict(assignments.groupBy("taste").count().collect()) or {0: 1}
    cluster_structs = ", ".join(
        f"struct({cluster} AS taste, {size}L AS size)"
        for cluster, size in cluster_sizes.items()
    )
    prior = f"{PRIOR_CUSTOMERS} * all_buyers / {sum(cluster_sizes.values())}"
    scores = (
        customer_products.join(assignments, "id_client")
        .groupBy("produit", "taste")
        .count()
        .groupBy("produit")
        .agg(
            F.expr("sum(count) AS all_buyers"),
            F.expr("map_from_entries(collect_list(struct(taste, count))) AS buyers"),
        )
        .selectExpr("*", f"inline(array({cluster_structs}))")
        .selectExpr(
            "taste",
            "produit",
            f"(coalesce(try_element_at(buyers, taste), 0) + {prior}) / (size + {PRIOR_CUSTOMERS}) AS score",
        )
    )
    return with_row_number(scores, ["taste"], [F.desc("score"), "produit"], "place")
