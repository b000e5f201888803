"""Tests that models beat simple baselines on held-out data, avoid data leakage and handle edge-case rows."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.odd_tables import write_tables
from tests.support import assert_same_rows, create_df, collect_rows, run_sql
from tillhouse.models import anomalies, forecast, recommendations, repurchase, segments
from tillhouse.queries import common, predictions
from tillhouse.queries.common_sql import CLEAN_CTES
from tillhouse.queries.customers_sql import CUSTOMER_RFM_SCORES

DAILY_SCHEMA = "date_achat DATE, pays STRING, nb_achats BIGINT, montant DECIMAL(38,2)"
PURCHASE_SCHEMA = "id_client BIGINT, date_achat DATE, produit STRING"
WEEK = (1.0, 0.9, 1.1, 1.0, 1.3, 1.7, 0.5)

# Each pattern is (last purchase date, number of monthly purchases up to that date, typical amount).
PURCHASE_PATTERNS = (
    (date(2025, 12, 5), 24, 900),
    (date(2025, 12, 5), 8, 5),
    (date(2024, 6, 1), 1, 5),
    (date(2024, 6, 1), 1, 9000),
    (date(2024, 6, 1), 16, 100),
)


def load_known_purchases(data_dir: str) -> pd.DataFrame:
    sql = f"""
        WITH {CLEAN_CTES} SELECT id_client, date_achat, coalesce(montant, 0)::DOUBLE AS montant, produit, pays
        FROM located SEMI JOIN customers USING (id_client) WHERE date_achat IS NOT NULL
    """
    return run_sql(data_dir, sql).df()


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def generate_stable_daily_revenue(noise: float = 0.0) -> dict[tuple[date, str], float]:
    rng = Random(7)
    days = [date(2025, 1, 1) + timedelta(offset) for offset in range(200)]
    return {
        (day, country): base_revenue
        * WEEK[day.weekday()]
        * rng.uniform(1 - noise, 1 + noise)
        for day in days
        for country, base_revenue in (("Big", 50_000), ("Small", 9_000))
    }


def create_daily_df(spark, revenue: dict[tuple[date, str], float]):
    rows = [
        (*key, max(1, int(amount / 100)), Decimal(f"{amount:.2f}"))
        for key, amount in revenue.items()
    ]
    return create_df(spark, rows, DAILY_SCHEMA)


@pytest.fixture(scope="module")
def planted_data(tmp_path_factory) -> str:
    """Write synthetic data with five purchase patterns, four product preference groups and edge-case rows."""
    rng = Random(8)
    customers = [(None,) * 5, ("x", None, "x@example.test", None, None)]
    purchases = [(None,) * 5]
    for cust_id in range(200):
        customers.append(
            (
                str(cust_id),
                None,
                f"c{cust_id}@example.test",
                None,
                rng.choice(["France", None]),
            )
        )
        last_day, count, amount = PURCHASE_PATTERNS[cust_id % len(PURCHASE_PATTERNS)]
        for month_offset in range(count):
            day = last_day - timedelta(30 * month_offset + rng.randrange(5))
            product = f"{cust_id % 4}-{rng.randrange(30)}"
            purchases.append(
                (
                    "1",
                    f"{cust_id}.0",
                    str(day),
                    f"{amount * rng.uniform(0.9, 1.1):.2f}",
                    product,
                )
            )
        purchases += [
            ("1", str(cust_id), "2025-02-30", "1", "undated"),
            ("x", str(cust_id), "2025-01-01", "1", "no id"),
        ]
    purchases.append(("1", "9999", "2025-01-01", "-5", "of an unknown buyer"))

    tables = {"clients_bronze": customers, "achats_bronze": purchases}
    rows = {
        name: [(seq, date(2026, 1, 1), *row) for seq, row in enumerate(table)]
        for name, table in tables.items()
    }
    return write_tables(tmp_path_factory.mktemp("planted"), rows)


def test_segments_match_synthetic_purchase_patterns(spark, planted_data):
    result = collect_rows(
        predictions.customer_segments(spark, planted_data).select(
            "id_client", "segment"
        )
    )
    pattern_segment_pairs = {
        (customer % len(PURCHASE_PATTERNS), segment) for customer, segment in result
    }
    assert len(result) == 200
    assert sorted(segment for _, segment in pattern_segment_pairs) == [0, 1, 2, 3, 4]


def test_predicts_repurchase_for_retained_customers(spark, planted_data):
    result = predictions.repeat_purchase_prediction(spark, planted_data).toPandas()
    retained = [
        PURCHASE_PATTERNS[customer % len(PURCHASE_PATTERNS)][0] > date(2025, 10, 1)
        for customer in result.id_client
    ]
    assert len(result) == 200
    assert list(result.bought) == list(result.probability > 0.5) == retained


def test_recommendations_match_synthetic_preferences(spark, planted_data):
    result = collect_rows(
        predictions.product_recommendations(spark, planted_data).select(
            "id_client", "produit"
        )
    )
    assert len(result) == 3 * 200
    # The random baseline is 25%. Small clusters are smoothed toward global popularity, so a few best sellers appear.
    assert (
        np.mean(
            [product.startswith(f"{customer % 4}-") for customer, product in result]
        )
        > 0.9
    )


def test_recommendations_match_brute_force_scoring(spark):
    rng = Random(9)
    products = [f"p{index:02d}" for index in range(25)]
    baskets = {
        customer: rng.sample(products, rng.choice([1, 3, 12, 23, 25]))
        for customer in range(60)
    }

    def score(cluster_id: int, product: str) -> float:
        cluster = [
            basket for customer, basket in baskets.items() if customer % 3 == cluster_id
        ]
        prior = (
            recommendations.PRIOR_CUSTOMERS
            * sum(product in basket for basket in baskets.values())
            / len(baskets)
        )
        return (sum(product in basket for basket in cluster) + prior) / (
            len(cluster) + recommendations.PRIOR_CUSTOMERS
        )

    expected = []
    for customer, basket in baskets.items():
        ranked = sorted(
            (-score(customer % 3, product), product)
            for product in products
            if product not in basket
        )
        expected += [
            (customer, rank, product, -neg_score)
            for rank, (neg_score, product) in enumerate(ranked[:3], 1)
        ]

    customer_products = [
        (customer, product)
        for customer, basket in baskets.items()
        for product in basket
    ]
    cluster_assignments = [
        (customer, len(basket), customer % 3) for customer, basket in baskets.items()
    ]
    result = recommendations.recommend_from_clusters(
        create_df(spark, customer_products, "id_client BIGINT, produit STRING"),
        create_df(
            spark, cluster_assignments, "id_client BIGINT, nb_owned INT, taste INT"
        ),
        suggestions=3,
    )
    assert_same_rows(result, expected)


def test_forecast_beats_trailing_year_mean_baseline(spark, large_data):
    result = predictions.revenue_forecast(spark, large_data).toPandas()
    purchases = load_known_purchases(large_data).dropna(subset="pays")
    start = pd.Timestamp("2025-12-04")
    age_days = (
        start
        - purchases.date_achat.astype("datetime64[s]").clip(
            lower=pd.Timestamp("1900-01-01")
        )
    ).dt.days

    assert (
        len(result)
        == 28 * purchases[age_days > 0].pays.nunique()
        == len(result.drop_duplicates(["jour", "pays"]))
    )
    assert result.chiffre_affaires.sum() == pytest.approx(
        purchases[age_days.between(-27, 0)].montant.sum()
    )
    baseline = result.pays.map(
        purchases[age_days.between(1, 365)].groupby("pays").montant.sum() / 365
    )
    error, baseline_error = (
        (result.chiffre_affaires - y_pred).abs().sum()
        for y_pred in (result.prevision, baseline)
    )
    assert error < 0.7 * baseline_error


def test_forecast_follows_weekly_seasonality_and_ignores_future_data(spark):
    revenue = generate_stable_daily_revenue()
    start = date(2025, 6, 1)
    expected = [
        (*key, round(amount, 2))
        for key, amount in revenue.items()
        if 0 <= (key[0] - start).days < 28
    ]
    promo_day = start - timedelta(3)
    perturbed = {
        key: amount * (9 if key[0] >= start or key[0] == promo_day else 1)
        for key, amount in revenue.items()
    }
    assert_same_rows(
        forecast.forecast(create_daily_df(spark, perturbed), start), expected
    )


def test_flags_only_injected_anomalies(spark):
    revenue = generate_stable_daily_revenue(noise=0.05)
    revenue[date(2025, 3, 7), "Big"] *= 3
    revenue[date(2025, 4, 5), "Big"] *= 0.3
    revenue[date(1970, 1, 1), "Big"] = 80
    del revenue[date(2025, 5, 6), "Small"]

    flagged = anomalies.detect_anomalies(create_daily_df(spark, revenue)).select(
        "jour", "pays", "anomaly"
    )
    assert collect_rows(flagged) == [
        (date(2025, 3, 7), "Big", "spike"),
        (date(2025, 4, 5), "Big", "drop"),
        (date(2025, 5, 6), "Small", "no_sales"),
    ]


@pytest.mark.parametrize("countries", [["Small"], ["Big", "Small"]])
def test_flags_every_day_of_long_outages_and_missing_latest_day(spark, countries):
    revenue = generate_stable_daily_revenue(noise=0.05)
    latest_day = max(day for day, _ in revenue)
    outages = {date(2025, 2, 10): 20, date(2025, 4, 15): 40, latest_day: 1}
    outage_days = [
        start + timedelta(offset)
        for start, duration in outages.items()
        for offset in range(duration)
    ]
    missing_keys = [(day, country) for day in outage_days for country in countries]
    daily_df = create_daily_df(
        spark,
        {key: amount for key, amount in revenue.items() if key not in missing_keys},
    )

    flagged = anomalies.detect_anomalies(daily_df, latest_day).collect()
    assert [(row.jour, row.pays, row.anomaly) for row in flagged] == [
        (*key, "no_sales") for key in missing_keys
    ]
    assert [row.ca_attendu for row in flagged] == pytest.approx(
        [revenue[key] for key in missing_keys], rel=0.1
    )


def test_country_with_sparse_sales_is_not_flagged(spark):
    rng = Random(3)
    sparse = {
        (date(2025, 1, 1) + timedelta(n), "Tiny"): rng.uniform(10, 190)
        for n in rng.sample(range(200), 20)
    }
    assert anomalies.detect_anomalies(
        create_daily_df(spark, generate_stable_daily_revenue(noise=0.05) | sparse)
    ).isEmpty()


def test_flags_long_low_volume_outage_but_not_gaps_in_bursty_sales(spark):
    days = [date(2025, 1, 1) + timedelta(n) for n in range(200)]
    outage = days[121:161]
    low_volume = {
        (day, "Slow"): 100
        for n, day in enumerate(days)
        if n % 10 not in (3, 6, 9) and day not in outage
    }
    bursty = {(days[n], "Baskets"): 800 for n in (0, 20, 45, 60, 85, 100, 125, 190)}
    flagged = anomalies.detect_anomalies(
        create_daily_df(
            spark, generate_stable_daily_revenue(noise=0.05) | low_volume | bursty
        )
    )
    assert collect_rows(flagged.select("jour", "pays", "anomaly")) == [
        (day, "Slow", "no_sales") for day in outage
    ]


def test_forecast_captures_strong_yearly_seasonality(spark):
    start = date(2025, 12, 1)
    season_start = start - forecast.YEAR
    days = [season_start + timedelta(offset) for offset in range(-120, 364)]
    revenue = {
        (day, "Big"): 1800 if 0 <= (day - season_start).days < 35 else 1000
        for day in days
    }
    predicted = [
        amount
        for _, _, amount in collect_rows(
            forecast.forecast(create_daily_df(spark, revenue), start)
        )
    ]
    assert predicted == pytest.approx([1800] * 28, rel=0.1)


def test_earlier_cutoff_uses_same_evaluation_end_date(spark, small_data):
    result = predictions.repeat_purchase_prediction(
        spark, small_data, cutoff=date(2025, 7, 1)
    )
    purchases = load_known_purchases(small_data)
    buyers = set(
        purchases[purchases.date_achat.between("2025-07-01", "2025-12-31")].id_client
    )
    past_buyers = set(purchases[purchases.date_achat < "2025-07-01"].id_client)
    assert dict(collect_rows(result.drop("probability"))) == {
        customer: customer in buyers for customer in past_buyers
    }


def test_repurchase_logs_fallback_to_recency(spark, caplog):
    purchases = create_df(spark, [(1, date(2025, 9, 1), "Lamp")], PURCHASE_SCHEMA)
    repurchase.predict(purchases, purchases, date(2025, 10, 1), predictions.LAST_DAY)
    assert "recency alone" in caplog.text


def test_segments_are_compact(spark, large_data):
    result = predictions.customer_segments(spark, large_data)
    assert_same_rows(
        result.drop("segment"),
        [row[:4] for row in run_sql(large_data, CUSTOMER_RFM_SCORES).fetchall()],
    )

    result_pdf = result.toPandas()
    features = np.log1p(
        result_pdf[["recence", "nb_achats", "chiffre_affaires"]].clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(result_pdf.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids.chiffre_affaires.is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) == result_pdf.segment).mean() > 0.97
    assert (
        squared_distances[result_pdf.index, result_pdf.segment].sum()
        < 0.4 * (features.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize("counts", [[], [1, 1], [1, 1, 9]])
def test_fewer_distinct_customers_than_segments(spark, counts):
    rows = [(customer, 3, count, -5.0) for customer, count in enumerate(counts)]
    rfm_df = create_df(
        spark,
        rows,
        "id_client BIGINT, recence INT, nb_achats BIGINT, chiffre_affaires DOUBLE",
    )
    assert len({row[-1] for row in collect_rows(segments.segment(rfm_df))}) == len(
        set(counts)
    )


def test_repurchase_beats_recency_and_constant_baselines(spark, large_data):
    result = (
        predictions.repeat_purchase_prediction(spark, large_data)
        .toPandas()
        .set_index("id_client")
        .sort_index()
    )
    purchases = load_known_purchases(large_data)
    last_purchase_dates = (
        purchases[purchases.date_achat < "2025-10-01"]
        .groupby("id_client")
        .date_achat.max()
    )
    buyers = purchases[
        purchases.date_achat.between("2025-10-01", "2025-12-31")
    ].id_client

    assert list(result.index) == list(last_purchase_dates.index)
    assert list(result.bought) == list(last_purchase_dates.index.isin(buyers))
    assert compute_roc_auc(result.probability, result.bought) > compute_roc_auc(
        last_purchase_dates, result.bought
    )
    assert ((result.probability - result.bought) ** 2).mean() < 0.8 * result.bought.var(
        ddof=0
    )


def test_future_purchases_do_not_leak_into_repurchase_probability(spark, small_data):
    purchases, customers = common.clean_tables(spark, small_data)
    cutoff = date(2025, 10, 1)
    with_future, without_future = (
        dict(
            collect_rows(
                repurchase.predict(df, customers, cutoff, predictions.LAST_DAY).drop(
                    "bought"
                )
            )
        )
        for df in (purchases, purchases.where(F.col("date_achat") < cutoff))
    )
    assert with_future == pytest.approx(without_future, abs=1e-9)


def test_recommendations_beat_popularity_baseline(spark, large_data):
    result = (
        predictions.product_recommendations(spark, large_data)
        .toPandas()
        .sort_values(["id_client", "rang"])
    )
    purchases = load_known_purchases(large_data).dropna(subset="produit")
    train, holdout = (
        purchases[(purchases.date_achat < "2025-10-01") == is_train]
        for is_train in (True, False)
    )
    owned, relevant = (
        pdf.groupby("id_client").produit.agg(set).to_dict() for pdf in (train, holdout)
    )
    recommended = result.groupby("id_client").produit.agg(set).to_dict()
    buyer_counts = train.groupby("produit").id_client.nunique()
    best_sellers = list(buyer_counts.sort_values(ascending=False, kind="stable").index)

    assert recommended.keys() == owned.keys()
    expected_counts = {
        customer: min(3, len(best_sellers) - len(items))
        for customer, items in owned.items()
    }
    assert all(
        len(items - owned[customer]) == expected_counts[customer]
        for customer, items in recommended.items()
    )
    assert list(result.rang) == [
        rank for customer in owned for rank in range(1, expected_counts[customer] + 1)
    ]
    assert result.groupby("id_client").score.diff().max() <= 0

    def count_hits(recommend) -> int:
        return sum(
            bool(relevant.get(customer, set()) & set(recommend(customer)))
            for customer in owned
        )

    assert count_hits(recommended.get) > 1.5 * count_hits(
        lambda c: [p for p in best_sellers if p not in owned[c]][:3]
    )


def test_recommends_only_known_products_not_yet_purchased(spark):
    cutoff = date(2025, 1, 1)
    baskets = {1: "abc", 2: "ab", 3: "a", 99: "z"}
    rows = [
        (customer, date(2024, 1, 1), product)
        for customer, basket in baskets.items()
        for product in basket
    ]
    ignored_rows = [
        (3, cutoff, "future"),
        (3, None, "undated"),
        (4, date(2024, 1, 1), None),
    ]
    purchases = create_df(spark, rows + ignored_rows, PURCHASE_SCHEMA)
    result = recommendations.recommend(
        purchases, spark.range(1, 5).toDF("id_client"), cutoff
    )
    assert_same_rows(result.drop("score"), [(2, 1, "c"), (3, 1, "b"), (3, 2, "c")])


@pytest.mark.parametrize("tables", ["odd_data", "empty_data"])
@pytest.mark.parametrize(
    ("query", "valid"),
    [
        (predictions.revenue_forecast, "prevision >= 0 AND prevision < double('inf')"),
        (predictions.revenue_anomalies, "abs(score) > 4 AND ca_attendu >= 0"),
        (predictions.customer_segments, "segment BETWEEN 0 AND 4"),
        (
            predictions.repeat_purchase_prediction,
            "probability BETWEEN 0 AND 1 AND bought IS NOT NULL",
        ),
        (predictions.product_recommendations, "score BETWEEN 0 AND 1"),
    ],
)
def test_models_handle_edge_case_and_empty_tables(request, spark, query, valid, tables):
    check_results = collect_rows(
        query(spark, request.getfixturevalue(tables)).selectExpr(valid)
    )
    assert set(check_results) == ({(True,)} if tables == "odd_data" else set())
