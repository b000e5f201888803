from __future__ import annotations

from collections import Counter
from datetime import date, datetime

from tests.support import assert_same_rows, collect_rows
from tillhouse.sources import synthetic

TODAY = date(2026, 2, 1)


def test_customers_are_unique_and_in_range(spark):
    rows = synthetic.customers(synthetic.customer_ids(spark, 500), TODAY).collect()
    assert [row.id_client for row in rows] == list(range(1, 501))
    assert len({row.email for row in rows}) == 500
    assert {row.pays for row in rows} == set(synthetic.COUNTRIES)
    assert all(date(2023, 2, 1) <= row.date_inscription <= TODAY for row in rows)


def test_purchases_are_unique_and_in_range(spark):
    rows = synthetic.purchases(
        synthetic.customer_ids(spark, 500), TODAY, average=3
    ).collect()
    purchases_per_customer = Counter(row.id_client for row in rows)
    assert len(purchases_per_customer) == 500
    assert set(purchases_per_customer.values()) == set(range(1, 7))
    assert len({row.id_achat for row in rows}) == len(rows)
    assert {row.produit for row in rows} == set(synthetic.PRODUCTS)
    assert all(10 <= row.montant <= 500 for row in rows)
    assert all(
        datetime(2025, 2, 1) <= row.date_achat < datetime(2026, 2, 1) for row in rows
    )


def test_rows_depend_on_seed_not_partitioning(spark):
    ids = synthetic.customer_ids(spark, 50)
    assert_same_rows(
        synthetic.purchases(ids.coalesce(1), TODAY),
        synthetic.purchases(ids.repartition(7), TODAY),
    )
    assert not set(collect_rows(synthetic.purchases(ids, TODAY))) & set(
        collect_rows(synthetic.purchases(ids, TODAY, seed=1))
    )
