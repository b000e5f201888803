"""Test data cleaning invariants. All rows are synthetic."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows, create_raw_df
from tillhouse.operators import cleaning, quality
from tillhouse.operators.quality import StrictLoadError
from tillhouse.plans import bronze
from tillhouse.queries import common
from tillhouse.queries.cleaning import silver_clients, strict_type_violations
from tillhouse.specs import ARRIVAL_COLUMNS, CUSTOMERS, PURCHASES, SPECS

parametrize_specs = pytest.mark.parametrize("spec", SPECS, ids=lambda spec: spec.name)


@parametrize_specs
def test_cleaning_is_idempotent(spark, odd_data, spec):
    cleaned_df = cleaning.clean(common.read_raw(spark, odd_data, spec), spec)
    string_df = cleaned_df.selectExpr(
        *ARRIVAL_COLUMNS, *[f"string({name}) AS {name}" for name in spec.columns]
    )
    # The rules allow one exception: 999999999999.995 rounds up to an amount one digit too long to parse again.
    expected = [
        tuple(None if value == 10**12 else value for value in row)
        for row in cleaned_df.collect()
    ]
    assert_same_rows(cleaning.clean(string_df.repartition(5), spec), expected)


@parametrize_specs
def test_each_row_is_cleaned_or_rejected_exactly_once(spark, odd_data, spec):
    raw_df = common.read_raw(spark, odd_data, spec)
    cleaned_df = cleaning.clean(raw_df, spec)
    rejected_df = quality.get_rejected_rows(raw_df, spec)
    assert_same_rows(
        cleaned_df.select("seq").union(rejected_df.select("seq")), raw_df.select("seq")
    )


def test_strict_validation_raises_on_purchase_without_customer_id(spark):
    allowed_rows = [("1", "2", None, "NA", None), (None, "x", "x", "x", "x")]
    quality.require_no_violations(
        quality.find_type_violations(
            create_raw_df(spark, PURCHASES, allowed_rows), PURCHASES
        )
    )
    missing_customer_df = create_raw_df(
        spark, PURCHASES, [("1", "N/A", "2024-01-01", "1", "Lamp")]
    )
    with pytest.raises(StrictLoadError, match="achats.id_client is missing at seq 1"):
        quality.require_no_violations(
            quality.find_type_violations(missing_customer_df, PURCHASES)
        )


def test_queries_support_strict_validation(spark, odd_data):
    with pytest.raises(StrictLoadError, match="clients.id_client is unreadable"):
        silver_clients(spark, odd_data, strict=True)
    with pytest.raises(StrictLoadError):
        strict_type_violations(spark, odd_data, gate=True)


def test_rejects_bronze_table_missing_declared_column(spark, lake, odd_data, tmp_path):
    common.read_raw(spark, odd_data, CUSTOMERS).drop("email").write.parquet(
        str(tmp_path / "clients_bronze.parquet")
    )
    with pytest.raises(ValueError, match="lacks declared columns: email"):
        bronze.register_external_tables(lake, str(tmp_path), [CUSTOMERS])
