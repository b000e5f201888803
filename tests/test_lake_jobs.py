"""Tests for the commands that build derived tables from an existing lake. Input files are synthetic."""

from __future__ import annotations

from datetime import date
from functools import partial

import pytest

from tests.support import assert_matches_reference_sql, assert_same_rows, write_file
from tillhouse.cli import main
from tillhouse.document_specs import CUSTOMER_PROFILES
from tillhouse.plans import reports, silver
from tillhouse.plans.current_state import CURRENT_PURCHASES
from tillhouse.queries.common import silver_lake
from tillhouse.runtime import run_concurrently
from tillhouse.sources.lake import Lake
from tillhouse.specs import PURCHASES

REPORT_TO_QUERY = {
    "reconciliation": "revenue_reconciliation",
    "resend_impact": "ca_resend_impact",
    "growth_bridge": "ca_growth_bridge",
    "cube": "ca_cube_country_product",
    "running_revenue": "ca_running_by_country",
    "year_over_year": "ca_month_year_over_year",
    "distribution": "distribution_by_country",
    "outliers": "amount_outliers",
    "heavy_buyers": "approx_heavy_buyers",
    "top_customers": "top_customers_by_country",
    "cohorts": "signup_cohort_retention",
    "rfm_scores": "customer_rfm_scores",
}

PREDICTION_COLUMNS = {
    "segments": "segment",
    "anomalies": "anomaly",
    "forecast": "prevision",
    "repurchase": "probability",
    "recommendations": "score",
}


@pytest.fixture(scope="module")
def built(spark, odd_data) -> Lake:
    return silver_lake(spark, odd_data)


@pytest.fixture(scope="module")
def stored_reports(spark, built) -> dict:
    jobs = [
        partial(reports.build, built, name, date(2026, 1, 1))
        for name in reports.REPORTS
    ]
    return dict(zip(reports.REPORTS, run_concurrently(spark, jobs), strict=True))


@pytest.mark.parametrize("name", reports.REPORTS)
def test_stored_report_matches_query_result(stored_reports, odd_data, name):
    report_df = stored_reports[name]
    if name in REPORT_TO_QUERY:
        assert_matches_reference_sql(report_df, REPORT_TO_QUERY[name], odd_data)
    else:
        assert report_df.filter(f"{PREDICTION_COLUMNS[name]} IS NULL").isEmpty()
        assert name == "anomalies" or not report_df.isEmpty()


def test_report_requires_silver_layer(tmp_path, spark):
    with pytest.raises(SystemExit, match="not built yet"):
        main(["report", str(tmp_path), "cube"])


def test_overlapping_upserts_keep_latest_purchases(built, odd_data):
    for since in ("2025-10-01", "1900-01-01"):
        main(["current", built.folder.location, since])
    changes_df = CURRENT_PURCHASES.changes_since(built, date(2025, 10, 1))
    columns = [*PURCHASES.columns, "nb_deliveries", "action"]
    assert_matches_reference_sql(
        changes_df.select(columns), "achats_upsert_latest", odd_data
    )


def test_stores_country_history_and_customer_documents(
    built, odd_data, store, tmp_path
):
    main(["history", built.folder.location])
    assert_matches_reference_sql(
        built.read(silver.COUNTRY_HISTORY), "clients_country_history", odd_data
    )

    main(["publish-customers", built.folder.location, str(tmp_path / "the store")])
    documents_df = store.read(CUSTOMER_PROFILES).drop("_id", "last_updated")
    assert_matches_reference_sql(documents_df, "customer_documents", odd_data)


def test_loads_undeclared_files_and_infers_schemas(spark, lake, tmp_path):
    source_dir = str(tmp_path / "in")
    write_file(tmp_path / "in/1/clients.csv", "id_client\n1\n")
    main(["other-files", source_dir, lake.folder.location])
    assert lake.read(silver.OTHER_FILES).isEmpty()

    write_file(tmp_path / "in/1/retours.csv", "motif\nN/A\ncassé\n")
    main(["other-files", source_dir, lake.folder.location])
    assert_same_rows(
        lake.read(silver.OTHER_FILES), [(1, "retours.csv", 2, 1, "motif", "cassé")]
    )

    main(["schemas", source_dir, "--output", str(tmp_path / "schemas")])
    schemas_df = spark.read.parquet(str(tmp_path / "schemas")).select(
        "column_name", "inferred_type", "declared"
    )
    assert_same_rows(
        schemas_df, [("id_client", "bigint", True), ("motif", "string", False)]
    )
