"""Serving-layer queries: API reads, dashboard views, data freshness and latency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.document_specs import CUSTOMER_PROFILES, KPI_COLLECTIONS, METADATA
from tillhouse.operators import api_log, dashboard, totals
from tillhouse.plans import audit, gold, publish, serving
from tillhouse.queries import kpis
from tillhouse.queries.common import (
    RUN_TIMESTAMP,
    clean_tables,
    new_lake,
    new_store,
    restored_store,
    silver_lake,
)
from tillhouse.sources import inputs
from tillhouse.sources.documents import DumpReader


def _open_served_dump(spark: SparkSession, data_dir: str) -> DumpReader:
    return DumpReader(inputs.read(spark, data_dir, inputs.SERVED_DOCUMENTS))


def _read_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read(spark, data_dir, inputs.API_RESPONSES)


def _refresh_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read(spark, data_dir, inputs.REFRESH_LOG)


def serve_kpi_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents of the seven served collections and register each collection as a view of the same name."""
    store = _open_served_dump(spark, data_dir)
    serving.register_views(store)
    return serving.read_all_kpis(store).selectExpr("doc_id", "* EXCEPT (doc_id)")


def serve_ca_for_country(
    spark: SparkSession, data_dir: str, country: str = "Portugal"
) -> DataFrame:
    """Publish yearly revenue for all countries, then query the collection for ``country``."""
    kpi_name = "ca_by_year_country"
    lake = new_lake(spark)
    store = new_store(spark)
    lake.replace(gold.KPIS[kpi_name].table, kpis.ca_by_year_country(spark, data_dir))
    publish.publish(lake, store, RUN_TIMESTAMP, [kpi_name])
    return serving.revenue_for_country(store, country).select(
        "annee", "pays", "chiffre_affaires"
    )


def customer_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a document per customer with totals and latest purchases, and read them back."""
    store = new_store(spark)
    publish.publish_customers(*clean_tables(spark, data_dir), store, RUN_TIMESTAMP)
    return store.read(CUSTOMER_PROFILES).drop("_id", "last_updated")


def table_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the metadata document for each served KPI collection."""
    store = restored_store(spark, data_dir)
    publish.refresh_metadata(store)
    return (
        store.read(METADATA)
        .filter(F.col("table").isin(*KPI_COLLECTIONS))
        .selectExpr(
            "table AS table_name",
            "nb_documents",
            "first_period",
            "last_period",
            "last_updated",
            "nb_stamps",
        )
    )


def metadata_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up at most one metadata document for each table name requested through the API."""
    return api_log.summarize_metadata_requests(
        _read_api_responses(spark, data_dir),
        serving.metadata(_open_served_dump(spark, data_dir)),
    )


def dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the customer and revenue tables fetched by the dashboard into typed rows."""
    return dashboard.parse_table_responses(_read_api_responses(spark, data_dir))


def dashboard_ca_by_grain(
    spark: SparkSession,
    data_dir: str,
    choices: Sequence[str] = tuple(dashboard.PERIOD_CHOICES),
) -> DataFrame:
    """Build the dashboard's revenue table for each selected time grain, ranking countries by revenue."""
    return dashboard.build_revenue_table(
        totals.country_sales(*clean_tables(spark, data_dir)), choices
    )


def dashboard_summary_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the dashboard's four summary metrics for each sales summary request."""
    return dashboard.build_summary_tiles(_read_api_responses(spark, data_dir))


def refresh_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag from each gold build to its publication and to its first successful API read."""
    return api_log.refresh_lag(
        _refresh_log(spark, data_dir), _read_api_responses(spark, data_dir)
    )


def served_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age of the data in each API response and flag whether a newer gold build existed."""
    return api_log.compute_staleness(
        _read_api_responses(spark, data_dir), _refresh_log(spark, data_dir)
    )


def served_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold and report missing, obsolete, duplicate or mismatched documents in the served collections."""
    lake = silver_lake(spark, data_dir)
    gold.build(lake)
    return audit.detect_serving_drift(lake, _open_served_dump(spark, data_dir))


def api_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily request counts, failures, and API and display latency by endpoint."""
    return api_log.summarize_response_times(_read_api_responses(spark, data_dir))
