"""Queries that run an initial load and then update it incrementally, without a full rebuild."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import cleaning
from tillhouse.plans import bronze, gold, incremental, publish, silver
from tillhouse.plans.current_state import (
    CURRENT_CUSTOMERS,
    CURRENT_PURCHASES,
    CurrentState,
)
from tillhouse.queries import kpis
from tillhouse.queries.common import (
    RUN_TIMESTAMP,
    read_raw,
    landed_sources,
    new_lake,
    restored_store,
    split_by_delivery_date,
)
from tillhouse.runtime import run_concurrently, materialize
from tillhouse.sources.lake import Lake
from tillhouse.specs import CUSTOMERS, PURCHASES, SPECS

# Default cutoffs: deliveries on or after these dates are applied incrementally to the stored state.
LAST_QUARTER = date(2025, 10, 1)
LAST_MONTH = date(2025, 12, 1)


def _build_lake(spark: SparkSession, data_dir: str, kpi: gold.Kpi) -> Lake:
    """Build a new lake with its own copy of the bronze tables, the silver layer and one gold KPI table."""
    lake = new_lake(spark)
    with lake.transaction() as transaction:
        copy_jobs = [
            partial(
                bronze.append_rows, transaction, spec, read_raw(spark, data_dir, spec)
            )
            for spec in SPECS
        ]
        run_concurrently(spark, copy_jobs)
    silver.build(lake)
    gold.build(lake, [kpi.name])
    return lake


def _with_previous_revenue(
    after: DataFrame, before: DataFrame, kpi: gold.Kpi
) -> DataFrame:
    return after.join(
        before.withColumnRenamed("chiffre_affaires", "ca_before"),
        [kpi.period, "pays"],
        "left",
    )


def elt_load_new_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending files into a lake built from bronze and return monthly revenue by country, before and after."""
    kpi = gold.KPIS["ca_by_month_country"]
    setup_jobs = [
        partial(_build_lake, spark, data_dir, kpi),
        partial(landed_sources, spark, data_dir),
    ]
    lake, source_dir = run_concurrently(spark, setup_jobs)
    before_df = materialize(lake.read(kpi.table))
    incremental.load_new_drops(lake, source_dir, RUN_TIMESTAMP.date())
    return _with_previous_revenue(lake.read(kpi.table), before_df, kpi)


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, since: date = LAST_MONTH
) -> DataFrame:
    """Incrementally refresh daily revenue by country and label each row as new, unchanged or restated."""
    kpi = gold.KPIS["ca_by_day_country"]
    lake = new_lake(spark)
    bronze.register_external_tables(lake, data_dir)
    silver.build(lake, before=since)
    gold.build(lake, [kpi.name])
    before_df = materialize(lake.read(kpi.table))
    incremental.catch_up(lake, since)
    status_expr = """
        CASE WHEN ca_before IS NULL THEN 'new'
             WHEN ca_before = chiffre_affaires THEN 'unchanged'
             ELSE 'restated' END AS status
    """
    return _with_previous_revenue(lake.read(kpi.table), before_df, kpi).selectExpr(
        "*", status_expr
    )


def merge_silver_clients(
    spark: SparkSession, data_dir: str, since: date = LAST_QUARTER
) -> DataFrame:
    """Merge customers delivered on or after ``since`` into silver and flag the newly inserted ones."""
    lake = new_lake(spark)
    for batch_df in split_by_delivery_date(read_raw(spark, data_dir, CUSTOMERS), since):
        with lake.transaction() as transaction:
            silver.merge_customers(transaction, cleaning.usable(batch_df, CUSTOMERS))
    is_new_expr = f"delivered_on >= DATE '{since}' AS is_new"
    return lake.read(silver.TABLES[CUSTOMERS]).selectExpr(
        *CUSTOMERS.columns, is_new_expr
    )


def _get_upsert_changes(
    spark: SparkSession, data_dir: str, state: CurrentState, since: date
) -> DataFrame:
    lake = new_lake(spark)
    for batch_df in split_by_delivery_date(
        read_raw(spark, data_dir, state.spec), since
    ):
        state.upsert(lake, batch_df)
    return state.changes_since(lake, since)


def upsert_latest_clients(
    spark: SparkSession, data_dir: str, since: date = LAST_QUARTER
) -> DataFrame:
    """Upsert new deliveries into a table of the latest record per customer."""
    return _get_upsert_changes(spark, data_dir, CURRENT_CUSTOMERS, since).select(
        *CUSTOMERS.columns, "action"
    )


def achats_upsert_latest(
    spark: SparkSession, data_dir: str, since: date = LAST_QUARTER
) -> DataFrame:
    """Upsert new deliveries into a table of the latest record per purchase, so corrections take effect."""
    return _get_upsert_changes(spark, data_dir, CURRENT_PURCHASES, since).select(
        *PURCHASES.columns, "nb_deliveries", "action"
    )


def publish_upsert(
    spark: SparkSession, data_dir: str, stamp: datetime = RUN_TIMESTAMP
) -> DataFrame:
    """Merge recomputed daily revenue into its serving collection by key and return the action per document."""
    kpi = gold.KPIS["ca_by_day_country"]
    build_gold = partial(
        new_lake(spark).replace, kpi.table, kpis.ca_by_day_country(spark, data_dir)
    )
    gold_df, store = run_concurrently(
        spark, [build_gold, partial(restored_store, spark, data_dir)]
    )
    return publish.merge_kpi(store, kpi.name, gold_df, stamp).selectExpr(
        "jour",
        "pays",
        "before._id AS old_doc_id",
        "action",
        "before.chiffre_affaires AS ca_before",
        "after.chiffre_affaires",
    )
