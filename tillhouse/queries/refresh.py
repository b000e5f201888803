"""Full-refresh queries: the gold build, publishing, and the end-to-end pipeline from files to documents."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import union_tables
from tillhouse.plans import audit, bronze, elt, gold, publish, serving, silver
from tillhouse.queries.common import (
    RUN_TIMESTAMP,
    landed_sources,
    new_lake,
    new_store,
    restored_store,
    silver_lake,
)
from tillhouse.runtime import run_concurrently
from tillhouse.sources.lake import Lake


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from silver and return all nineteen KPI tables, reading the seven served ones from storage."""
    lake = silver_lake(spark, data_dir)
    gold.build(lake)
    return union_tables(
        serving.to_common_schema(kpi.labelled(gold.read(lake, kpi)), name, kpi.period)
        for name, kpi in gold.KPIS.items()
    )


def publish_full_refresh(
    spark: SparkSession, data_dir: str, stamp: datetime = RUN_TIMESTAMP
) -> DataFrame:
    """Overwrite the seven served collections with rebuilt gold tables and read the documents back."""
    setup_tasks = [
        partial(silver_lake, spark, data_dir),
        partial(restored_store, spark, data_dir),
    ]
    lake, store = run_concurrently(spark, setup_tasks)
    gold.build(lake)
    publish.publish(lake, store, stamp)
    return serving.read_all_kpis(store)


def elt_end_to_end(
    spark: SparkSession, data_dir: str, stamp: datetime = RUN_TIMESTAMP
) -> DataFrame:
    """Run the full ELT pipeline on the source files and read the published documents back."""
    store = new_store(spark)
    elt.PipelineRun(
        landed_sources(spark, data_dir), new_lake(spark), store, stamp
    ).execute()
    return serving.read_all_kpis(store).drop("doc_id")


def lake_open_tables(
    spark: SparkSession, data_dir: str, first_until: date = date(2025, 10, 1)
) -> DataFrame:
    """Build silver and gold from early deliveries, rebuild from all, and profile columns as an external reader."""
    lake = new_lake(spark)
    bronze.register_external_tables(lake, data_dir)
    for cutoff in (first_until, None):
        silver.build(lake, before=cutoff)
        gold.build(lake)
    return audit.profile_tables_by_path(spark, lake.folder.location)


def elt_resume_after_stop(
    spark: SparkSession, data_dir: str, stop_after: str = "gold/ca_by_year_country"
) -> DataFrame:
    """Interrupt a pipeline run, resume it on the same storage, and return a table inventory for every layer."""
    source_dir = landed_sources(spark, data_dir)
    lake = new_lake(spark)
    store = new_store(spark)
    elt.PipelineRun(source_dir, lake, store, RUN_TIMESTAMP).execute(
        stop_after=stop_after
    )
    reopened_lake = Lake(spark, lake.folder.location)
    elt.PipelineRun(source_dir, reopened_lake, store, RUN_TIMESTAMP).execute()
    return elt.build_inventory(reopened_lake, store)
