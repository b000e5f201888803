"""Queries that replay the data directory through a streaming job and return its stored output."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from tillhouse.document_specs import KPI_COLLECTIONS
from tillhouse.plans import bronze, silver
from tillhouse.queries.common import (
    read_raw,
    landed_sources,
    new_lake,
    new_store,
    silver_lake,
)
from tillhouse.runtime import new_scratch_path
from tillhouse.sources import csv_files
from tillhouse.specs import CUSTOMERS, PURCHASES
from tillhouse.streaming import layers, matching, replay, runner, sales


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, batches: int = replay.DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Ingest each incoming file into bronze exactly once and return per-file control totals."""
    lake = new_lake(spark)
    source_dir = landed_sources(spark, data_dir)
    files_per_batch = max(
        1, ceil(len(csv_files.list_files(spark, source_dir)) / batches)
    )
    layers.ingest_uploads(lake, source_dir, files_per_batch).awaitTermination()
    return bronze.compute_control_totals(lake)


def stream_silver_achats(
    spark: SparkSession, data_dir: str, batches: int = replay.DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Clean the purchase stream, writing valid rows to silver and quarantining the rest."""
    lake = new_lake(spark)
    layers.clean_purchases(
        replay.replay_as_stream(spark, data_dir, PURCHASES, batches), lake
    ).awaitTermination()
    return lake.read(silver.TABLES[PURCHASES]).drop("delivered_on")


def stream_silver_clients(
    spark: SparkSession, data_dir: str, batches: int = replay.DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Deduplicate customers across micro-batches, by ID and then by email."""
    lake = new_lake(spark)
    layers.clean_customers(
        replay.replay_as_stream(spark, data_dir, CUSTOMERS, batches), lake
    ).awaitTermination()
    return lake.read(silver.TABLES[CUSTOMERS]).drop("delivered_on")


def stream_ca_by_day_country(
    spark: SparkSession, data_dir: str, batches: int = replay.DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Incrementally update daily revenue by country in the document store from the purchase stream."""
    lake = silver_lake(spark, data_dir, [CUSTOMERS])
    store = new_store(spark)
    sales.serve_daily_revenue(
        replay.replay_as_stream(spark, data_dir, PURCHASES, batches), lake, store
    ).awaitTermination()
    return store.read(KPI_COLLECTIONS["ca_by_day_country"]).select(
        "jour", "pays", "chiffre_affaires"
    )


def stream_distribution_global(
    spark: SparkSession, data_dir: str, batches: int = replay.DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Incrementally update the sales summary from the purchase stream."""
    lake = new_lake(spark)
    sales.track_summary(
        replay.replay_as_stream(spark, data_dir, PURCHASES, batches), lake
    ).awaitTermination()
    return lake.read(sales.SUMMARY)


def stream_ca_closed_days(
    spark: SparkSession,
    data_dir: str,
    batches: int = replay.DEFAULT_NUM_BATCHES,
    grace_days: int = 7,
) -> DataFrame:
    """Finalize each day's revenue after ``grace_days`` and aggregate late-arriving purchases separately."""
    lake = new_lake(spark)
    sales.track_daily_totals(
        replay.replay_as_stream(spark, data_dir, PURCHASES, batches), lake, grace_days
    ).awaitTermination()
    return sales.read_daily_totals(lake)


def stream_ca_sliding_week(
    spark: SparkSession, data_dir: str, batches: int = replay.DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Aggregate sales over a seven-day sliding window, deduplicating redelivered purchases."""
    lake = new_lake(spark)
    sales.track_sliding_weeks(
        replay.replay_as_stream(spark, data_dir, PURCHASES, batches), lake
    ).awaitTermination()
    return sales.sliding_weeks(lake)


def stream_purchases_await_customer(
    spark: SparkSession,
    data_dir: str,
    batches: int = replay.DEFAULT_NUM_BATCHES,
    wait_days: int = 7,
) -> DataFrame:
    """Join purchases to customers, buffering each purchase up to ``wait_days`` for a late-arriving customer."""
    lake = new_lake(spark)
    input_dirs = {
        spec: new_scratch_path(spark, "inbox") for spec in (PURCHASES, CUSTOMERS)
    }
    dfs_by_dir = {
        input_dir: read_raw(spark, data_dir, spec)
        for spec, input_dir in input_dirs.items()
    }
    for _ in replay.replay_in_delivery_order(dfs_by_dir, batches):
        streams = [
            runner.read_delivery_stream(spark, spec, input_dir)
            for spec, input_dir in input_dirs.items()
        ]
        matching.match_purchases(*streams, lake, wait_days).awaitTermination()
    matching.flush_waiting_purchases(lake)
    return lake.read(matching.MATCHED_PURCHASES)
