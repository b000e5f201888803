"""Shared query helpers that read the data folder's tables or build a new lake from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import cleaning, csv_records
from tillhouse.plans import bronze, silver
from tillhouse.runtime import new_scratch_path
from tillhouse.sources import csv_files, inputs
from tillhouse.sources.documents import JsonStore
from tillhouse.sources.lake import Lake
from tillhouse.specs import CUSTOMERS, PURCHASES, SPECS, FileSpec

# The default run timestamp. Passed as a parameter instead of read from the clock, for reproducible results.
RUN_TIMESTAMP = datetime(2026, 2, 1, 6)


def read_raw(spark: SparkSession, data_dir: str, spec: FileSpec) -> DataFrame:
    """Read the raw customer or purchase rows."""
    return inputs.read(spark, data_dir, inputs.BRONZE_INPUTS[spec])


def source_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the CSV files pending ingestion."""
    return inputs.read(spark, data_dir, inputs.SOURCE_LINES)


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers that have an id and an email, deduplicated by id and then email, keeping the first row."""
    return cleaning.clean(read_raw(spark, data_dir, CUSTOMERS), CUSTOMERS)


def clean_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all purchases with a parseable id, including duplicates."""
    return cleaning.clean(read_raw(spark, data_dir, PURCHASES), PURCHASES)


def clean_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the cleaned purchases and the cleaned customers."""
    return clean_purchases(spark, data_dir), clean_customers(spark, data_dir)


def split_by_delivery_date(
    df: DataFrame, cutoff_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those delivered before ``cutoff_date`` and those delivered on or after it."""
    is_before_cutoff = F.col("delivered_on") < cutoff_date
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)


def new_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared folder."""
    return Lake(spark, new_scratch_path(spark, "lake"))


def new_store(spark: SparkSession) -> JsonStore:
    """Create an empty document store in the shared folder."""
    return JsonStore(spark, new_scratch_path(spark, "store"))


def restored_store(spark: SparkSession, data_dir: str) -> JsonStore:
    """Create a document store seeded with the documents that earlier refreshes left in the serving store."""
    store = new_store(spark)
    store.restore(inputs.read(spark, data_dir, inputs.SERVED_DOCUMENTS))
    return store


def silver_lake(
    spark: SparkSession,
    data_dir: str,
    specs: Sequence[FileSpec] = SPECS,
    strict: bool = False,
) -> Lake:
    """Create a lake and build its silver layer from the data folder's bronze tables."""
    lake = new_lake(spark)
    bronze.register_external_tables(lake, data_dir, specs)
    silver.build(lake, specs, strict=strict)
    return lake


def landed_sources(spark: SparkSession, data_dir: str) -> str:
    """Write the pending customer and purchase files to a new sources folder and return its path."""
    source_dir = new_scratch_path(spark, "sources")
    csv_files.write_source_files(
        source_lines(spark, data_dir).filter(csv_records.is_declared()), source_dir
    )
    return source_dir
