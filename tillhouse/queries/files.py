"""Queries for CSV file ingestion, validation and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import cleaning, csv_records
from tillhouse.operators.frames import union_tables
from tillhouse.plans import bronze, silver, typed_tables, validation
from tillhouse.queries.common import (
    RUN_TIMESTAMP,
    read_raw,
    landed_sources,
    new_lake,
    source_lines,
)
from tillhouse.runtime import new_scratch_path
from tillhouse.sources import csv_files
from tillhouse.specs import SPECS


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the customer and purchase files, load them into bronze, and return both tables as stored."""
    lake = new_lake(spark)
    bronze.ingest(lake, landed_sources(spark, data_dir), RUN_TIMESTAMP.date())
    value_columns = dict.fromkeys(name for spec in SPECS for name in spec.columns)
    return union_tables(map(lake.read, bronze.TABLES.values())).select(
        *bronze.LINEAGE, *value_columns, "corrupt_record"
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the columns and types of every source file, to show schema drift between uploads."""
    return csv_records.infer_schemas(
        csv_records.number_lines(source_lines(spark, data_dir))
    )


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each customer and purchase file would pass a strict load, and quarantine invalid records."""
    lines_df = source_lines(spark, data_dir).filter(csv_records.is_declared())
    return validation.validate(
        new_lake(spark), csv_records.number_lines(lines_df), files=lines_df
    )


def silver_other_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the files that have no declared schema, dropping empty and malformed records."""
    lines_df = source_lines(spark, data_dir).filter(~csv_records.is_declared())
    return silver.store_other_files(new_lake(spark), csv_records.number_lines(lines_df))


def csv_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every file, load each into a table with inferred types, and return all stored values, unpivoted."""
    source_dir = new_scratch_path(spark, "sources")
    destination = new_lake(spark)
    csv_files.write_source_files(source_lines(spark, data_dir), source_dir)
    typed_tables.store(source_dir, destination)
    return typed_tables.cells(destination)


def csv_export(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Export cleaned customers and purchases in the source layout, and return the records written."""
    tables = {
        spec: cleaning.clean(read_raw(spark, data_dir, spec), spec) for spec in SPECS
    }
    output_dir = destination or new_scratch_path(spark, "export")
    csv_files.write(tables, output_dir)
    return union_tables(
        csv_files.read_written_records(spark, spec, output_dir).selectExpr(
            f"'{spec.name}' AS table_name", "record_text"
        )
        for spec in SPECS
    )
