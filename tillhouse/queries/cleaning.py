"""Queries that clean the bronze tables or report on their data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import quality
from tillhouse.operators.frames import union_tables
from tillhouse.plans import bronze, silver
from tillhouse.queries.common import read_raw, new_lake, silver_lake
from tillhouse.specs import CUSTOMERS, PURCHASES, SPECS, FileSpec


def _build_and_read_silver(
    spark: SparkSession, data_dir: str, spec: FileSpec, strict: bool
) -> DataFrame:
    return (
        silver_lake(spark, data_dir, [spec], strict)
        .read(silver.TABLES[spec])
        .select(*spec.columns)
    )


def silver_clients(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Clean, cast and deduplicate the customers, and return the stored silver table."""
    return _build_and_read_silver(spark, data_dir, CUSTOMERS, strict)


def silver_achats(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Clean and cast the purchases, and return the stored silver table."""
    return _build_and_read_silver(spark, data_dir, PURCHASES, strict)


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both silver tables and reconcile their row counts with bronze."""
    return silver.reconcile_row_counts(silver_lake(spark, data_dir))


def silver_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each row dropped by cleaning, with the reason and, for duplicates, the retained row's ``seq``."""
    lake = new_lake(spark)
    bronze.register_external_tables(lake, data_dir)
    silver.quarantine_rejected_rows(lake)
    return union_tables(
        lake.read(table).selectExpr(
            f"'{spec.name}' AS table_name", "seq", "reason", "kept_seq"
        )
        for spec, table in silver.REJECTED.items()
    )


def strict_type_violations(
    spark: SparkSession, data_dir: str, gate: bool = False
) -> DataFrame:
    """Return every value that fails strict type validation. With ``gate``, raise if there are any."""
    violations_df = union_tables(
        quality.find_type_violations(read_raw(spark, data_dir, spec), spec)
        for spec in SPECS
    )
    if gate:
        quality.require_no_violations(violations_df)
    return violations_df


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: missing, unparseable and distinct counts, max length and most frequent value."""
    return union_tables(
        quality.profile_columns(read_raw(spark, data_dir, spec), spec) for spec in SPECS
    )


def delivery_delays(
    spark: SparkSession, data_dir: str, grace_days: int = 7
) -> DataFrame:
    """Report arrival delays by month, for tuning stream watermarks and daily close grace periods."""
    return union_tables(
        quality.delivery_delays(read_raw(spark, data_dir, spec), spec, grace_days)
        for spec in SPECS
    )
