"""The shop's exported tables, each stored as a ``<name>.parquet`` file or directory in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.lake import Table
from tillhouse.specs import ARRIVAL_COLUMNS, SPECS

# Raw customer and purchase rows, exactly as delivered.
BRONZE_INPUTS = {
    spec: Table(
        f"{spec.name}_bronze",
        {**ARRIVAL_COLUMNS, **dict.fromkeys(spec.columns, "STRING")},
    )
    for spec in SPECS
}

# CSV files pending ingestion, one row per line; line_id is unique and orders the lines within a file.
SOURCE_LINES = Table(
    "source_lines",
    {
        "line_id": "BIGINT",
        "drop_id": "BIGINT",
        "file_name": "STRING",
        "line_text": "STRING",
    },
)

# A dump of the document store: each document's ID, its collection and its other fields as JSON.
SERVED_DOCUMENTS = Table(
    "served_documents", {"doc_id": "STRING", "kpi": "STRING", "body": "STRING"}
)

# One row per attempt to publish a KPI table; last_updated is null if the attempt failed.
REFRESH_LOG = Table(
    "refresh_log",
    {
        "attempt_id": "BIGINT",
        "kpi": "STRING",
        "built_at": "TIMESTAMP_NTZ",
        "last_updated": "TIMESTAMP_NTZ",
    },
)

# KPI API response log. Rows with the same request_id are duplicates.
API_RESPONSES = Table(
    "api_responses",
    {
        "request_id": "BIGINT",
        "requested_at": "TIMESTAMP_NTZ",
        "route": "STRING",
        "status_code": "INT",
        "api_ms": "BIGINT",
        "total_ms": "BIGINT",
        "body": "STRING",
    },
)

TABLES = (
    *BRONZE_INPUTS.values(),
    SOURCE_LINES,
    SERVED_DOCUMENTS,
    REFRESH_LOG,
    API_RESPONSES,
)


def location(data_dir: str, table: Table) -> str:
    """Return the table's path in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def read(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(table.schema).parquet(location(data_dir, table))


def check_columns(spark: SparkSession, path: str, table: Table) -> None:
    """Raise if the files are missing a declared column, which an explicit schema would silently read as null."""
    actual_columns = spark.read.parquet(path).columns
    missing_columns = [name for name in table.columns if name not in actual_columns]
    if missing_columns:
        raise ValueError(
            f"{table.name} at {path} lacks declared columns: {', '.join(missing_columns)}"
        )
