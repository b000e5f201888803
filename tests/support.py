"""Helpers to build small DataFrames, run reference SQL, and compare results."""

from __future__ import annotations

import importlib
import importlib.util
import math
from collections.abc import Iterable, Sequence
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.queries.catalogue import QUERIES
from tillhouse.sources import inputs
from tillhouse.specs import FileSpec

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "array<bigint>": "BIGINT[]",
}


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_raw_df(
    spark: SparkSession, spec: FileSpec, rows: Iterable[Sequence], first_seq: int = 1
) -> DataFrame:
    """Create a raw DataFrame for ``spec``, assigning sequence numbers in input order."""
    numbered_rows = [
        (seq, date(2025, 1, 1), *row) for seq, row in enumerate(rows, first_seq)
    ]
    return create_df(spark, numbered_rows, inputs.BRONZE_INPUTS[spec].schema)


def write_file(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def _order(row: Sequence) -> tuple:
    return tuple(
        (
            value is None,
            f"{value + 0.0:.6g}" if isinstance(value, float) else str(value),
        )
        for value in row
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, in the order Spark returns them."""
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs have the same rows, ignoring order. Floats are compared with a relative tolerance."""
    actual, expected = (
        sorted(collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_order)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        matches = (
            (
                math.isclose(a, b, rel_tol=1e-14)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run DuckDB SQL against the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in inputs.TABLES:
        path = Path(inputs.location(data_dir, table))
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table.name)
    return connection.sql(sql)


def _get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


REFERENCE_SQL = {name: sql for name in QUERIES if (sql := _get_reference_sql(name))}


def assert_matches_reference_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the output of the query's reference SQL."""
    expected = run_sql(data_dir, REFERENCE_SQL[query_name])
    columns = [
        (column, _DUCKDB_TYPES.get(sql_type, sql_type.upper()))
        for column, sql_type in df.dtypes
    ]
    assert columns == list(zip(expected.columns, map(str, expected.types), strict=True))
    assert_same_rows(df, expected.fetchall())


def count_scanned_rows(filtered_df: DataFrame) -> int:
    """Execute the query and return the number of rows scanned after data skipping."""
    filtered_df.collect()
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
