"""Load arbitrary CSV files into typed tables, inferring column types from all the values in each file.

Files with the same header and types share a table, ``typed/<first file's stem>_<digest>``, and only those
files are scanned to write it. ``typed_columns`` maps each stored column to its header field, since
header names may be duplicated or empty.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators import csv_records
from tillhouse.operators.frames import create_literal_df, union_tables
from tillhouse.plans.bronze import LINEAGE
from tillhouse.runtime import run_concurrently
from tillhouse.sources import csv_files
from tillhouse.sources.csv_files import Upload
from tillhouse.sources.lake import Lake, Table, Transaction

COLUMNS = Table(
    "typed_columns",
    {
        "table_name": "STRING",
        "column_no": "INT",
        "column_name": "STRING",
        "stored_name": "STRING",
        "stored_type": "STRING",
    },
)

_SOURCE_COLUMNS = {**LINEAGE, "source_path": "STRING"}
_VALUE_TYPES = ("bigint", "double", "string")
_CELLS = Table(
    "cells",
    {
        **LINEAGE,
        "column_no": "INT",
        "column_name": "STRING",
        "stored_type": "STRING",
        **{f"value_{sql_type}": sql_type for sql_type in _VALUE_TYPES},
    },
)


def store(source: str, destination: Lake) -> DataFrame:
    """Overwrite the destination's typed tables from a CSV file or folder; return their ``COLUMNS`` metadata.

    Missing-value tokens become null. Malformed and all-null records are dropped.
    """
    spark = destination.spark
    uploads = {upload.path: upload for upload in csv_files.find_uploads(spark, source)}
    header_expr = F.expr(
        "sort_array(collect_list(struct(column_no, column_name, inferred_type))) AS header"
    )
    schemas_df = csv_records.infer_schemas(
        csv_files.read_numbered_lines(spark, list(uploads.values())), "source_path"
    )
    # One row per distinct schema, with the paths of its files.
    schema_groups = (
        schemas_df.groupBy("source_path")
        .agg(header_expr)
        .groupBy("header")
        .agg(F.collect_list("source_path"))
        .collect()
    )

    with destination.transaction() as transaction:
        for table_name in _read_stored_headers(transaction):
            transaction.drop(Table(table_name, columns={}))
        jobs = [
            partial(
                _store_table,
                transaction,
                fields,
                [uploads[path] for path in sorted(paths)],
            )
            for fields, paths in schema_groups
        ]
        column_metadata = [
            column for columns in run_concurrently(spark, jobs) for column in columns
        ]
        transaction.replace(
            COLUMNS, create_literal_df(spark, column_metadata, COLUMNS.schema)
        )
    return destination.read(COLUMNS)


def cells(destination: Lake) -> DataFrame:
    """Unpivot the stored tables to one row per record and header field, with one value column per data type."""
    spark = destination.spark

    def build_cell_struct(
        column_no: int, column_name: str, stored_name: str, stored_type: str
    ) -> Column:
        values = [
            (
                F.col(stored_name)
                if sql_type == stored_type
                else F.lit(None).cast(sql_type)
            )
            for sql_type in _VALUE_TYPES
        ]
        fields = [F.lit(column_no), F.lit(column_name), F.lit(stored_type), *values]
        return F.struct(
            *(
                field.alias(name)
                for field, name in zip(fields, list(_CELLS.columns)[len(LINEAGE) :])
            )
        )

    def unpivot(table_name: str, header: Sequence[str]) -> DataFrame:
        df = spark.read.parquet(destination.folder.locate(table_name))
        value_dtypes = df.dtypes[len(_SOURCE_COLUMNS) :]
        cell_structs = [
            build_cell_struct(index + 1, column_name, *value_dtypes[index])
            for index, column_name in enumerate(header)
        ]
        return df.select(*LINEAGE, F.inline(F.array(*cell_structs)))

    tables = run_concurrently(
        spark,
        [
            partial(unpivot, *table)
            for table in _read_stored_headers(destination).items()
        ],
    )
    return union_tables([_CELLS.empty(spark), *tables])


def _read_stored_headers(destination: Lake) -> dict[str, list[str]]:
    header_expr = F.expr(
        "sort_array(collect_list(struct(column_no, column_name))).column_name"
    )
    return dict(
        destination.read(COLUMNS).groupBy("table_name").agg(header_expr).collect()
    )


def _store_table(
    transaction: Transaction, fields: Sequence[tuple], uploads: Sequence[Upload]
) -> list[dict]:
    """Write files that share ``fields`` (position, name, type) to one table and return its column metadata."""
    digest = hashlib.sha256(
        repr([tuple(field) for field in fields]).encode()
    ).hexdigest()[:12]
    table_name = f"typed/{_sanitize_identifier(PurePosixPath(uploads[0].file_name).stem)}_{digest}"
    columns: dict[str, str] = {}
    for column_no, column_name, sql_type in fields:
        stored_name = _sanitize_identifier(column_name)
        while stored_name.lower() in map(str.lower, [*_SOURCE_COLUMNS, *columns]):
            stored_name = f"{stored_name}_{column_no}"
        columns[stored_name] = sql_type
    records_df = csv_records.parse_typed_records(
        csv_files.read_numbered_lines(transaction.spark, uploads),
        columns,
        *_SOURCE_COLUMNS,
    )
    transaction.replace(Table(table_name, {**_SOURCE_COLUMNS, **columns}), records_df)
    return [
        dict(
            zip(
                COLUMNS.columns,
                (table_name, column_no, column_name, stored_name, sql_type),
            )
        )
        for (column_no, column_name, sql_type), stored_name in zip(fields, columns)
    ]


def _sanitize_identifier(name: str) -> str:
    return re.sub(r"\W+", "_", name).strip("_") or "unnamed"
