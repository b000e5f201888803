"""General-purpose DataFrame helpers."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as a file listing, without using a Python worker."""
    records = F.from_json(F.lit(json.dumps(rows)), f"ARRAY<STRUCT<{schema}>>")
    return spark.range(0, 1, numPartitions=1).select(F.inline(records))


def block_id_sql(df: DataFrame, id_column: str, rows_per_block: int) -> str:
    """Return SQL that buckets ids, even sparse ones, into ordered blocks of about ``rows_per_block`` rows."""
    min_id, max_id, count = df.agg(
        F.min(id_column), F.max(id_column), F.count(id_column)
    ).first()
    block_width = (max_id - min_id + 1) * rows_per_block // count if count else 1
    return f"{id_column} DIV {min(max(block_width, 1), 2**62)} AS block"


def prevent_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Add a pushdown barrier so that downstream filters on ``columns`` do not recompute them.

    Spark pushes filters, including a join's implicit null check, below a projection by inlining the
    projected expressions. For parsed text, this doubles the work without pruning any files. Filters on
    generator output are not pushed down, so the columns pass through a generator that emits each row once.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.selectExpr(*other_columns, f"inline(array(struct({', '.join(columns)})))")
