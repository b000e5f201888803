"""Replay historical data through the streaming jobs in micro-batches, for backfills and testing."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import date, timedelta
from functools import partial
from itertools import pairwise
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_tables
from tillhouse.runtime import run_concurrently, new_scratch_path
from tillhouse.sources import inputs
from tillhouse.specs import FileSpec
from tillhouse.streaming import runner

DEFAULT_NUM_BATCHES = 3

_FILES_PER_BATCH = 4


def replay_as_stream(
    spark: SparkSession,
    data_dir: str,
    spec: FileSpec,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream a bronze input table in roughly ``num_batches`` micro-batches, in no particular order.

    A table with enough files is streamed in place. Otherwise it is first split into smaller scratch files.
    """
    table = inputs.BRONZE_INPUTS[spec]
    df = inputs.read(spark, data_dir, table)
    inbox = inputs.location(data_dir, table)
    if len(df.inputFiles()) < num_batches:
        inbox = new_scratch_path(spark, "inbox")
        df.write.option(
            "maxRecordsPerFile", ceil(df.count() / (num_batches * _FILES_PER_BATCH))
        ).parquet(inbox)
        df = spark.read.schema(table.schema).parquet(inbox)
    return runner.read_delivery_stream(
        spark, spec, inbox, ceil(len(df.inputFiles()) / num_batches)
    )


def replay_in_delivery_order(
    dfs_by_inbox: Mapping[str, DataFrame], num_batches: int = DEFAULT_NUM_BATCHES
) -> Iterator[None]:
    """Append each DataFrame to its inbox directory, one ``delivered_on`` range at a time.

    Yields after each batch so the caller can let its stream catch up. Batches have roughly equal row
    counts and never split a day.
    """
    days_df = union_tables(
        df.selectExpr("unix_date(delivered_on) AS day") for df in dfs_by_inbox.values()
    )
    quantiles = days_df.approxQuantile(
        "day", [i / num_batches for i in range(1, num_batches)], 0.01
    )
    end_dates = sorted(
        {date(1970, 1, 1) + timedelta(epoch_day) for epoch_day in quantiles}
    )
    cutoff_filters = [
        F.lit(False),
        *(F.col("delivered_on") <= end_date for end_date in end_dates),
        F.lit(True),
    ]
    for previous_filter, current_filter in pairwise(cutoff_filters):
        in_batch = current_filter & ~previous_filter
        writes = [
            partial(df.filter(in_batch).write.parquet, inbox, "append")
            for inbox, df in dfs_by_inbox.items()
        ]
        run_concurrently(days_df.sparkSession, writes)
        yield
