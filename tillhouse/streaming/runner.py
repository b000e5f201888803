"""Write streams to the lake with exactly-once micro-batch processing."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.runtime import session_settings, short_lived_tables
from tillhouse.sources import inputs
from tillhouse.sources.lake import Lake, Transaction
from tillhouse.specs import FileSpec


def read_delivery_stream(
    spark: SparkSession, spec: FileSpec, inbox: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in ``inbox`` as a stream, using the bronze input schema for ``spec``."""
    reader = spark.readStream.schema(inputs.BRONZE_INPUTS[spec].schema).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(inbox))


def large_state_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager with the settings for starting a stream whose state grows with its input.

    RocksDB keeps state on disk rather than on the executor heap. State partitions are fixed at the first
    start and never coalesced, so they default to one per core unless explicitly configured. With dynamic
    allocation few cores are available at startup, so Spark's default is kept.
    """
    state_store_prefix = "spark.sql.streaming.stateStore"
    partitions_key = "spark.sql.shuffle.partitions"
    settings = {
        f"{state_store_prefix}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{state_store_prefix}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{state_store_prefix}.rocksdb.trackTotalNumberOfRows": "false",
    }
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() != "true":
        settings[partitions_key] = spark.conf.get(partitions_key, None) or str(
            spark.sparkContext.defaultParallelism
        )
    return session_settings(spark, settings)


def start(
    stream: DataFrame,
    lake: Lake,
    name: str,
    apply: Callable[[Transaction, DataFrame], None],
    *,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``apply`` on each micro-batch, in a transaction that also records the batch ID.

    On restart, Spark replays the last unfinished batch. If its transaction was committed, the batch is
    skipped; otherwise none of its writes are visible and it is reprocessed. The checkpoint (offsets and
    state) is stored under the lake root, so it is moved and retained with the tables it belongs to.

    With a trigger ``interval`` such as ``1 minute`` the query runs indefinitely; without one, it
    processes the available data and stops.
    """
    last_batch_key = f"last_batch.{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_tables(lake.spark), lake.transaction() as transaction:
            if batch_id > transaction.mark(last_batch_key, -1):
                apply(transaction, batch_df)
                transaction.set_mark(last_batch_key, batch_id)
            else:
                # Stateful operators commit their state only once their output has been consumed.
                batch_df.write.save(format="noop", mode="overwrite")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", lake.folder.locate(f"_streams/{name}"))
        .trigger(**trigger)
        .foreachBatch(commit_batch)
        .start()
    )


def has_stream_started(lake: Lake, name: str) -> bool:
    """Return whether the lake has a checkpoint directory for the named stream."""
    return lake.folder.exists(f"_streams/{name}")


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
