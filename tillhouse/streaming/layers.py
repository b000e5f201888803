"""Streaming jobs that incrementally update the bronze and silver layers."""

from __future__ import annotations

from collections.abc import Container, Sequence
from datetime import UTC, datetime
from functools import partial
from posixpath import dirname

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators import cleaning, quality
from tillhouse.plans import bronze, silver
from tillhouse.runtime import run_concurrently
from tillhouse.sources import csv_files
from tillhouse.sources.csv_files import Upload
from tillhouse.sources.folder import Folder
from tillhouse.sources.lake import Lake, Transaction
from tillhouse.specs import CUSTOMERS, PURCHASES, SPECS, FileSpec
from tillhouse.streaming import runner

_FILE_LISTING_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)

# By default Spark ignores files a week older than the newest, which can skip copies that preserve their mtime.
_MAX_FILE_AGE = "36500d"


class ChangedUploadError(RuntimeError):
    """Raised when an ingested file has changed. Streams are append-only; use ``plans.incremental`` for corrections."""


def ingest_uploads(
    lake: Lake,
    source_dir: str,
    files_per_batch: int = 1000,
    interval: str | None = None,
) -> StreamingQuery:
    """Watch a source directory and append each upload to bronze once, mapping columns by its own header.

    The stream only discovers new files; the batch loader reads them in parallel. Spark does not detect
    overwritten files, so they are checked for at startup and in every batch, raising ``ChangedUploadError``.
    Adding a part file to an already ingested upload raises the same error.
    """
    file_stream = (
        lake.spark.readStream.format("binaryFile")
        .schema(_FILE_LISTING_SCHEMA)
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge=_MAX_FILE_AGE,
        )
        .load(str(source_dir))
        .select("_metadata.file_path")
    )
    source_folder = Folder(lake.spark, source_dir)

    def load_table(
        transaction: Transaction,
        uploads: Sequence[Upload],
        paths: Container[str],
        spec: FileSpec,
    ) -> None:
        new, changed = bronze.compare(transaction, spec, uploads)
        if changed:
            raise ChangedUploadError(
                f"changed since it was loaded: {', '.join(upload.path for upload in changed)}"
            )
        if batch_uploads := [upload for upload in new if upload.path in paths]:
            bronze.append(transaction, spec, batch_uploads, datetime.now(UTC).date())

    def load_discovered_files(transaction: Transaction, files: Sequence[str]) -> None:
        uploads = csv_files.find_uploads(lake.spark, source_dir)
        paths = {*files, *map(dirname, files)}
        run_concurrently(
            lake.spark,
            [partial(load_table, transaction, uploads, paths, spec) for spec in SPECS],
        )

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        # Collects at most files_per_batch paths to the driver.
        load_discovered_files(
            transaction, [source_folder.name_of(uri) for (uri,) in batch_df.collect()]
        )

    if any(map(lake.has, bronze.LEDGERS.values())):
        with lake.transaction() as transaction:
            load_discovered_files(transaction, [])
    return runner.start(file_stream, lake, "uploads", process_batch, interval=interval)


def clean_purchases(
    raw_df: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Append valid purchases to silver and quarantine the rest, in one commit per micro-batch."""

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        writes = [
            partial(
                transaction.append,
                silver.TABLES[PURCHASES],
                cleaning.usable(batch_df, PURCHASES),
            ),
            partial(
                transaction.append,
                silver.REJECTED[PURCHASES],
                quality.get_unusable_rows(batch_df, PURCHASES),
            ),
        ]
        run_concurrently(lake.spark, writes)

    return runner.start(raw_df, lake, "silver_achats", process_batch, interval=interval)


def clean_customers(
    raw_df: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch of customers into silver.

    Streaming ``dropDuplicates`` keeps the first row it sees and cannot retract it. Deduplication must
    keep the lowest ``seq`` across all batches, so the stored tables serve as the state.
    """
    valid_df = cleaning.usable(raw_df, CUSTOMERS)
    return runner.start(
        valid_df, lake, "silver_clients", silver.merge_customers, interval=interval
    )
