"""Helpers for running Python on executors and materializing reused results."""

from __future__ import annotations

import io
import math
import uuid
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import pairwise
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.runtime import new_scratch_path, session_settings, short_lived_tables
from tillhouse.sources.folder import Folder

# Target amount of text that a task processes at a time. A longer text is never split.
SLICE_BYTES = 2**20
_ROW_BYTES = 256

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors by distributing a zip archive through shared storage."""
    if spark.sparkContext in _contexts_with_library:
        return
    package = __package__.partition(".")[0]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_module_sources(resources.files(package), package):
            archive.writestr(name, source)
    folder = Folder(spark, new_scratch_path(spark, "library"))
    name = f"{package}-{uuid.uuid4().hex}.zip"
    folder.write(name, buffer.getvalue())
    spark.sparkContext.addPyFile(folder.locate(name))
    _contexts_with_library.add(spark.sparkContext)


def _iter_module_sources(
    directory: Traversable, name: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{name}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{name}/{entry.name}", entry.read_bytes()


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into contiguous row slices of about ``slice_bytes`` of text each."""
    row_sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    slice_starts = np.flatnonzero(
        arrays.mark_run_starts(arrays.lengths_to_offsets(row_sizes)[:-1] // slice_bytes)
    )
    return (slice(*bounds) for bounds in pairwise([*slice_starts.tolist(), len(texts)]))


def map_slices(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``function`` to size-bounded Arrow slices of ``rows``, which must have a ``text`` column."""
    ship_library(rows.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], slice_bytes):
                yield function(batch[row_slice])

    return rows.mapInArrow(process_batches, schema)


def map_texts(
    rows: DataFrame,
    column: str,
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Return a column with one value per text, computed by applying ``function`` to size-bounded slices."""
    ship_library(rows.sparkSession)

    def process_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[row_slice]) for row_slice in slice_by_bytes(texts)]
        )

    return F.arrow_udf(process_texts, return_type)(F.col(column).cast("string"))


def estimate_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, including a fixed per-row overhead."""
    return (
        docs.agg(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES)
        ).first()[0]
        or 0
    )


def count_chunks(total: int, chunk_size: int) -> int:
    """Return the number of chunks of at most ``chunk_size`` needed to hold ``total``, with a minimum of one."""
    return max(1, math.ceil(total / chunk_size))


def choose_num_partitions(spark: SparkSession, wanted: int) -> int:
    """Return the larger of ``wanted`` and the session's ``spark.sql.shuffle.partitions``."""
    return max(wanted, int(spark.conf.get("spark.sql.shuffle.partitions")))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Run a multi-step job and persist only its final result, as Parquet in shared storage.

    Shuffle files are deleted after each step, and intermediate tables are deleted when the job ends.
    """
    path = new_scratch_path(spark, "result")
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with short_lived_tables(spark), session_settings(spark, cleanup_conf):
        result_df = compute()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)
