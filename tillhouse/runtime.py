"""Spark session setup, shared scratch space and concurrent job submission."""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.folder import Folder

T = TypeVar("T")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A full run or a micro-batch generates more classes than the default 100-entry cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every Column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CONCURRENT_JOBS = 8

# Rows expand to 20-40x their compressed size in a hash table or sort, so each task uses a few hundred MB.
_SCAN_BYTES_PER_TASK = 8 * 2**20
_SHUFFLE_BYTES_PER_TASK = 8 * 2**20
_INPUT_BYTES_PER_PARTITION = 4 * 2**20

_block_written_paths: ContextVar[list[str] | None] = ContextVar(
    "written_in_block", default=None
)


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tillhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Return a copy of the session with deterministic file splits.

    By default, Spark sizes splits by the number of cores available at the time of each scan.
    """
    session = spark.newSession()
    settings = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism),
        **spark.conf.getAll,
    }
    for key, value in settings.items() - session.conf.getAll.items():
        # Application-level configs cannot be set per session and already apply.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    return session


def with_footer_aggregates(spark: SparkSession) -> SparkSession:
    """Return a copy of the session that pushes simple ``min`` and ``max`` aggregates down to Parquet footers."""
    session = with_fixed_splits(spark)
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    # Only V2 file sources support aggregate pushdown.
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    return session


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/tillhouse-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read them back, so they are computed only once.

    The result survives executor loss, has no lineage and has a known size, so downstream joins
    choose between broadcast and shuffle using actual rather than estimated statistics. It is bound to
    the ``reader`` session, which defaults to the session of ``rows``.
    """
    spark = reader or rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    if (written_paths := _block_written_paths.get()) is not None:
        written_paths.append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that ``materialize`` wrote inside this context.

    Without this cleanup, a stream would leak a few scratch tables per micro-batch.
    """
    written_paths: list[str] = []
    token = _block_written_paths.set(written_paths)
    try:
        yield
    finally:
        _block_written_paths.reset(token)
        for path in written_paths:
            Folder(spark, path).remove()


def estimate_size_in_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size statistic: the file size for a stored table, otherwise an estimate."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def source_bytes(rows: DataFrame) -> int:
    """Return the total size of the plan's source tables, ignoring those of unknown size."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    unknown_size = rows.sparkSession._jconf.defaultSizeInBytes()
    return sum(size for size in sizes if size != unknown_size)


@contextmanager
def bounded_tasks(*inputs: DataFrame) -> Iterator[None]:
    """Cap partition sizes inside this context, so larger ``inputs`` produce more tasks rather than larger ones.

    Spark's default sizes assume pipelined execution. Use this for jobs that group by high-cardinality
    keys, where each task holds its entire input in memory. Stricter existing settings are preserved.
    The settings are session-wide, so run concurrent jobs in one shared context rather than one each.
    """
    spark = inputs[0].sparkSession

    def cap_size_setting(key: str, max_bytes: int) -> dict[str, str]:
        current_bytes = (
            spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
                spark.conf.get(key)
            )
        )
        return {key: str(max_bytes)} if max_bytes < current_bytes else {}

    settings = {
        **cap_size_setting("spark.sql.files.maxPartitionBytes", _SCAN_BYTES_PER_TASK),
        **cap_size_setting(
            "spark.sql.adaptive.advisoryPartitionSizeInBytes", _SHUFFLE_BYTES_PER_TASK
        ),
    }
    num_partitions = math.ceil(
        sum(map(source_bytes, inputs)) / _INPUT_BYTES_PER_PARTITION
    )
    if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        settings["spark.sql.shuffle.partitions"] = str(num_partitions)
    with session_settings(spark, settings):
        yield


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    All jobs finish before the first failure is raised. They inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
