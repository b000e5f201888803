"""Scheduled refreshes: publish gold tables, log every attempt, update the metadata and retry failures."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import UTC, datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tillhouse.document_specs import to_naive_utc
from tillhouse.operators.frames import create_literal_df
from tillhouse.plans import gold, publish
from tillhouse.runtime import run_concurrently
from tillhouse.sources import inputs
from tillhouse.sources.documents import DocumentStore
from tillhouse.sources.lake import Lake, Table

# One row per table publish attempt, in the schema that ``operators.api_log.refresh_lag`` expects.
LOG = Table("logs/refresh_log", inputs.REFRESH_LOG.columns)

# Errors raised when storage is unavailable, is full or denies access, as opposed to bugs in the job.
STORAGE_ERRORS = (OSError, Py4JJavaError, PySparkException)

logger = logging.getLogger(__name__)


class PublishRejectedError(RuntimeError):
    """Raised when the store rejects some collections. The rest are published; use ``retry`` for the failures."""

    def __init__(self, names: Iterable[str]):
        self.names = list(names)
        super().__init__(f"the store refused: {', '.join(self.names)}")


def refresh(
    lake: Lake,
    store: DocumentStore,
    stamp: datetime | None = None,
    names: Iterable[str] = gold.SERVED,
) -> None:
    """Publish gold tables, update their metadata and log each attempt. ``stamp`` defaults to the current time.

    A collection that the store rejects keeps its existing documents and metadata. It is logged with a null
    ``last_updated`` and reported in a ``PublishRejectedError`` after all other collections are published.
    """
    selected_kpis = [gold.KPIS[name] for name in names]
    if not selected_kpis:
        return
    gold.require_up_to_date(lake, selected_kpis)
    attempts = run_concurrently(
        lake.spark,
        [partial(_attempt_publish, lake, store, stamp, kpi) for kpi in selected_kpis],
    )
    published = {
        attempt["kpi"]: attempt["last_updated"]
        for attempt in attempts
        if attempt["last_updated"]
    }
    post_publish_jobs = [partial(_log_attempts, lake, attempts)]
    if published:
        post_publish_jobs.append(partial(publish.refresh_metadata, store, published))
    run_concurrently(lake.spark, post_publish_jobs)
    with lake.transaction() as transaction:
        versions = {
            kpi.name: lake.version(kpi.table)
            for kpi in selected_kpis
            if kpi.name in published
        }
        transaction.set_mark(
            "published", {**transaction.mark("published", {}), **versions}
        )
    if len(published) < len(selected_kpis):
        raise PublishRejectedError(
            kpi.name for kpi in selected_kpis if kpi.name not in published
        )


def unpublished(lake: Lake) -> list[str]:
    """Return the names of served tables that have changed since a refresh last published them."""
    published_versions = lake.mark("published", {})
    return [
        name
        for name in gold.SERVED
        if published_versions.get(name) != lake.version(gold.KPIS[name].table)
    ]


def retry(lake: Lake, store: DocumentStore, stamp: datetime | None = None) -> list[str]:
    """Republish served tables whose latest logged attempt failed, without rebuilding gold, and return their names."""
    last_attempt_failed = F.expr("max_by(last_updated IS NULL, attempt_id) AS failed")
    status_df = (
        lake.read(LOG)
        .filter(F.col("kpi").isin(*gold.SERVED))
        .groupBy("kpi")
        .agg(last_attempt_failed)
    )
    failed_names = sorted(
        name for (name,) in status_df.filter("failed").select("kpi").collect()
    )
    refresh(lake, store, stamp, failed_names)
    return failed_names


def _attempt_publish(
    lake: Lake, store: DocumentStore, stamp: datetime | None, kpi: gold.Kpi
) -> dict:
    timestamps = {
        "built_at": gold.built_at(lake, kpi),
        "last_updated": stamp or datetime.now(UTC),
    }
    try:
        publish.publish_table(lake, store, timestamps["last_updated"], kpi)
    except STORAGE_ERRORS as error:
        logger.error("could not publish %s: %s", kpi.name, error)
        timestamps["last_updated"] = None
    return {
        "kpi": kpi.name,
        **{
            name: ts and to_naive_utc(ts).isoformat() for name, ts in timestamps.items()
        },
    }


def _log_attempts(lake: Lake, attempts: list[dict]) -> None:
    with lake.transaction() as transaction:
        last_id = transaction.read(LOG).agg(F.max("attempt_id")).first()[0] or 0
        rows = [
            {"attempt_id": attempt_id, **attempt}
            for attempt_id, attempt in enumerate(attempts, last_id + 1)
        ]
        transaction.append(LOG, create_literal_df(lake.spark, rows, LOG.schema))
