"""Latency and data freshness metrics for the KPI API, computed from the API log and the refresh log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.document_specs import KPI_COLLECTIONS
from tillhouse.functions import json_text
from tillhouse.functions.json_text import JsonType
from tillhouse.operators.joins import fits_broadcast, asof_join
from tillhouse.operators.quantiles import with_cumulative_counts, quantile
from tillhouse.runtime import materialize

_METADATA_ROUTE = "metadata/"


def once(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by ``request_id``. Duplicates in the log are identical in every column."""
    return responses.dropDuplicates(["request_id"])


def deduplicate_wide_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate wide rows by finding the duplicate ids first and shuffling only their rows.

    Falls back to ``once``, which shuffles every row, if there are too many duplicate ids to broadcast.
    """
    duplicate_ids = materialize(
        responses.groupBy("request_id").count().filter("count > 1").select("request_id")
    )
    if not fits_broadcast(duplicate_ids):
        return once(responses)
    unique, duplicates = (
        responses.join(F.broadcast(duplicate_ids), "request_id", how)
        for how in ("left_anti", "left_semi")
    )
    return unique.unionByName(once(duplicates))


def _elapsed_ms(start: str, end: str) -> Column:
    """Return the milliseconds between two naive timestamps, truncated toward zero, in any session time zone."""
    return F.expr(f"({end} - {start}) DIV INTERVAL '0.001' SECOND")


def summarize_response_times(responses: DataFrame) -> DataFrame:
    """Return request counts, failure counts and the latency of successful requests per day and endpoint."""
    group_cols = ["jour", "endpoint"]
    histogram = (
        once(responses)
        .selectExpr(
            "date(requested_at) AS jour",
            "substring_index(route, '/', 1) AS endpoint",
            "status_code IS DISTINCT FROM 200 AS failed",
            "if(status_code = 200, api_ms, NULL) AS api_ms",
            "if(status_code = 200, total_ms, NULL) AS total_ms",
        )
        .groupBy(*group_cols, "api_ms")
        .agg(
            F.expr("count(*) AS count"),
            F.expr("count_if(failed) AS nb_failed"),
            F.expr("count(total_ms) AS nb_timed"),
            F.expr("sum(CAST(total_ms AS DECIMAL(20,0))) AS total_ms"),
        )
    )
    return (
        with_cumulative_counts(materialize(histogram), group_cols, "api_ms")
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(count) AS nb_requests"),
            F.expr("sum(nb_failed) AS nb_failed"),
            quantile("api_ms", 50).alias("api_p50_ms"),
            quantile("api_ms", 95).alias("api_p95_ms"),
            F.expr("try_divide(double(sum(total_ms)), sum(nb_timed)) AS total_mean_ms"),
        )
    )


def publish_lag() -> Column:
    """Return ``publish_lag_ms`` for a refresh log row: the time from the table build to the document timestamp."""
    return _elapsed_ms("built_at", "last_updated").alias("publish_lag_ms")


def refresh_lag(refresh_log: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the lag from the gold build to publication and to the first successful read, per publish attempt."""
    reads = responses.filter("status_code = 200").selectExpr(
        "route AS kpi", "requested_at AS first_read_at"
    )
    attempts = asof_join(
        refresh_log,
        reads,
        key="kpi",
        time="last_updated",
        event_time="first_read_at",
        forward=True,
    )
    return attempts.select(
        "attempt_id",
        "kpi",
        publish_lag(),
        "first_read_at",
        _elapsed_ms("built_at", "first_read_at").alias("read_lag_ms"),
    )


def compute_staleness(responses: DataFrame, refresh_log: DataFrame) -> DataFrame:
    """Return the age of the latest document in each KPI response, and whether gold had been rebuilt since.

    Each body is reduced to a single timestamp during the scan, so bodies are never shuffled or parsed twice.
    """
    timestamps = json_text.extract_field_array(
        "documents", "last_updated", JsonType.STAMP
    )
    kpi_responses = (
        responses.filter(
            F.expr("status_code = 200") & F.col("route").isin(*KPI_COLLECTIONS)
        )
        .withColumn("documents", json_text.parse_array("body", ["last_updated"]))
        .select(
            "request_id",
            "route",
            "requested_at",
            F.array_max(timestamps).alias("served_stamp"),
        )
    )
    timestamped = materialize(once(kpi_responses)).filter("served_stamp IS NOT NULL")
    builds = refresh_log.selectExpr("kpi AS route", "built_at AS latest_build")
    return asof_join(
        timestamped, builds, key="route", time="requested_at", event_time="latest_build"
    ).select(
        "request_id",
        "route",
        "served_stamp",
        _elapsed_ms("served_stamp", "requested_at").alias("age_ms"),
        "latest_build",
        F.expr("coalesce(latest_build > served_stamp, false) AS behind"),
    )


def summarize_metadata_requests(responses: DataFrame, metadata: DataFrame) -> DataFrame:
    """Count metadata requests per table name and join each table's metadata document, if any."""
    request_counts = (
        once(responses.filter(F.col("route").startswith(_METADATA_ROUTE)))
        .groupBy(F.expr(f"substr(route, {len(_METADATA_ROUTE) + 1}) AS table_name"))
        .agg(F.expr("count(*) AS nb_requests"))
    )
    documents = metadata.selectExpr(
        "table AS table_name", "_id AS doc_id", "libelle", "last_updated"
    )
    return request_counts.join(documents, "table_name", "left")
