"""Streaming sales aggregations over delivered purchases.

None of these queries sets a watermark. Purchases arrive months late and some are dated decades ahead,
so a watermark would silently drop rows. Daily totals are small enough to keep updating indefinitely.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.money import to_euros
from tillhouse.operators import cleaning, kpis, skew, totals
from tillhouse.operators.frames import prevent_filter_pushdown
from tillhouse.plans import gold, publish, silver
from tillhouse.plans.gold import EXACT_TOTAL
from tillhouse.runtime import run_concurrently, materialize
from tillhouse.sources.documents import JsonStore
from tillhouse.sources.lake import Lake, Table, Transaction
from tillhouse.specs import CUSTOMERS, PURCHASES
from tillhouse.streaming import runner

SUMMARY = Table("live/distribution_global", gold.KPIS["distribution_global"].columns)

COUNTRY_SALES = Table(
    "live/daily_country_sales",
    {
        "date_achat": "DATE",
        "pays": "STRING",
        "nb_achats": "BIGINT",
        "montant": EXACT_TOTAL,
    },
)

DAILY_TOTALS = Table(
    "live/days",
    {
        "jour": "DATE",
        "nb_achats": "BIGINT",
        "montant": EXACT_TOTAL,
        "nb_late": "BIGINT",
        "montant_late": EXACT_TOTAL,
    },
)

LATE_PURCHASES = Table("live/late_purchases", silver.TABLES[PURCHASES].columns)

SLIDING_WEEKS = Table(
    "live/sliding_weeks",
    {"debut": "DATE", "nb_achats": "BIGINT", "montant": EXACT_TOTAL},
)

WINDOW_DAYS = 7

_NUM_SALT_BUCKETS = 256

# Skewed buckets are persisted in the lake by index, so the bucket count must not change.
_NUM_ID_BUCKETS = 4096

_SLIDING_WEEKS = "sliding_weeks"
_ID_COUNTS = "id_counts"


def _upsert_totals(
    transaction: Transaction, table: Table, increments: DataFrame, keys: Sequence[str]
) -> None:
    """Upsert ``increments`` into ``table``, adding them to the existing totals with matching keys."""
    transaction.rewrite(
        table,
        increments.select(*keys),
        lambda existing: totals.merge_totals(existing.unionByName(increments), keys),
    )


def _get_dated_purchases(delivered: DataFrame) -> DataFrame:
    return prevent_filter_pushdown(
        cleaning.usable(delivered, PURCHASES), "date_achat"
    ).filter("date_achat IS NOT NULL")


def track_summary(
    delivered: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Overwrite ``SUMMARY`` after each micro-batch with the cumulative summary of all purchases."""
    per_purchase_metrics = cleaning.usable(delivered, PURCHASES).selectExpr(
        "1 AS nb_achats", "montant", "montant AS min_depense", "montant AS max_depense"
    )

    def process_batch(transaction: Transaction, summary: DataFrame) -> None:
        transaction.replace(SUMMARY, summary)

    running_summary = kpis.sales_summary(per_purchase_metrics)
    return runner.start(
        running_summary,
        lake,
        "summary",
        process_batch,
        interval=interval,
        output_mode="complete",
    )


def serve_daily_revenue(
    delivered: DataFrame, lake: Lake, store: JsonStore, interval: str | None = None
) -> StreamingQuery:
    """Upsert the ``ca_by_day_country`` documents affected by each micro-batch.

    Totals cover only streamed purchases, so the stream must start with any history to be included. Each
    purchase gets its customer's country from the silver table at processing time. Documents are written
    before the batch commits; they hold totals rather than increments, so the writes are idempotent.
    """
    keys = gold.SALES.keys

    def process_batch(transaction: Transaction, purchases: DataFrame) -> None:
        transaction.require(silver.TABLES[CUSTOMERS])
        increments = materialize(
            totals.country_sales(purchases, transaction.read(silver.TABLES[CUSTOMERS]))
        )
        _upsert_totals(transaction, COUNTRY_SALES, increments, keys)
        updated_totals = transaction.read(COUNTRY_SALES).join(
            increments, list(keys), "left_semi"
        )
        kpi_df = gold.KPIS["ca_by_day_country"].compute(updated_totals)
        publish.merge_kpi(
            store, "ca_by_day_country", kpi_df, datetime.now(UTC), complete=False
        )

    purchases = cleaning.usable(delivered, PURCHASES).select(
        "id_client", "date_achat", "montant"
    )
    return runner.start(
        purchases, lake, "daily_revenue", process_batch, interval=interval
    )


def track_daily_totals(
    delivered: DataFrame, lake: Lake, grace_days: int = 7, interval: str | None = None
) -> StreamingQuery:
    """Maintain separate on-time and late totals for each purchase date.

    A purchase is late if delivered more than ``grace_days`` after its purchase date, so a day's on-time
    totals are final once its grace period ends. Late purchases are also appended to ``LATE_PURCHASES``.
    """

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        purchases = _get_dated_purchases(batch).withColumn(
            "late", F.datediff("delivered_on", "date_achat") > grace_days
        )
        increments = purchases.groupBy(F.col("date_achat").alias("jour")).agg(
            F.expr("count_if(NOT late) AS nb_achats"),
            F.expr("sum(montant) FILTER (WHERE NOT late) AS montant"),
            F.expr("count_if(late) AS nb_late"),
            F.expr("sum(montant) FILTER (WHERE late) AS montant_late"),
        )
        writes = [
            lambda: _upsert_totals(
                transaction, DAILY_TOTALS, materialize(increments), ["jour"]
            ),
            partial(transaction.append, LATE_PURCHASES, purchases.filter("late")),
        ]
        run_concurrently(lake.spark, writes)

    return runner.start(
        delivered, lake, "closed_days", process_batch, interval=interval
    )


def read_daily_totals(lake: Lake) -> DataFrame:
    """Return the totals written by ``track_daily_totals``, including days still in their grace period."""
    return lake.read(DAILY_TOTALS).select(
        "jour",
        "nb_achats",
        to_euros(F.col("montant")).alias("chiffre_affaires"),
        "nb_late",
        to_euros(F.col("montant_late")).alias("ca_late"),
    )


def _find_skewed_id_buckets(delivered: DataFrame, lake: Lake) -> list[int]:
    """Pre-scan the purchase IDs received since the last call and return the buckets skewed in any batch so far."""
    mark_key = "crowded_slots.id_achat"

    def process_batch(transaction: Transaction, ids: DataFrame) -> None:
        skewed_buckets = skew.crowded_slots(ids, "id_achat", _NUM_ID_BUCKETS)
        transaction.set_mark(
            mark_key, sorted({*transaction.mark(mark_key, []), *skewed_buckets})
        )

    runner.await_all(
        runner.start(
            cleaning.usable(delivered, PURCHASES).select("id_achat"),
            lake,
            _ID_COUNTS,
            process_batch,
        )
    )
    return lake.mark(mark_key, [])


def _deduplicate_with_salt(purchases: DataFrame) -> DataFrame:
    salt = F.pmod(F.xxhash64("seq"), F.lit(_NUM_SALT_BUCKETS)).alias("lane")
    return purchases.select(*PURCHASES.columns, salt).dropDuplicates().drop("lane")


def _thinned(delivered: DataFrame, lake: Lake, *, runs_on: bool) -> DataFrame:
    """Return dated purchases, pre-deduplicating potentially skewed IDs within salt buckets.

    Salting costs an extra shuffle and an extra state entry. A catch-up query counts the pending IDs first and
    salts only the skewed ones. A long-running query (``runs_on``) cannot know them in advance and salts all rows.

    Spark can only restart a query from its checkpoint with the same plan branches. Empty branches therefore
    stay in the plan, and a query first started without the unsalted branch never gains it later.
    """
    purchases = _get_dated_purchases(delivered)
    if not runner.has_stream_started(lake, _ID_COUNTS) and (
        runs_on or runner.has_stream_started(lake, _SLIDING_WEEKS)
    ):
        return _deduplicate_with_salt(purchases)
    if runs_on:
        to_salt, unsalted = purchases, purchases.limit(0)
    elif skewed_buckets := _find_skewed_id_buckets(delivered, lake):
        is_skewed = skew.bucket_for_key("id_achat", _NUM_ID_BUCKETS).isin(
            skewed_buckets
        )
        to_salt = purchases.filter(is_skewed)
        unsalted = purchases.filter(~is_skewed)
    else:
        to_salt, unsalted = purchases.limit(0), purchases
    return _deduplicate_with_salt(to_salt).unionByName(
        unsalted.select(*PURCHASES.columns)
    )


def track_sliding_weeks(
    delivered: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Add each distinct dated purchase to every seven-day sliding window that contains it.

    A redelivered purchase counts once no matter how late it arrives, so the state keeps one entry per purchase.
    Skewed IDs are first deduplicated with a salt, so no task receives more than one copy per salt bucket.
    """
    deduplicated = (
        _thinned(delivered, lake, runs_on=bool(interval))
        .dropDuplicates()
        .select("date_achat", "montant")
    )

    def process_batch(transaction: Transaction, purchases: DataFrame) -> None:
        increments = materialize(
            totals.aggregate_sales(purchases, "date_achat")
        ).selectExpr(
            f"explode(sequence(date_sub(date_achat, {WINDOW_DAYS - 1}), date_achat)) AS debut",
            "nb_achats",
            "montant",
        )
        _upsert_totals(transaction, SLIDING_WEEKS, increments, ["debut"])

    with runner.large_state_settings(lake.spark):
        return runner.start(
            deduplicated, lake, _SLIDING_WEEKS, process_batch, interval=interval
        )


def sliding_weeks(lake: Lake) -> DataFrame:
    """Return the totals written by ``track_sliding_weeks``, one row per non-empty window."""
    return lake.read(SLIDING_WEEKS).select(
        "debut",
        F.date_add("debut", WINDOW_DAYS - 1).alias("fin"),
        "nb_achats",
        to_euros(F.col("montant")).alias("chiffre_affaires"),
    )
