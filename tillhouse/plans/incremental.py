"""Incrementally load new and corrected deliveries, producing the same silver and gold as a full rebuild.

Each job runs in a single transaction and is idempotent: a failed job changes nothing, and a rerun
finds no new data.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators import cleaning
from tillhouse.plans import bronze, gold, refreshes, silver, validation
from tillhouse.runtime import run_concurrently
from tillhouse.sources import csv_files
from tillhouse.sources.csv_files import Upload
from tillhouse.sources.documents import DocumentStore
from tillhouse.sources.lake import Lake, Transaction
from tillhouse.specs import CUSTOMERS, PURCHASES, SPECS, FileSpec


def load_new_drops(
    lake: Lake, source_dir: str, delivered_on: date, *, hold_back: bool = False
) -> list[Upload]:
    """Load new and corrected uploads into bronze, silver and gold, and return the uploads loaded.

    New files are appended and merged, and gold recomputes only the affected periods. A modified file replaces
    the version loaded from the same path, which restores any customers dropped as duplicates of that version's
    rows. Unchanged files are not read, and records from files removed from the source directory are retained.

    With ``hold_back``, uploads that would fail a strict load are skipped so a later load can pick them up
    once fixed, and their invalid records are quarantined.
    """
    uploads = csv_files.find_uploads(lake.spark, source_dir)
    with lake.transaction() as transaction:
        transaction.require(*silver.TABLES.values())
        diffs = run_concurrently(
            lake.spark,
            [partial(bronze.compare, transaction, spec, uploads) for spec in SPECS],
        )
        pending = [upload for new, changed in diffs for upload in (*new, *changed)]
        if pending and hold_back:
            pending = validation.filter_valid_uploads(lake, pending)
        corrected = [
            upload for _, changed in diffs for upload in changed if upload in pending
        ]
        if corrected or _has_out_of_order_customer_files(transaction, pending):
            _restate(transaction, pending, corrected, delivered_on)
        elif pending:
            _propagate_downstream(
                transaction, *_append_to_bronze(transaction, pending, delivered_on)
            )
    return pending


def refresh(
    source_dir: str, lake: Lake, store: DocumentStore, stamp: datetime | None = None
) -> list[Upload]:
    """Run ``load_new_drops``, then publish every served table with unpublished changes."""
    loaded_uploads = load_new_drops(
        lake, source_dir, (stamp or datetime.now(UTC)).date()
    )
    served_kpis = [gold.KPIS[name] for name in gold.SERVED]
    if gold.find_stale_kpis(lake, served_kpis) or not all(
        lake.has(kpi.table) for kpi in served_kpis
    ):
        gold.build(lake)
    refreshes.refresh(lake, store, stamp, refreshes.unpublished(lake))
    return loaded_uploads


def catch_up(lake: Lake, since: date) -> None:
    """Backfill silver and gold with unprocessed bronze rows delivered on or after ``since``."""
    with lake.transaction() as transaction:
        transaction.require(*silver.TABLES.values())
        customers, purchases = (
            transaction.read(bronze.TABLES[spec]).filter(F.col("delivered_on") >= since)
            for spec in (CUSTOMERS, PURCHASES)
        )
        _propagate_downstream(
            transaction,
            customers,
            cleaning.filter_new_rows(
                purchases, transaction.read(silver.TABLES[PURCHASES])
            ),
        )


def _append_to_bronze(
    transaction: Transaction, uploads: Sequence[Upload], delivered_on: date
) -> list[DataFrame]:
    """Append uploads to bronze and return the new customer and purchase rows."""

    def load(spec: FileSpec) -> DataFrame:
        if spec_uploads := bronze.filter_uploads_by_spec(uploads, spec):
            return bronze.append(transaction, spec, spec_uploads, delivered_on)
        return bronze.TABLES[spec].empty(transaction.spark)

    return run_concurrently(
        transaction.spark, [partial(load, CUSTOMERS), partial(load, PURCHASES)]
    )


def _has_out_of_order_customer_files(lake: Lake, uploads: Sequence[Upload]) -> bool:
    """Return whether a customer file sorts before an already loaded one, giving it precedence in deduplication."""
    drop_ids = [
        upload.drop_id
        for upload in bronze.filter_uploads_by_spec(uploads, CUSTOMERS)
        if upload.drop_id is not None
    ]
    return (
        bool(drop_ids)
        and not lake.read(bronze.TABLES[CUSTOMERS])
        .filter(F.col("drop_id") > min(drop_ids))
        .isEmpty()
    )


def _restate(
    transaction: Transaction,
    pending: Sequence[Upload],
    corrected: Sequence[Upload],
    delivered_on: date,
) -> None:
    """Load corrected or out-of-order uploads and restate the affected history.

    Only the silver files containing retracted purchases are rewritten. Customers are rebuilt from bronze,
    since retracting one row can free its id and email for other rows during deduplication. Gold is fully
    rebuilt, since min and max aggregates do not support retraction.
    """
    retraction_jobs = [
        partial(
            bronze.withdraw,
            transaction,
            spec,
            bronze.filter_uploads_by_spec(corrected, spec),
        )
        for spec in SPECS
    ]
    retracted_by_spec = dict(
        zip(SPECS, run_concurrently(transaction.spark, retraction_jobs))
    )
    _, purchases = _append_to_bronze(transaction, pending, delivered_on)

    def rebuild_customers() -> None:
        bronze.resequence_records(transaction, CUSTOMERS)
        silver.replace_table(transaction, CUSTOMERS)

    valid_df = cleaning.usable(purchases, PURCHASES)
    jobs = [
        partial(
            transaction.overwrite_keys,
            silver.TABLES[PURCHASES],
            retracted_by_spec[PURCHASES],
            valid_df,
        )
    ]
    run_concurrently(
        transaction.spark,
        (
            [*jobs, rebuild_customers]
            if bronze.filter_uploads_by_spec(pending, CUSTOMERS)
            else jobs
        ),
    )
    gold.build_in_transaction(transaction, gold.list_stored_kpis(transaction))


def _propagate_downstream(
    transaction: Transaction, customers: DataFrame, purchases: DataFrame
) -> None:
    """Apply bronze rows to silver and gold. The purchases must not already exist in silver."""
    gold_was_current = not gold.find_stale_kpis(
        transaction, gold.list_stored_kpis(transaction)
    )
    old_purchases = transaction.read(silver.TABLES[PURCHASES])
    silver_jobs = [
        partial(
            silver.merge_customers, transaction, cleaning.usable(customers, CUSTOMERS)
        ),
        partial(
            transaction.append,
            silver.TABLES[PURCHASES],
            cleaning.usable(purchases, PURCHASES),
        ),
    ]
    changed_customers, new_purchases = run_concurrently(transaction.spark, silver_jobs)
    all_customers = transaction.read(silver.TABLES[CUSTOMERS])
    if gold_was_current:
        gold.refresh(
            transaction,
            gold.SilverChange(
                all_customers, changed_customers, old_purchases, new_purchases
            ),
        )
    else:
        gold.build_in_transaction(transaction, gold.list_stored_kpis(transaction))
