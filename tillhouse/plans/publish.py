"""Publish stored tables as documents, by full overwrite or by upserting on their key.

``plans.refreshes`` adds the attempt logging and metadata updates used by scheduled refreshes.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.document_specs import (
    CUSTOMER_PROFILES,
    KPI_COLLECTIONS,
    METADATA,
    Collection,
    last_updated_column,
)
from tillhouse.operators import customers as customer_reports
from tillhouse.operators.frames import create_literal_df, union_tables
from tillhouse.plans import gold
from tillhouse.runtime import run_concurrently, materialize
from tillhouse.sources.documents import DocumentStore
from tillhouse.sources.lake import Lake


def publish(
    lake: Lake,
    store: DocumentStore,
    stamp: datetime,
    names: Iterable[str] = gold.SERVED,
) -> None:
    """Overwrite the collections for the named gold tables. Other collections are unchanged."""
    selected_kpis = [gold.KPIS[name] for name in names]
    gold.require_up_to_date(lake, selected_kpis)
    run_concurrently(
        lake.spark,
        [partial(publish_table, lake, store, stamp, kpi) for kpi in selected_kpis],
    )


def publish_table(
    lake: Lake, store: DocumentStore, stamp: datetime, kpi: gold.Kpi
) -> None:
    """Overwrite a collection with one timestamped document per row of its stored gold table."""
    _replace(
        store, KPI_COLLECTIONS[kpi.name], kpi.labelled(lake.read(kpi.table)), stamp
    )


def publish_customers(
    purchases: DataFrame, customers: DataFrame, store: DocumentStore, stamp: datetime
) -> None:
    """Overwrite the customer collection with one document per customer, holding totals and latest purchases."""
    _replace(
        store, CUSTOMER_PROFILES, customer_reports.profiles(purchases, customers), stamp
    )


def _replace(
    store: DocumentStore, collection: Collection, df: DataFrame, stamp: datetime
) -> None:
    metadata_columns = {
        "_id": collection.document_id(),
        "last_updated": last_updated_column(stamp),
    }
    store.replace(collection, df.withColumns(metadata_columns))


def merge(
    store: DocumentStore,
    collection: Collection,
    source_df: DataFrame,
    *,
    complete: bool,
) -> DataFrame:
    """Upsert rows into a live collection by key, in a single update so it is never temporarily empty.

    A source row updates the matching document with the lowest id, preserving its id and any declared
    fields missing from ``source_df``; duplicate matches are deleted. If ``complete`` is true, the source
    is a full snapshot and unmatched documents are deleted too. Null keys never match. ``source_df`` is
    evaluated more than once, so it should come from a stored table.

    Returns one row per change: the key, the ``action`` (``inserted``, ``updated`` or ``deleted``),
    and the document as ``before`` and ``after`` structs.
    """
    keys = list(collection.key)
    if not keys:
        raise ValueError(
            f"{collection.name} has no key to merge on; replace it instead"
        )
    target_df = store.read(collection)
    affected_df = materialize(
        target_df if complete else target_df.join(source_df, keys, "left_semi")
    )
    deduplicated_df = affected_df.groupBy(*keys).agg(
        F.expr("min_by(struct(*), _id) AS before")
    )

    preserved_columns = [
        F.col(f"before.{name}")
        for name in collection.fields
        if name not in source_df.columns
    ]
    document_id = F.coalesce("before._id", collection.document_id()).alias("_id")
    upserted_df = source_df.join(deduplicated_df, keys, "left").select(
        *keys,
        F.expr("if(before IS NULL, 'inserted', 'updated') AS action"),
        "before",
        F.struct(document_id, *source_df.columns, *preserved_columns).alias("after"),
    )
    store.update(
        collection, remove=affected_df.select("_id"), add=upserted_df.select("after.*")
    )

    updated_ids_df = deduplicated_df.join(source_df, keys, "left_semi").select(
        "before._id"
    )
    deleted_df = affected_df.join(updated_ids_df, "_id", "left_anti").selectExpr(
        *keys, "'deleted' AS action", "struct(*) AS before"
    )
    return union_tables([upserted_df, deleted_df])


def merge_kpi(
    store: DocumentStore,
    name: str,
    df: DataFrame,
    stamp: datetime,
    *,
    complete: bool = True,
) -> DataFrame:
    """Upsert rows of the named KPI into its collection via ``merge``, setting ``last_updated`` to ``stamp``."""
    source_df = (
        gold.KPIS[name]
        .labelled(df)
        .withColumn("last_updated", last_updated_column(stamp))
    )
    return merge(store, KPI_COLLECTIONS[name], source_df, complete=complete)


def refresh_metadata(
    store: DocumentStore, published: Mapping[str, str] | None = None
) -> None:
    """Upsert one metadata document per KPI collection with its document count, period range and last refresh time.

    Multiple distinct timestamps indicate stale documents from an earlier refresh. Titles and other tables'
    metadata are preserved. ``published`` limits the update to the collections just published and supplies
    their ISO timestamps, which cannot be derived from an empty collection.
    """
    published = published or dict.fromkeys(KPI_COLLECTIONS)

    def select_metadata_columns(collection: Collection) -> DataFrame:
        period_expr = f"string({collection.period or 'NULL'})"
        return store.read(collection).selectExpr(
            f"'{collection.name}' AS table",
            "_id",
            f"{period_expr} AS period",
            "last_updated",
        )

    documents = union_tables(
        select_metadata_columns(KPI_COLLECTIONS[name]) for name in published
    )
    timestamp_rows = [
        {"table": name, "stamp": stamp} for name, stamp in published.items()
    ]
    timestamps_df = create_literal_df(
        documents.sparkSession, timestamp_rows, "table STRING, stamp TIMESTAMP_NTZ"
    )
    metadata_df = (
        union_tables([documents, timestamps_df])
        .groupBy("table")
        .agg(
            F.expr("count(_id) AS nb_documents"),
            F.expr("min(period) AS first_period"),
            F.expr("max(period) AS last_period"),
            F.expr("coalesce(max(last_updated), max(stamp)) AS last_updated"),
            F.expr("count(DISTINCT last_updated) AS nb_stamps"),
        )
    )
    merge(store, METADATA, materialize(metadata_df), complete=False)
