"""Tests for document stores and publishing, using synthetic documents."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from tests.support import assert_same_rows, create_df, collect_rows
from tillhouse.document_specs import KPI_COLLECTIONS
from tillhouse.plans import gold, publish, refreshes, serving
from tillhouse.sources import inputs
from tillhouse.sources.documents import DumpReader, open_store
from tillhouse.sources.lake import Table

STAMP = datetime(2026, 2, 1, 6)
TIMESTAMP_STRING = "2026-02-01T06:00:00.000000"
GROWTH = gold.KPIS["ca_growth_by_year"]
DAILY = gold.KPIS["ca_by_day_country"]


def restore(spark, store, documents):
    dump_rows = [(doc_id, name, json.dumps(body)) for doc_id, name, body in documents]
    store.restore(create_df(spark, dump_rows, inputs.SERVED_DOCUMENTS.schema))


def read_documents_by_id(store, collection_name) -> dict[str, dict]:
    documents = [
        json.loads(body)
        for (body,) in collect_rows(store.documents(collection_name).select("body"))
    ]
    documents_by_id = {document.pop("_id"): document for document in documents}
    assert len(documents_by_id) == len(documents)
    return documents_by_id


def test_publish_replaces_only_target_collection_and_preserves_null_fields(
    spark, lake, store, tmp_path
):
    restore(
        spark,
        store,
        [("a", GROWTH.name, {"annee": "1999"}), ("b", "obsolete", {"kept": 1})],
    )
    lake.replace(
        GROWTH.table,
        create_df(spark, [(date(2024, 1, 1), 1.5, None)], GROWTH.table.schema),
    )
    for _ in range(2):
        publish.publish(lake, store, STAMP, [GROWTH.name])

    expected = {
        "annee": "2024",
        "chiffre_affaires": 1.5,
        "taux_croissance": None,
        "last_updated": TIMESTAMP_STRING,
    }
    assert list(read_documents_by_id(store, GROWTH.name).values()) == [expected]
    assert (
        spark.read.json(
            str(tmp_path / "the store" / GROWTH.name), recursiveFileLookup=True
        ).count()
        == 1
    )
    assert read_documents_by_id(store, "obsolete") == {"b": {"kept": 1}}

    lake.replace(GROWTH.table, GROWTH.table.empty(spark))
    publish.publish(lake, store, STAMP, [GROWTH.name])
    assert read_documents_by_id(store, GROWTH.name) == {}


def test_publish_fails_on_missing_table_instead_of_truncating_collection(lake, store):
    with pytest.raises(LookupError, match="gold/"):
        publish.publish(lake, store, STAMP, [GROWTH.name])


@pytest.mark.parametrize("store_format", ["json", "parquet", "orc"])
def test_published_documents_round_trip_in_each_store_format(
    spark, lake, tmp_path, store_format
):
    store = open_store(spark, str(tmp_path / "store"), store_format)
    lake.replace(
        GROWTH.table,
        create_df(
            spark, [(date(2024, 1, 1), 123456789.01, 1 / 3)], GROWTH.table.schema
        ),
    )
    refreshes.refresh(
        lake,
        store,
        datetime(2026, 2, 1, 7, tzinfo=timezone(timedelta(hours=1))),
        [GROWTH.name],
    )
    assert collect_rows(serving.answer(store, GROWTH.name).drop("_id")) == [
        ("2024", 123456789.01, 1 / 3, STAMP)
    ]
    metadata_df = serving.answer(store, f"metadata/{GROWTH.name}")
    assert collect_rows(metadata_df.select("nb_documents", "last_updated")) == [
        (1, STAMP)
    ]


def test_mongodb_store_passes_connector_options(spark, monkeypatch):
    collection = KPI_COLLECTIONS[GROWTH.name]
    calls = []
    schema = Table(collection.name, collection.columns).schema
    stored_df = create_df(
        spark, [(doc_id, "2024", 1.0, None, STAMP) for doc_id in "ab"], schema
    )
    monkeypatch.setattr(
        DataFrameReader, "load", lambda _, **options: calls.append(options) or stored_df
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: calls.append({**options, "rows": writer._df.count()}),
    )
    # Placeholder URI; the test never opens a connection.
    uri = "mongodb://db.example.test/shop"
    store = open_store(spark, uri, "mongodb")
    first_doc_df = stored_df.filter("_id = 'a'")

    store.replace(collection, stored_df)
    store.update(collection, remove=first_doc_df.select("_id"), add=first_doc_df)
    store.update(collection, remove=stored_df.select("_id"), add=first_doc_df)

    base_options = {
        "format": "mongodb",
        "connection.uri": uri,
        "collection": GROWTH.name,
    }
    assert calls == [
        {**base_options, "mode": "overwrite", "rows": 2},
        {**base_options, "mode": "append", "operationType": "replace", "rows": 1},
        {**base_options, "schema": schema},
        {**base_options, "mode": "overwrite", "rows": 1},
    ]


def test_restore_preserves_fields_of_body_with_embedded_id_and_duplicate_keys(
    spark, store
):
    body = '{"_id": "stale", "x": 1, "annee": "2024", "x": {"y": 1, "y": 2}, "chiffre_affaires": 1.5} '
    store.restore(
        create_df(spark, [("a", GROWTH.name, body)], inputs.SERVED_DOCUMENTS.schema)
    )
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    assert collect_rows(serving.answer(store, GROWTH.name)) == [
        ("a", "2024", 1.5, None, None)
    ]


def test_restored_store_matches_dump(spark, store, odd_data):
    dump_df = inputs.read(spark, odd_data, inputs.SERVED_DOCUMENTS)
    store.restore(dump_df)
    assert_same_rows(
        serving.read_all_kpis(store), serving.read_all_kpis(DumpReader(dump_df))
    )


def test_merge_preserves_ids_and_is_idempotent(spark, store):
    france = {"jour": "2024-05-01", "pays": "France", "chiffre_affaires": 1.0}
    missing_country = {"jour": "2024-05-01"}
    restore(
        spark,
        store,
        [
            ("b", DAILY.name, france),
            ("a", DAILY.name, france),
            ("c", DAILY.name, missing_country),
        ],
    )
    kpi_df = create_df(
        spark,
        [(date(2024, 5, 1), "France", 2.0), (date(2024, 5, 1), "Spain", 3.0)],
        DAILY.table.schema,
    )

    changes_df = publish.merge_kpi(store, DAILY.name, kpi_df, STAMP).select(
        "before._id", "action"
    )
    assert_same_rows(
        changes_df,
        [("a", "updated"), ("b", "deleted"), ("c", "deleted"), (None, "inserted")],
    )
    merged_docs = read_documents_by_id(store, DAILY.name)
    assert len(merged_docs) == 2
    assert merged_docs["a"] == {
        **france,
        "chiffre_affaires": 2.0,
        "last_updated": TIMESTAMP_STRING,
    }

    publish.merge_kpi(store, DAILY.name, kpi_df, STAMP)
    assert read_documents_by_id(store, DAILY.name) == merged_docs


def test_metadata_refresh_preserves_titles_and_unrelated_entries(spark, store):
    other_doc = {"table": "other", "note": {"read": False}}
    titled_docs = [
        (doc_id, "metadata", {"table": DAILY.name, "libelle": doc_id.upper()})
        for doc_id in "ab"
    ]
    restore(
        spark,
        store,
        [
            *titled_docs,
            ("c", "metadata", other_doc),
            ("d", DAILY.name, {"jour": "2024-05-01"}),
        ],
    )
    for _ in range(2):
        publish.refresh_metadata(store)

    stored_docs = read_documents_by_id(store, "metadata")
    assert sorted(document["table"] for document in stored_docs.values()) == sorted(
        [*KPI_COLLECTIONS, "other"]
    )
    assert stored_docs["c"] == other_doc
    metadata_df = serving.answer(store, f"metadata/{DAILY.name}").select(
        "_id", "libelle", "nb_documents", "last_period"
    )
    assert collect_rows(metadata_df) == [("a", "A", 1, "2024-05-01")]
