"""Test the corpus queries and pipeline against reference SQL and held-out labels."""

from __future__ import annotations

from random import Random

import duckdb
import pytest

import corpus_pipeline
from tests.support import assert_same_rows, create_df
from tillhouse.llm import queries, queries_sql
from tillhouse.runtime import materialize

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection.sql(sql).fetchall()


@pytest.mark.parametrize(
    "query",
    [queries.similar_document_groups, queries.repeated_bytes, queries.repeated_words],
)
def test_query_matches_reference_sql(spark, small_data, query):
    assert_same_rows(
        query(spark, small_data),
        run_sql(small_data, getattr(queries_sql, query.__name__.upper())),
    )


def test_contamination_flags_exactly_the_documents_containing_benchmark_items(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    sql = "SELECT doc_id, EXISTS (FROM benchmark b WHERE contains(lower(d.text), lower(b.text))) FROM documents d"
    report = queries.benchmark_contamination(spark, data_dir)
    assert_same_rows(report.select("doc_id", "contaminated"), run_sql(data_dir, sql))


def test_language_detection_accuracy_on_held_out_data(spark, large_data):
    docs = queries.read_table(spark, large_data, "documents")
    predictions = queries.document_languages(spark, large_data).join(docs, "doc_id")
    assert (
        predictions.filter("held_out")
        .selectExpr("avg(int(lang_pred = lang))")
        .first()[0]
        > 0.99
    )


def test_toxicity_precision_and_recall_on_held_out_data(spark, large_data):
    scored = queries.toxicity_scores(spark, large_data).join(
        queries.read_table(spark, large_data, "labels"), "doc_id"
    )
    precision, recall, prose_recall = (
        scored.filter("held_out")
        .selectExpr(
            "avg(toxic) FILTER (WHERE predicted = 1)",
            "avg(predicted) FILTER (WHERE toxic = 1)",
            "avg(predicted) FILTER (WHERE toxic = 1 AND quality = 1)",
        )
        .first()
    )
    assert precision > 0.95 and prose_recall > 0.95
    # Some low-quality documents are labelled toxic even though they no longer contain any toxic words.
    assert recall > 0.9


def test_pipeline_applies_each_stage_and_keeps_clean_documents(spark, tmp_path):
    # The documents are synthetic.
    rng = Random(6)

    def random_text(n_words: int) -> str:
        return " ".join("".join(rng.choices("aeiklmnost", k=5)) for _ in range(n_words))

    clean = random_text(200)
    passage = random_text(20)
    item = random_text(20)
    unique = random_text(40)
    texts = [
        clean,
        clean,
        f"{clean} more",
        f"{passage}\n{random_text(40)}",
        f"{passage} {unique}",
        passage,
        f"{random_text(30)} {item}",
    ]
    texts += ["12345", "", None]
    rows = [
        (doc_id, text, None if doc_id == 4 else "xx", None, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    docs = create_df(
        spark, [*rows, rows[0], (None, random_text(30), "xx", "a", 0)], DOCUMENT_SCHEMA
    ).selectExpr("*", "1 AS score")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    create_df(spark, [(1, item)], "item_id BIGINT, text STRING").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    expected_ids_by_stage = [
        [0, 0, 1, 2, 3, 4, 5, 6, None],
        [0, 3, 4, 5, 6],
        [0, 3, 4, 6],
        [0, 3, 4],
    ]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == create_df(spark, [], DOCUMENT_SCHEMA).dtypes
        assert_same_rows(docs.select("doc_id"), zip(expected_ids))
    assert_same_rows(
        docs, [rows[0], rows[3], (4, f" {unique}", None, None, len(unique) + 1)]
    )
    assert_same_rows(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct(),
        zip(expected_ids_by_stage[-1]),
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_df(spark, [], "item_id BIGINT, text STRING").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_language_filter_keeps_prose_when_corpus_has_no_labels(spark, caplog):
    # The documents are synthetic.
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate(["plain words", "語", "12", "", None])
    ]
    assert_same_rows(
        corpus_pipeline.keep_known_languages(
            spark, create_df(spark, rows, DOCUMENT_SCHEMA), ""
        ),
        rows[:2],
    )
    assert "no language was learned" in caplog.text
