"""Test BM25 retrieval against a brute-force reference that scores every document."""

from __future__ import annotations

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.corpora import generate_edge_case_corpus, documents, generate_words
from tests.support import assert_same_rows
from tillhouse.llm.search import Bm25Search
from tillhouse.llm.wand import TopKRankings, BM25Saturation, SegmentIndex


def brute_force_search(rows: list, queries: list, k: int) -> list[tuple]:
    def count_terms(text: str | None) -> Counter:
        return Counter(re.findall(r"[^\W_]+", (text or "").lower()))

    docs = [(doc_id, count_terms(text)) for doc_id, text in rows]
    doc_freqs = Counter(term for _, doc_tf in docs for term in doc_tf)
    avg_doc_length = sum(doc_tf.total() for _, doc_tf in docs) / len(docs)

    def score(query_tf: Counter, doc_tf: Counter) -> float:
        norm = 1.2 * (0.25 + 0.75 * doc_tf.total() / avg_doc_length)
        idf = {
            term: math.log1p(
                (len(docs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            for term in query_tf
        }
        return sum(
            count * idf[term] * doc_tf[term] * 2.2 / (doc_tf[term] + norm)
            for term, count in query_tf.items()
        )

    results = []
    for query_id, text in queries:
        query_tf = count_terms(text)
        top_k = sorted(
            (-round(score(query_tf, doc_tf), 6), doc_id)
            for doc_id, doc_tf in docs
            if doc_tf.keys() & query_tf.keys()
        )[:k]
        results += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
        ]
    return results


@pytest.mark.parametrize(
    "search",
    [
        Bm25Search(),
        Bm25Search(3, shard_bytes=60_000, segment_words=3000, query_block_terms=300),
    ],
)
def test_top_k_matches_brute_force(spark, search):
    rows = generate_edge_case_corpus(4)
    rows += [rows[0], *((2000 + n, rows[1][1]) for n in range(15))]
    rng = Random(1)
    queries = [*rows[1::9], (5000, "unheard of"), (5001, None)]
    queries += [(6000 + n, " ".join(generate_words(rng, n))) for n in range(6)]
    queries_df = documents(
        spark, [*queries, queries[0], (None, "w0")]
    ).withColumnRenamed("doc_id", "query_id")
    assert_same_rows(
        search.top_k(documents(spark, [*rows, (None, "w0")]), queries_df),
        brute_force_search(rows, queries, search.k),
    )


def test_selective_query_skips_most_blocks():
    rng = np.random.default_rng(3)
    doc_lengths = rng.integers(20, 60, 6400)
    term_ids = rng.zipf(1.3, doc_lengths.sum()).astype(np.uint64)
    index = SegmentIndex(
        np.arange(6400), doc_lengths, term_ids, BM25Saturation(1.2, 0.75, 40)
    )
    rankings = TopKRankings(
        np.array([1, 2, 150], np.uint64),
        np.array([0.01, 0.05, 4.0]),
        np.array([3]),
        k=3,
    )
    assert index.search(rankings) < 50
    assert set(rankings.ids[0]) <= set(
        np.repeat(np.arange(6400), doc_lengths)[term_ids == 150]
    )


@pytest.mark.parametrize(
    ("rows", "queries"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "...")], [(1, "")])],
)
def test_empty_documents_or_queries_return_no_results(spark, rows, queries):
    queries_df = documents(spark, queries).withColumnRenamed("doc_id", "query_id")
    assert Bm25Search().top_k(documents(spark, rows), queries_df).isEmpty()
