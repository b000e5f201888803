"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.corpora import generate_edge_case_corpus, documents
from tests.support import NO_BROADCAST, assert_same_rows
from tillhouse.llm.jaccard import JaccardJoin
from tillhouse.llm.prefixes import PrefixScheme
from tillhouse.runtime import session_settings

SMALL_PARTITION_OPTIONS = {
    "class_levels": (1, 4),
    "block_bytes": 30_000,
    "tile_tokens": 1500,
}


def build_shingle_sets(rows: list, shingle_words: int) -> dict[int, frozenset]:
    words_by_id = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in rows
    }
    return {
        doc_id: frozenset(
            tuple(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, bool(words)))
        )
        for doc_id, words in words_by_id.items()
    }


def brute_force_similar_pairs(
    shingle_sets: dict[int, frozenset], threshold: float
) -> list[tuple[int, int, float]]:
    pairs = combinations(
        sorted(doc_id for doc_id in shingle_sets if shingle_sets[doc_id]), 2
    )
    similarities = (
        (
            a,
            b,
            Fraction(
                len(shingle_sets[a] & shingle_sets[b]),
                len(shingle_sets[a] | shingle_sets[b]),
            ),
        )
        for a, b in pairs
    )
    return [
        (a, b, float(similarity))
        for a, b, similarity in similarities
        if similarity >= Fraction(str(threshold))
    ]


@pytest.mark.parametrize("class_levels", [(), (2,), (1, 3), (1, 2, 4)])
@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
def test_sets_at_similarity_threshold_share_a_signature(class_levels, threshold):
    scheme = PrefixScheme(threshold, class_levels)
    rng = np.random.default_rng(1)
    for _ in range(300):
        union_size = int(rng.integers(1, 300))
        tokens = np.sort(rng.integers(0, 2**64, union_size, dtype=np.uint64))
        levels = rng.integers(rng.integers(1, 6), 7, union_size)
        # Worst case: the two sets differ in the leading tokens of the prefix.
        differing_indices = np.argsort(levels, kind="stable")[
            : int(union_size * (1 - threshold))
        ]
        missing_indices = np.split(
            rng.permutation(differing_indices),
            [rng.integers(len(differing_indices) + 1)],
        )
        smaller, larger = sorted(
            (np.delete(np.arange(union_size), indices) for indices in missing_indices),
            key=len,
        )
        index_signatures = set(
            scheme.index_signatures(tokens[smaller], levels[smaller])
        )
        assert index_signatures & set(
            scheme.probe_signatures(tokens[larger], levels[larger])
        )
        assert index_signatures <= set(
            scheme.probe_signatures(tokens[smaller], levels[smaller])
        )


def test_signature_count_is_linear_for_long_text_of_frequent_tokens():
    tokens = np.sort(
        np.random.default_rng(2).integers(0, 2**64, 50_000, dtype=np.uint64)
    )
    signatures = PrefixScheme(Fraction(4, 5), (6, 12)).probe_signatures(
        tokens, np.full(len(tokens), 20)
    )
    assert len(signatures) < 3 * len(tokens)


@pytest.mark.parametrize(
    "join", [JaccardJoin(3, 0.9), JaccardJoin(**SMALL_PARTITION_OPTIONS)]
)
def test_connected_components_match_brute_force(spark, join):
    rows = generate_edge_case_corpus(join.shingle_words)
    shingle_sets = build_shingle_sets(rows, join.shingle_words)
    component_by_id = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b, _ in brute_force_similar_pairs(shingle_sets, join.threshold):
        low, high = sorted((component_by_id[a], component_by_id[b]))
        component_by_id = {
            doc_id: low if label == high else label
            for doc_id, label in component_by_id.items()
        }

    edge_case_rows = [*rows, *Random(0).sample(rows, 5), (None, rows[0][1])]
    with session_settings(spark, NO_BROADCAST):
        components_df = join.components(documents(spark, edge_case_rows))
    assert_same_rows(
        components_df,
        [
            (doc_id, len(shingle_sets[doc_id]), component_by_id[doc_id])
            for doc_id in shingle_sets
        ],
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = generate_edge_case_corpus(7)
    shingle_sets = build_shingle_sets(rows, 2)
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(shingle_sets.items(), reverse=True)
        if shingles
    }

    links_df, members_df = JaccardJoin(2, 0.7, **SMALL_PARTITION_OPTIONS).pairs(
        documents(spark, rows)
    )

    assert_same_rows(
        links_df,
        brute_force_similar_pairs(
            {doc_id: shingles for shingles, doc_id in canonical_ids.items()}, 0.7
        ),
    )
    assert_same_rows(
        members_df,
        [
            (doc_id, len(shingles), canonical_ids.get(shingles, doc_id))
            for doc_id, shingles in shingle_sets.items()
        ],
    )


def test_deduplicate_keeps_one_full_row_per_cluster_with_inclusive_threshold(spark):
    rows = [
        (3, "a b c d e"),
        (1, "A B C D"),
        (1, "A B C D"),
        (2, "a b c x"),
        (4, None),
        (5, None),
    ]
    docs = documents(spark, rows)
    deduped_df = JaccardJoin(1, 0.8).deduplicate(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(deduped_df, docs.filter("doc_id != 3").distinct())


def test_deduplicate_keeps_compared_text_for_duplicate_ids(spark):
    docs = documents(
        spark, [(1, None), (1, "x y z"), (1, "a b c"), (2, "x y z")]
    ).coalesce(1)
    assert_same_rows(
        JaccardJoin().deduplicate(docs).select("doc_id", "text"),
        [(1, "a b c"), (2, "x y z")],
    )


def test_link_counts_match_brute_force(spark):
    rows = generate_edge_case_corpus(8)
    expected_counts = Counter(
        doc_id
        for *pair, _ in brute_force_similar_pairs(build_shingle_sets(rows, 5), 0.8)
        for doc_id in pair
    )
    counts_df = JaccardJoin().link_counts(documents(spark, rows))
    assert_same_rows(
        counts_df.select("doc_id", "n_links"),
        [(doc_id, expected_counts[doc_id]) for doc_id, _ in rows],
    )


def test_empty_input_has_no_components(spark):
    assert JaccardJoin().components(documents(spark, [])).isEmpty()
