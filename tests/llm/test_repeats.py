"""Test byte-level and word-level substring deduplication against a brute-force reference."""

from __future__ import annotations

import os
import re
from math import inf

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import generate_edge_case_corpus, documents
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    get_executed_plan,
    collect_rows,
)
from tillhouse.llm import bwt
from tillhouse.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_words
from tillhouse.llm.suffix_dedup import ShardingConfig, remove_repeated_bytes
from tillhouse.runtime import session_settings


def add_edge_case_ids(rows: list) -> list:
    """Append a duplicate row, a duplicate ID with different text, and rows with null IDs."""
    longest = sorted((row for row in rows if row[1]), key=lambda row: len(row[1]))[-8:]
    return [
        *rows,
        longest[0],
        (longest[1][0], longest[2][1]),
        (None, longest[3][1]),
        (None, None),
    ]


def compute_removal_masks(
    sequences: list[tuple[int | None, bytes | tuple]], length: int
) -> list[list[bool]]:
    ranked = [
        (inf if doc_id is None else doc_id, tokens) for doc_id, tokens in sequences
    ]
    min_ranks: dict = {}
    for rank, tokens in ranked:
        for start in range(len(tokens) - length + 1):
            min_ranks[tokens[start : start + length]] = min(
                rank, min_ranks.get(tokens[start : start + length], inf)
            )
    masks = [[False] * len(tokens) for _, tokens in ranked]
    for (rank, tokens), mask in zip(ranked, masks):
        for start in range(len(tokens) - length + 1):
            if min_ranks[tokens[start : start + length]] < rank:
                mask[start : start + length] = [True] * length
    return masks


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 97, 98, 255]), min_size=1, max_size=80).map(bytes),
    st.integers(1, 30),
)
def test_lcp_array_matches_brute_force_up_to_threshold(text, threshold):
    data = np.frombuffer(text, np.uint8)
    suffix_array = bwt.build_suffix_array(data, threshold)
    prefixes = [
        (text * (threshold + 1))[start : start + threshold] for start in suffix_array
    ]
    assert prefixes == sorted(prefixes)
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]
    assert bwt.build_lcp_array(data[suffix_array - 1], threshold).tolist() == expected


@pytest.mark.parametrize(
    ("length", "sharding"),
    [
        (50, ShardingConfig()),
        (50, ShardingConfig(20_000, 5_000, rare_level=2, common_level=4)),
        (7, ShardingConfig(50_000, 5_000, 3, 7)),
    ],
)
def test_byte_dedup_matches_brute_force(spark, length, sharding):
    rows = add_edge_case_ids(generate_edge_case_corpus(length))
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (
            doc_id,
            len(text),
            bytes(byte for byte, is_removed in zip(text, mask) if not is_removed),
            [match.span() for match in re.finditer(b"\x01+", bytes(mask))],
        )
        for (doc_id, text), mask in zip(texts, compute_removal_masks(texts, length))
    ]
    with session_settings(spark, NO_BROADCAST):
        result = remove_repeated_bytes(
            documents(spark, rows), length, sharding=sharding
        ).collect()
    assert_same_rows(
        [(*row[:2], bytes(row.kept), list(map(tuple, row.spans))) for row in result],
        expected,
    )


def test_byte_dedup_drops_partial_characters_and_passes_through_requested_columns(
    spark,
):
    docs = documents(spark, [(1, "same start é"), (2, "same start è end")])
    result = remove_repeated_bytes(
        docs, 5, whole_characters=True, carry=["block", "kept"]
    )
    assert_same_rows(
        result.selectExpr("block", "string(kept)"),
        [("extra", "same start é"), ("extra", " end")],
    )


def test_whole_character_removal_does_not_corrupt_remaining_text(spark):
    # In UTF-8, é and ĩ share their last byte with ©, and è shares its first with é. Leftover bytes of é and è would form a spurious è.
    docs = documents(
        spark, [(1, "© shared é"), (2, "aé shared èb"), (3, "\ufffd ĩ shared 語")]
    )
    result = remove_repeated_bytes(docs, 5, whole_characters=True).filter("doc_id > 1")
    assert_same_rows(result.selectExpr("string(kept)"), [("ab",), ("\ufffd 語",)])


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize(
    ("window", "block_bytes"),
    [(13, 2**22), (13, 10_000), (1, 50_000), (6, 50_000), (30, 50_000)],
)
def test_word_dedup_matches_brute_force(spark, window, block_bytes):
    rows = add_edge_case_ids(generate_edge_case_corpus(window))
    texts = [(doc_id, tuple((text or "").encode().split())) for doc_id, text in rows]
    expected = [
        (
            doc_id,
            [word for word, is_removed in zip(words, mask) if not is_removed],
            len(words),
            sum(mask),
        )
        for (doc_id, words), mask in zip(texts, compute_removal_masks(texts, window))
    ]
    result = remove_repeated_words(
        documents(spark, rows), window, block_bytes=block_bytes
    ).collect()
    assert_same_rows(
        [
            (row.doc_id, row.text.encode().split(), row.n_words, row.n_removed)
            for row in result
        ],
        expected,
    )


def test_word_dedup_finds_window_length_duplicate_at_every_offset_pair(spark):
    def make_row(doc_id: int, offset: int, case: int) -> tuple[int, str]:
        unique = [f"own{doc_id}.{n}" for n in range(offset)]
        shared = [f"shared{case}.{n}" for n in range(13)]
        return doc_id, " ".join(unique + shared)

    rows = [
        row
        for case in range(49)
        for row in (
            make_row(2 * case, case // 7, case),
            make_row(2 * case + 1, case % 7, case),
        )
    ]
    result = remove_repeated_words(documents(spark, rows), block_bytes=5000)
    assert_same_rows(
        result.select("doc_id", "n_removed"),
        [(doc_id, 13 * (doc_id % 2)) for doc_id, _ in rows],
    )


def test_word_dedup_preserves_whitespace_outside_removed_spans(spark):
    result = remove_repeated_words(
        documents(spark, [(1, "a b c"), (2, "x\n\na  b\tc\ny ")]), 3
    ).filter("doc_id = 2")
    assert collect_rows(result.selectExpr("text", "spans.start", "spans.end")) == [
        ("x\n\n\ny ", [3], [9])
    ]


def test_word_dedup_reuses_text_shuffle_across_all_three_passes(spark, small_data):
    plan = get_executed_plan(
        remove_repeated_words(spark.read.parquet(f"{small_data}/documents.parquet"))
    )
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_dedup_handles_empty_input_and_null_text(spark, remove, rows):
    assert len(remove(documents(spark, rows)).collect()) == len(rows)
