"""Tests that tokenization and packing preserve every token and that local search reduces the bin count."""

from __future__ import annotations

import math
import os
from collections import Counter
from itertools import combinations, permutations
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import generate_edge_case_corpus, documents
from tests.support import assert_same_rows, create_df
from tillhouse.llm import bins, packing
from tillhouse.llm.queries import default_tokenizer
from tillhouse.llm.tokenizing import TextEncoder

FRAGMENTS = [
    *" \n\t\r\xa0\x85\u2003\u3000\x1c'é語1.",
    "  ",
    "\n\n",
    "'s",
    "word",
    "à",
    "😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request) -> tuple[TextEncoder, Tokenizer]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=20,
    )
)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, counts = encoder.encode(pa.array(texts, pa.string()), 2)
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    assert [
        text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == expected


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=25))
def test_local_search_preserves_lengths_and_reaches_local_optimum(lengths):
    initial_bins = bins.best_fit_decreasing(lengths, 30)
    refined_bins = bins.refine_bins(initial_bins, 30)
    assert sorted(sum(refined_bins, [])) == sorted(lengths)
    assert len(refined_bins) <= len(initial_bins) and all(
        0 < sum(bin_items) <= 30 for bin_items in refined_bins
    )
    for target, source in permutations(refined_bins, 2):
        target_sums, source_sums = (
            [
                sum(subset)
                for size in range(3)
                for subset in combinations(bin_items, size)
            ]
            for bin_items in (target, source)
        )
        assert sum(target) < sum(source) or not any(
            0 < b - a <= 30 - sum(target) for a in target_sums for b in source_sums
        )


def test_local_search_uses_fewer_bins_than_best_fit_decreasing():
    rng = Random(5)
    lengths = [rng.randrange(250, 500) for _ in range(3000)]
    initial_bins = bins.best_fit_decreasing(lengths, 1024)
    assert len(bins.refine_bins(initial_bins, 1024)) < 0.97 * len(initial_bins)


def test_documents_round_trip_through_packed_sequences(spark):
    rows = generate_edge_case_corpus(3)
    rows += [rows[0], (None, "no id")]
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, end in enumerate(range(len(ids) % 64 or 64, len(ids) + 1, 64)):
            expected[
                doc_id, piece, max(end - 64, 0), tuple(ids[max(end - 64, 0) : end])
            ] += 1

    packed_df = packing.pack(
        packing.tokenize(documents(spark, rows), default_tokenizer(), 2, 64),
        64,
        shard_pieces=40,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in packing.build_sequences(packed_df).collect()
    }

    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            tuple(sequences[row.sequence_id][row.offset : row.offset + row.length]),
        )
        for row in packed_df.collect()
    )
    assert actual == expected
    assert max(map(len, sequences.values())) == 64
    assert sum(map(len, sequences.values())) == sum(
        len(key[-1]) * count for key, count in expected.items()
    )


def test_sharded_packing_is_near_optimal_and_independent_of_partitioning(spark):
    columns = [
        "id AS doc_id",
        "0 AS piece",
        "1 + pmod(hash(id), 700) AS length",
        "'x' AS offset",
    ]
    pieces_df = spark.range(20_000).selectExpr(*columns)
    first_df, second_df = (
        packing.pack(pieces_df.repartition(num_partitions), 1024, shard_pieces=2000)
        for num_partitions in (1, 7)
    )
    assert_same_rows(first_df, second_df)
    num_sequences, num_tokens = first_df.selectExpr(
        "count(DISTINCT sequence_id)", "sum(length)"
    ).first()
    assert num_sequences <= 1.003 * math.ceil(num_tokens / 1024)


def test_pack_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert packing.pack(
        packing.tokenize(documents(spark, []), default_tokenizer(), 2, 8), 8
    ).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack(
            create_df(
                spark,
                [(1, 0, 9), (2, 0, None), (3, 0, 8)],
                "doc_id BIGINT, piece INT, length INT",
            ),
            8,
        )
