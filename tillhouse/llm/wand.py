"""Inverted index over one shard segment, with top-k search using block-max WAND.

Based on Ding and Suel, "Faster top-k document retrieval using block-max indexes" (2011), with blocks aligned
to document numbers. Each query scans the documents in order, using its current k-th best score as a
threshold. The next pivot is the first document at which the sum of the per-term upper bounds reaches that
threshold. Only the pivot's block is scored, which may raise the threshold; all other blocks are skipped.

Long posting lists use their per-block maximum as the upper bound. Short lists would have about one posting
per block, so their exact scores are used instead. Queries are processed in batches, so that scoring a
block takes a single matrix multiplication.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tillhouse.llm import arrays

# Round scores before comparing them, so that identical texts tie regardless of summation order.
SCORE_DECIMALS = 6

_DOCS_PER_BLOCK = 32
_LONG_POSTING_LIST_RATIO = 1 / 16
_QUERY_BATCH_SIZE = 512
_SCORE_TOLERANCE = 10.0**-SCORE_DECIMALS


@dataclass(frozen=True)
class BM25Saturation:
    """BM25 term frequency saturation with document length normalization."""

    k1: float
    b: float
    mean_length: float

    def impacts(self, term_freqs: np.ndarray, doc_lengths: np.ndarray) -> np.ndarray:
        return (
            term_freqs
            * (self.k1 + 1)
            / (
                term_freqs
                + self.k1 * (1 - self.b + self.b * doc_lengths / self.mean_length)
            )
        )


class TopKRankings:
    """Weighted queries and their running top-k documents, ordered by descending score, then ascending id."""

    def __init__(
        self, terms: np.ndarray, weights: np.ndarray, query_lengths: np.ndarray, k: int
    ):
        self.vocabulary, self.terms = np.unique(terms, return_inverse=True)
        self.weights = weights
        self.offsets = arrays.lengths_to_offsets(query_lengths)
        self.scores = np.zeros((len(query_lengths), k))
        self.ids = np.zeros((len(query_lengths), k), np.int64)

    def admit(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidate documents into the top-k of the given queries. ``scores`` has one row per query."""
        can_improve = scores.max(axis=1) + _SCORE_TOLERANCE >= self.scores[queries, -1]
        queries = queries[can_improve]
        scores = scores[can_improve]
        rounded = np.where(
            scores > 0, np.maximum(scores.round(SCORE_DECIMALS), _SCORE_TOLERANCE), 0
        )
        all_scores = np.hstack([self.scores[queries], rounded])
        all_ids = np.hstack([self.ids[queries], np.broadcast_to(ids, scores.shape)])
        top_k = np.lexsort((all_ids, -all_scores))[:, : self.scores.shape[1]]
        self.scores[queries] = np.take_along_axis(all_scores, top_k, axis=1)
        self.ids[queries] = np.take_along_axis(all_ids, top_k, axis=1)


class SegmentIndex:
    """Inverted index built from document ids, document lengths and concatenated token hashes."""

    def __init__(
        self,
        ids: np.ndarray,
        lengths: np.ndarray,
        token_hashes: np.ndarray,
        saturation: BM25Saturation,
    ):
        by_term = arrays.Groups(token_hashes)
        self._vocabulary = by_term.keys
        posting_keys = by_term.spread(
            np.arange(len(by_term.keys)) * len(ids)
        ) + arrays.lengths_to_segment_ids(lengths)
        postings, term_freqs = arrays.value_counts(posting_keys)
        terms, docs = np.divmod(postings, len(ids))
        self._impacts = saturation.impacts(term_freqs, lengths[docs])
        self._sizes = np.bincount(terms, minlength=len(self._vocabulary))
        self._starts = arrays.lengths_to_offsets(self._sizes)

        # Sort documents by most frequent term, then length: blocks of similar documents have tighter bounds.
        top_terms = np.zeros(len(ids), np.int64)
        np.maximum.at(top_terms, docs, term_freqs << 32 | terms)
        order = np.lexsort((lengths, top_terms & 0xFFFFFFFF))
        self._ids = ids[order]
        self._docs = np.argsort(order)[docs]

        long_terms = np.flatnonzero(
            self._sizes > max(len(ids) * _LONG_POSTING_LIST_RATIO, 2)
        )
        self._column_of = np.full(len(self._vocabulary), -1)
        self._column_of[long_terms] = np.arange(len(long_terms))
        posting_idx = arrays.concat_ranges(
            self._starts[long_terms], self._sizes[long_terms]
        )
        self._long_lists = np.zeros((len(ids), len(long_terms)))
        self._long_lists[
            self._docs[posting_idx], self._column_of[terms[posting_idx]]
        ] = self._impacts[posting_idx]
        self._block_starts = np.arange(0, len(ids), _DOCS_PER_BLOCK)
        self._block_maxima = np.maximum.reduceat(self._long_lists, self._block_starts)

    def search(self, rankings: TopKRankings) -> int:
        """Update the rankings with this segment's documents and return the number of (query, block) pairs scored."""
        segment_term_ids = np.full(len(rankings.vocabulary), -1)
        found, positions = arrays.find_in_sorted(self._vocabulary, rankings.vocabulary)
        segment_term_ids[found] = positions
        queries = np.arange(len(rankings.scores))
        batches = np.split(queries, queries[_QUERY_BATCH_SIZE::_QUERY_BATCH_SIZE])
        return sum(
            self._advance(
                rankings, batch, *self._open_lists(rankings, batch, segment_term_ids)
            )
            for batch in batches
        )

    def _open_lists(
        self, rankings: TopKRankings, queries: np.ndarray, segment_term_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's weights for the long posting lists and its per-document scores from the short ones."""
        long_weights = np.zeros((len(queries), self._long_lists.shape[1]))
        short_scores = np.empty((len(queries), len(self._ids)))
        for row, (start, end) in enumerate(
            pairwise(rankings.offsets[queries[0] : queries[-1] + 2])
        ):
            terms = segment_term_ids[rankings.terms[start:end]]
            terms, weights = terms[terms >= 0], rankings.weights[start:end][terms >= 0]
            is_long = self._column_of[terms] >= 0
            long_weights[row, self._column_of[terms[is_long]]] = weights[is_long]
            sizes = self._sizes[terms[~is_long]]
            posting_idx = arrays.concat_ranges(self._starts[terms[~is_long]], sizes)
            weighted_impacts = self._impacts[posting_idx] * np.repeat(
                weights[~is_long], sizes
            )
            short_scores[row] = np.bincount(
                self._docs[posting_idx], weighted_impacts, len(self._ids)
            )
        return long_weights, short_scores

    def _advance(
        self,
        rankings: TopKRankings,
        queries: np.ndarray,
        long_weights: np.ndarray,
        short_scores: np.ndarray,
    ) -> int:
        """Scan the blocks in order, scoring each one only for the queries that have a pivot in it."""
        bounds = (
            np.maximum.reduceat(short_scores, self._block_starts, axis=1)
            + long_weights @ self._block_maxima.T
        )
        num_scored = 0
        for start, bound in zip(self._block_starts, bounds.T):
            with_pivot = np.flatnonzero(
                (bound > 0) & (bound + _SCORE_TOLERANCE >= rankings.scores[queries, -1])
            )
            if len(with_pivot):
                block = slice(start, start + _DOCS_PER_BLOCK)
                scores = (
                    short_scores[with_pivot, block]
                    + long_weights[with_pivot] @ self._long_lists[block].T
                )
                rankings.admit(queries[with_pivot], scores, self._ids[block])
                num_scored += len(with_pivot)
        return num_scored
