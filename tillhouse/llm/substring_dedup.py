"""Word-level substring deduplication using difference-cover anchors.

A difference cover is a set of residues modulo a period such that any two positions can be shifted into
it by a common offset smaller than the period. Two identical word windows therefore contain a shorter
n-gram, the anchor, that starts at a cover position in both documents. Only anchors are hashed across
the corpus. Anchors shared between documents are expanded left and right into the windows that contain
them, and these candidate windows are compared by grouping rather than pairwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm import arrays
from tillhouse.llm.census import (
    BLOCK_BYTES,
    FREQUENCY_LEVELS,
    Block,
    BlockedCorpus,
    KeyAggregation,
    count_cross_document_occurrences,
)
from tillhouse.llm.text import SPANS_TYPE, WordSpans

# Perfect difference sets (the sparsest possible covers), keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
}


def remove_repeated_words(
    docs: DataFrame,
    window: int = 13,
    *,
    carry: Sequence[str] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every ``window``-word sequence that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against
    the original input, and are considered equal if both a 64-bit hash and a second hash's bucket match.

    Returns one row per input row: ``doc_id``, the remaining ``text`` with its original spacing,
    ``n_words``, ``n_removed``, the removed ``spans`` as byte offsets into the original text, and the
    passthrough columns in ``carry``. Other columns are ignored. Null text is treated as empty, and text
    shorter than the window is unchanged. Rows with the same id are not deduplicated against each other;
    null ids sort last.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    search = _AnchorSearch(
        window,
        max(period for period in DIFFERENCE_COVERS if period <= (window + 1) // 2),
    )
    corpus = BlockedCorpus(docs, block_bytes, carry)
    anchor_levels = corpus.ask(FREQUENCY_LEVELS, search.count_anchors)
    occurs_earlier = corpus.ask(
        _OCCURS_IN_EARLIER_DOC, search.claim_windows, anchor_levels
    )
    schema = f"text STRING, n_words BIGINT, n_removed BIGINT, spans {SPANS_TYPE}"
    return corpus.per_document(
        corpus.map, search.remove, schema, anchor_levels, occurs_earlier
    )


def _occurs_in_earlier_doc(
    key: np.ndarray, fingerprint: np.ndarray, doc_id: np.ndarray
) -> np.ndarray:
    windows = arrays.Groups(fingerprint ^ key)
    return windows.spread(windows.reduce(np.minimum, doc_id)) < doc_id


_OCCURS_IN_EARLIER_DOC = KeyAggregation(
    {"fingerprint": "u8", "doc_id": "i8"}, _occurs_in_earlier_doc, "?"
)


@dataclass(frozen=True)
class _AnchorSearch:
    """The three deduplication passes over a block. Positions are word indices within the block."""

    window: int
    period: int

    def count_anchors(self, block: Block) -> tuple[np.ndarray, dict]:
        words = block.texts.words()
        positions, anchors = self._anchors(words)
        return anchors.keys, {
            "count": count_cross_document_occurrences(
                anchors, arrays.find_segment_ids(words.offsets, positions)
            )
        }

    def claim_windows(
        self, block: Block, anchor_levels: np.ndarray
    ) -> tuple[np.ndarray, dict]:
        words = block.texts.words()
        positions, windows = self._extensions(words, anchor_levels)
        first_positions = windows.reduce(np.minimum, positions)
        return windows.keys, {
            "fingerprint": words.phrase_hashes(first_positions, self.window, seed=1),
            "doc_id": block.ids[
                arrays.find_segment_ids(words.offsets, first_positions)
            ],
        }

    def remove(
        self, block: Block, anchor_levels: np.ndarray, occurs_earlier: np.ndarray
    ) -> dict:
        words = block.texts.words()
        positions, windows = self._extensions(words, anchor_levels)
        doc_ids = block.ids[arrays.find_segment_ids(words.offsets, positions)]
        duplicate_starts = positions[
            windows.spread(occurs_earlier)
            | (windows.spread(windows.reduce(np.minimum, doc_ids)) < doc_ids)
        ]
        row_ids = arrays.find_segment_ids(words.offsets, duplicate_starts)
        is_span_start = arrays.mark_run_starts(row_ids)
        is_span_start[1:] |= np.diff(duplicate_starts) > self.window
        starts = duplicate_starts[is_span_start]
        ends = duplicate_starts[np.roll(is_span_start, -1)] + self.window
        n_removed = np.zeros(len(block.ids), np.int64)
        np.add.at(n_removed, row_ids[is_span_start], ends - starts)
        deduplicated, spans = block.texts.cut(
            words.starts[starts], words.ends[ends - 1]
        )
        return {
            "text": deduplicated.view(pa.string()),
            "n_words": words.counts,
            "n_removed": n_removed,
            "spans": spans,
        }

    def _anchors(self, words: WordSpans) -> tuple[np.ndarray, arrays.Groups]:
        anchor_length = self.window - self.period + 1
        ngram_counts = np.where(
            words.counts >= self.window, words.counts - anchor_length + 1, 0
        )
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        positions = arrays.concat_ranges(words.offsets[:-1], ngram_counts)[
            in_cover[arrays.concat_ranges(0, ngram_counts) % self.period]
        ]
        return positions, arrays.Groups(words.phrase_hashes(positions, anchor_length))

    def _extensions(
        self, words: WordSpans, anchor_levels: np.ndarray
    ) -> tuple[np.ndarray, arrays.Groups]:
        """Return the candidate windows: those containing an anchor that may occur in another document."""
        positions, anchors = self._anchors(words)
        shared_positions = positions[anchors.spread(anchor_levels) > 0]
        row_ids = arrays.find_segment_ids(words.offsets, shared_positions)
        leftmost = np.maximum(
            shared_positions - self.period + 1, words.offsets[row_ids]
        )
        rightmost = np.minimum(
            shared_positions, words.offsets[row_ids + 1] - self.window
        )
        starts, ends = arrays.merge_spans(leftmost, rightmost + 1)
        window_starts = arrays.concat_ranges(starts, ends - starts)
        return window_starts, arrays.Groups(
            words.phrase_hashes(window_starts, self.window)
        )
