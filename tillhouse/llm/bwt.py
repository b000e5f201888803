"""Longest common prefix (LCP) array construction from a shard's Burrows-Wheeler transform (BWT).

Implements Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array
based on the Burrows-Wheeler transform" (2013), stopping early at a threshold. The text is treated as
cyclic, so it needs no sentinel and may contain any byte.
"""

from __future__ import annotations

import numpy as np

from tillhouse.llm import arrays


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions, sorted by at least the first ``depth`` bytes of each suffix.

    Each round packs the ranks of as many consecutive prefixes as fit into one 64-bit sort key.
    """
    ranks = data.astype(np.uint64)
    rank_bits = 8
    sorted_bytes = 1
    while True:
        num_prefixes = min(64 // rank_bits, -(-depth // sorted_bytes))
        keys = ranks.copy()
        for i in range(1, num_prefixes):
            keys <<= rank_bits
            keys |= np.roll(ranks, -i * sorted_bytes)
        order = np.argsort(keys)
        sorted_bytes *= num_prefixes
        if sorted_bytes >= depth:
            return order
        dense_ranks = np.cumsum(arrays.mark_run_starts(keys[order]), dtype=np.uint64)
        ranks[order] = dense_ranks
        rank_bits = int(dense_ranks[-1]).bit_length()


class _BackwardSearch:
    """BWT backward search: maps a string's suffix array interval to those of its one-byte left extensions."""

    def __init__(self, bwt: np.ndarray):
        is_run_start = arrays.mark_run_starts(bwt)
        self._run_at = np.cumsum(is_run_start, dtype=np.int32) - 1
        self._starts = np.flatnonzero(is_run_start).astype(np.int32)
        self._ends = np.append(self._starts[1:], np.int32(len(bwt)))
        symbols = bwt[self._starts]
        order = np.argsort(symbols, kind="stable")
        self._shifts = np.empty_like(self._starts)
        self._shifts[order] = (
            arrays.lengths_to_offsets((self._ends - self._starts)[order])[:-1]
            - self._starts[order]
        )
        repeat_indices = np.flatnonzero(~arrays.mark_run_starts(symbols[order]))
        self._previous_end = np.zeros_like(self._starts)
        self._previous_end[order[repeat_indices]] = self._ends[
            order[repeat_indices - 1]
        ]
        self._next_start = np.full_like(self._starts, len(bwt))
        self._next_start[order[repeat_indices - 1]] = self._starts[
            order[repeat_indices]
        ]

    def extend(
        self, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all left extensions of the given disjoint intervals, in sorted order.

        The first and last run of a byte within an interval give the bounds of its extension. The
        extensions are also disjoint, so sorting the lower and upper bounds separately pairs them correctly.
        """
        first_runs = self._run_at[lows]
        run_counts = self._run_at[highs - 1] - first_runs + 1
        runs = arrays.concat_ranges(first_runs, run_counts)
        lows = np.repeat(lows, run_counts)
        highs = np.repeat(highs, run_counts)
        shifts = self._shifts[runs]
        new_lows = (np.maximum(lows, self._starts[runs]) + shifts)[
            self._previous_end[runs] <= lows
        ]
        new_highs = (np.minimum(highs, self._ends[runs]) + shifts)[
            self._next_start[runs] >= highs
        ]
        return np.sort(new_lows), np.sort(new_highs)


def build_lcp_array(bwt: np.ndarray, threshold: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix with its predecessor, capped at ``threshold``.

    Intervals are extended breadth first. If the interval of a string of ``length + 1`` bytes is the first
    to end at an index, the LCP value there is ``length``. All other intervals can be pruned.
    """
    size = len(bwt)
    lcp = np.full(size + 1, threshold, np.min_scalar_type(threshold))
    lcp[[0, size]] = 0
    search = _BackwardSearch(bwt)
    lows = np.array([0], np.int32)
    highs = np.array([size], np.int32)
    for length in range(threshold):
        lows, highs = search.extend(lows, highs)
        is_unset = lcp[highs] == threshold
        lows, highs = lows[is_unset], highs[is_unset]
        lcp[highs] = length
    return lcp[:size]


def min_label_by_substring(
    data: np.ndarray, labels: np.ndarray, length: int
) -> np.ndarray:
    """For each position, return the minimum label among positions that start with the same ``length`` bytes."""
    suffix_array = build_suffix_array(data, length)
    group_starts = np.flatnonzero(
        build_lcp_array(data[suffix_array - 1], length) < length
    )
    min_labels = np.empty_like(labels)
    min_labels[suffix_array] = np.repeat(
        np.minimum.reduceat(labels[suffix_array], group_starts),
        np.diff(group_starts, append=len(data)),
    )
    return min_labels
