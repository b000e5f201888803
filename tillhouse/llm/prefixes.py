"""Prefix filtering with token-combination signatures: any two similar sets share at least one signature.

Based on Wang, Xiao, Qin, Wang, Zhang and Ishikawa, "Local similarity search for unstructured text" (2016).
Tokens are assigned to classes by corpus frequency. Each class 1 token is a signature on its own.
Class k tokens are hash-partitioned into groups, and each k-token combination within a group is a signature.

Two sets that share no signature within a group of n tokens differ in at least n - k + 1 of them. Each
prefix follows a global token order and is extended until these differences add up to more than the
similarity threshold allows.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np

from tillhouse.llm import arrays


@dataclass(frozen=True)
class PrefixScheme:
    """Generates signatures for a Jaccard threshold.

    ``class_levels`` holds the maximum frequency level of classes 1, 2, and so on. The methods take a
    set's token hashes in ascending order, along with each token's frequency level.
    """

    threshold: Fraction
    class_levels: tuple[int, ...]

    def index_signatures(self, tokens: np.ndarray, levels: np.ndarray) -> np.ndarray:
        """Return the subset of probe signatures to index, so similar sets of equal or larger size can find this set."""
        min_overlap = ceil(2 * self.threshold / (1 + self.threshold) * len(tokens))
        return self._signatures(tokens, levels, min_overlap, self._band(len(tokens)))

    def probe_signatures(self, tokens: np.ndarray, levels: np.ndarray) -> np.ndarray:
        """Return the signatures used to look up every similar set of equal or smaller size."""
        min_overlap = ceil(self.threshold * len(tokens))
        bands = range(self._band(min_overlap), self._band(len(tokens)) + 1)
        signatures = np.concatenate(
            [self._signatures(tokens, levels, min_overlap, band) for band in bands]
        )
        return arrays.value_counts(signatures)[0]

    def _band(self, size: int) -> int:
        """Return the size band for a set of ``size`` tokens.

        Band b uses ``2**(b - 1)`` groups per class, the most that still allow a complete prefix. Groups
        therefore stay small regardless of set size, which keeps the number of combinations linear in it.
        Band 0 is for sets too small to use combinations.
        """
        overhead_per_group = sum(range(len(self.class_levels) + 1))
        return (
            ((ceil(self.threshold * size) - 1) // overhead_per_group).bit_length()
            if overhead_per_group
            else 0
        )

    def _signatures(
        self, tokens: np.ndarray, levels: np.ndarray, min_overlap: int, band: int
    ) -> np.ndarray:
        remaining = len(tokens) - min_overlap + 1
        classes = 1 + np.searchsorted(self.class_levels if band else (), levels)
        rare_indices = np.flatnonzero(classes == 1)
        prefix_indices = rare_indices[
            np.argsort(levels[rare_indices], kind="stable")[:remaining]
        ]
        signatures = [tokens[prefix_indices[levels[prefix_indices] > 0]]]
        remaining -= len(prefix_indices)
        arity = 1
        while remaining:
            arity += 1
            class_tokens = tokens[classes == arity]
            group_ids = class_tokens >> 32 >> (33 - band)
            group_ranks = np.arange(len(class_tokens)) - np.searchsorted(
                group_ids, group_ids
            )
            last_indices = np.flatnonzero(group_ranks >= arity - 1)[:remaining]
            signatures.append(
                _hash_combinations(class_tokens, group_ranks, last_indices, arity)
            )
            remaining -= len(last_indices)
        return np.concatenate(signatures)


def _hash_combinations(
    tokens: np.ndarray, group_ranks: np.ndarray, last_indices: np.ndarray, arity: int
) -> np.ndarray:
    """Hash every within-group combination of ``arity`` tokens that ends at one of ``last_indices``.

    ``group_ranks`` is each token's zero-based position within its group.
    """
    sums = tokens[last_indices]
    for _ in range(arity - 1):
        num_choices = group_ranks[last_indices]
        last_indices = arrays.concat_ranges(last_indices - num_choices, num_choices)
        sums = np.repeat(sums, num_choices) + tokens[last_indices]
    return arrays.mix64(sums)
