"""Bin packing for one shard: best-fit decreasing, refined by exchanges between underfull bins.

A bin is a list of lengths. An exchange moves tokens from a bin to one that is at least as full, which
increases the sum of squared loads. This concentrates free space in the emptiest bins until they can be dropped.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

Bin = list[int]


class _BinSizeIndex:
    """Index of bin IDs by size, with an integer bitset tracking which sizes are present."""

    def __init__(self) -> None:
        self._bins: defaultdict[int, dict[int, None]] = defaultdict(dict)
        self._sizes = 0

    def add(self, bin_id: int, sizes: Iterable[int]) -> None:
        for size in sizes:
            self._bins[size][bin_id] = None
            self._sizes |= 1 << size

    def remove(self, bin_id: int, sizes: Iterable[int]) -> None:
        for size in sizes:
            del self._bins[size][bin_id]
            if not self._bins[size]:
                self._sizes ^= 1 << size

    def latest(self, size: int) -> int:
        return next(reversed(self._bins[size]))

    def smallest_from(self, size: int) -> int | None:
        upper_bits = self._sizes >> size
        return (
            size + (upper_bits & -upper_bits).bit_length() - 1 if upper_bits else None
        )

    def largest_up_to(self, size: int) -> int:
        """Return the largest indexed size that is at most ``size``, or -1 if there is none."""
        return (self._sizes & (2 << size) - 1).bit_length() - 1


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each length, longest first, to the fullest bin that can still hold it."""
    bins: list[Bin] = []
    free_space_index = _BinSizeIndex()
    for length in sorted(lengths, reverse=True):
        free_space = free_space_index.smallest_from(length)
        if free_space is None:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        else:
            bin_id = free_space_index.latest(free_space)
            free_space_index.remove(bin_id, [free_space])
        bins[bin_id].append(length)
        free_space_index.add(bin_id, [free_space - length])
    return bins


def refine_bins(bins: list[Bin], capacity: int) -> list[Bin]:
    """Improve a packing by local search and drop empty bins.

    Stops when no move or swap of up to two items per bin increases the sum of squared loads.
    """
    bins = [list(lengths) for lengths in bins]
    while _run_exchange_pass(
        [lengths for lengths in bins if 0 < sum(lengths) < capacity], capacity
    ):
        pass
    return [lengths for lengths in bins if lengths]


def _get_swap_candidates(lengths: Bin) -> dict[int, tuple[int, ...]]:
    """Return the single lengths and pairs of lengths that a bin can swap, keyed by their sum."""
    counts = Counter(lengths)
    equal_pairs = ((length, length) for length, count in counts.items() if count > 1)
    return {
        sum(candidate): candidate
        for candidate in (*combinations(counts, 2), *equal_pairs, *zip(counts))
    }


def _run_exchange_pass(bins: list[Bin], capacity: int) -> bool:
    """Fill each bin, fullest first, from the emptier bins. Return whether any item moved."""
    bins = sorted(bins, key=sum, reverse=True)
    donor_index = _BinSizeIndex()
    candidates = [_get_swap_candidates(lengths) for lengths in bins]
    for bin_id, bin_candidates in enumerate(candidates):
        donor_index.add(bin_id, bin_candidates)
    heap = [(-sum(lengths), bin_id) for bin_id, lengths in enumerate(bins)]
    moved = False
    while heap:
        neg_load, target = heapq.heappop(heap)
        if -neg_load != sum(bins[target]):
            heapq.heappush(heap, (-sum(bins[target]), target))
            continue
        donor_index.remove(target, candidates[target])
        while free_space := capacity - sum(bins[target]):
            gain, outgoing_size = max(
                (donor_index.largest_up_to(size + free_space) - size, size)
                for size in (0, *candidates[target])
            )
            if gain <= 0:
                break
            donor = donor_index.latest(outgoing_size + gain)
            donor_index.remove(donor, candidates[donor])
            _move(candidates[target].get(outgoing_size, ()), bins[target], bins[donor])
            _move(candidates[donor][outgoing_size + gain], bins[donor], bins[target])
            candidates[target], candidates[donor] = _get_swap_candidates(
                bins[target]
            ), _get_swap_candidates(bins[donor])
            donor_index.add(donor, candidates[donor])
            moved = True
    return moved


def _move(lengths: tuple[int, ...], source: Bin, target: Bin) -> None:
    for length in lengths:
        source.remove(length)
        target.append(length)
