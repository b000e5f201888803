"""Array idioms that the operators use inside their tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that any of the result's bits can serve as a hash."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of every range ``[start, start + length)``, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of pieces laid end to end, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_segment_ids(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The number of the piece in which each position lies, given where the pieces start."""
    return np.searchsorted(offsets, positions, side="right") - 1


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """True at the first row and wherever any column differs from the row before."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    ordered = np.sort(values)
    firsts = np.flatnonzero(mark_run_starts(ordered))
    return ordered[firsts], np.diff(firsts, append=len(ordered))


def find_in_sorted(
    ordered: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The indices of the values that occur in an ascending array, and their first places in it."""
    places = np.searchsorted(ordered, values)
    inside = np.flatnonzero(places < len(ordered))
    found = inside[ordered[places[inside]] == values[inside]]
    return found, places[found]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal spans that overlapping or touching spans ``[start, end)`` form, in order."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.roll(opens, -1)]


class Groups:
    """Equal keys brought together, with the groups in ascending order of their key."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys)
        ordered = keys[self._order]
        self._firsts = np.flatnonzero(mark_run_starts(ordered))
        self.keys = ordered[self._firsts]
        self.sizes = np.diff(self._firsts, append=len(keys))

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """One value per group from one value per element."""
        return operation.reduceat(values[self._order], self._firsts)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """One value per element from one value per group."""
        spread = np.empty(len(self._order), values.dtype)
        spread[self._order] = np.repeat(values, self.sizes)
        return spread


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive values as lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """The bytes of consecutive values, ``lengths`` values to a cell."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], data]
    )


def flatten_lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of ``list_column``, for a column without nulls."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()


def flatten_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of ``binary_column``, for a column without nulls."""
    cells = column.cast(pa.large_binary())
    if isinstance(cells, pa.ChunkedArray):
        cells = cells.combine_chunks()
    if not len(cells):
        return np.empty(0, dtype), np.empty(0, np.int64)
    _, offsets, data = cells.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        cells.offset : cells.offset + len(cells) + 1
    ]
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize
