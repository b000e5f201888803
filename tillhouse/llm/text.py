"""Text batches stored as flat arrays of bytes, words or code points, with vectorized hashing."""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm import arrays

SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
SPACE = ord(" ")

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_SHORT_WORD_BYTES = 32
_CACHED_POSITIONS = 2**15


@dataclass(frozen=True)
class TextBatch:
    """Concatenated UTF-8 texts, each followed by one space. Nulls are treated as empty."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBatch:
        empty = pa.scalar(b"", pa.large_binary())
        space = pa.scalar(b" ", pa.large_binary())
        padded = pc.binary_join_element_wise(
            column.cast(pa.large_binary()), empty, space, null_handling="replace"
        )
        data, lengths = arrays.flatten_binary(padded, np.uint8)
        return cls(data, arrays.lengths_to_offsets(lengths))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets) - 1

    def ascii_lower(self) -> TextBatch:
        is_upper = self.data - np.uint8(ord("A")) < 26
        return TextBatch(
            self.data + is_upper.view(np.uint8) * np.uint8(32), self.offsets
        )

    def words(self) -> WordSpans:
        """Split the texts into words on ASCII whitespace."""
        is_word_byte = (self.data != SPACE) & (self.data - np.uint8(ord("\t")) > 4)
        starts, ends = find_true_runs(is_word_byte)
        return WordSpans(self.data, starts, ends, np.searchsorted(starts, self.offsets))

    def cut(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[pa.BinaryArray, pa.ListArray]:
        """Remove sorted, disjoint spans of ``data``; return each text's remaining bytes and text-relative spans."""
        row_ids = arrays.find_segment_ids(self.offsets, starts)
        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(self.data)
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        keep_mask[self.offsets[1:] - 1] = False
        remaining_lengths = self.lengths
        np.subtract.at(remaining_lengths, row_ids, ends - starts)
        spans = pa.StructArray.from_arrays(
            [starts - self.offsets[row_ids], ends - self.offsets[row_ids]],
            ["start", "end"],
        )
        span_counts = np.bincount(row_ids, minlength=len(remaining_lengths))
        return arrays.to_binary_array(
            self.data[keep_mask], remaining_lengths
        ), arrays.to_list_array(spans, span_counts)


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in a batch; ``offsets`` holds the index of each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word. Hashing is vectorized for short words, eight bytes at a time."""
        uint64_windows = _sliding_uint64_windows(self.data)
        lengths = self.ends - self.starts
        prefixes = uint64_windows[self.starts] & _LOW_BYTE_MASKS[lengths.clip(0, 8)]
        hashes = arrays.mix64(
            prefixes ^ (lengths.view(np.uint64) * arrays.GOLDEN_GAMMA)
        )
        pending = np.flatnonzero(lengths > 8)
        for byte_offset in range(8, _MAX_SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - byte_offset
            next_bytes = (
                uint64_windows[self.starts[pending] + byte_offset]
                & _LOW_BYTE_MASKS[remaining.clip(0, 8)]
            )
            hashes[pending] = arrays.mix64(hashes[pending] ^ next_bytes)
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def phrase_hashes(
        self, start_indices: np.ndarray, length: int, seed: int = 0
    ) -> np.ndarray:
        """Return a 64-bit hash of the ``length``-word n-gram starting at each given word index."""
        multiplier = arrays.mix64(np.array([seed + 1])) << 3 | 5
        hashes = self.hashes[start_indices]
        for offset in range(1, length):
            hashes *= multiplier
            hashes += self.hashes[offset:][start_indices]
        return arrays.mix64(hashes)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2].copy(), edges[1::2].copy()


def _sliding_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def winnow(
    data: np.ndarray, ngram_size: int, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint each ``window_size``-byte window by the minimum hash of its ``ngram_size``-byte n-grams.

    Identical windows have the same fingerprint, and adjacent windows usually do. Returns the window
    starts at which the fingerprint changes, and the new fingerprint at each of them.
    """
    uint64_windows = _sliding_uint64_windows(data)
    ngrams_per_window = window_size - ngram_size + 1
    num_windows = len(data) - window_size + 1
    starts = [np.empty(0, np.int64)]
    fingerprints = [np.empty(0, np.uint64)]
    for chunk_start in range(0, num_windows, _CACHED_POSITIONS):
        num_ngrams = (
            min(_CACHED_POSITIONS, num_windows - chunk_start) + ngrams_per_window - 1
        )
        chunk = uint64_windows[
            chunk_start : chunk_start + num_ngrams + ngram_size - 1
        ].copy()
        min_hashes = np.zeros(num_ngrams, np.uint64)
        for byte_offset in range(0, ngram_size, 8):
            min_hashes ^= (
                chunk[byte_offset : byte_offset + num_ngrams]
                & _LOW_BYTE_MASKS[min(ngram_size - byte_offset, 8)]
            )
            min_hashes *= arrays.GOLDEN_GAMMA
            min_hashes ^= min_hashes >> 32
        width = 1
        while step := min(width, ngrams_per_window - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width += step
        change_points = np.flatnonzero(arrays.mark_run_starts(min_hashes))
        starts.append(change_points + chunk_start)
        fingerprints.append(min_hashes[change_points])
    starts = np.concatenate(starts)
    fingerprints = np.concatenate(fingerprints)
    change_points = arrays.mark_run_starts(fingerprints)
    return starts[change_points], arrays.mix64(fingerprints[change_points])


def to_python_strings(column: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode a column to Python strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return [
        (text or b"").decode(errors="replace")
        for text in column.cast(pa.large_binary()).to_pylist()
    ]


@dataclass(frozen=True)
class CodePointBatch:
    """Concatenated code points of texts, with each text padded by one space on either side."""

    points: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[str], rule: Callable[[str], str]) -> CodePointBatch:
        """Build a batch by mapping each character through ``rule``. Mappings are cached per process."""
        code_points = np.frombuffer(
            "".join(f" {text} " for text in texts).encode("utf-32-le"), np.uint32
        )
        table = _get_translation_table(rule)
        translated = table.take(code_points)
        if not translated.all():
            for code_point in np.unique(code_points[translated == 0]):
                table[code_point] = ord(rule(chr(code_point)))
            translated = table.take(code_points)
        return cls(
            translated,
            arrays.lengths_to_offsets(
                np.array([len(text) + 2 for text in texts], np.int64)
            ),
        )

    def strings(self) -> list[str]:
        joined = self.points.tobytes().decode("utf-32-le")
        return [
            joined[start + 1 : end - 1]
            for start, end in pairwise(self.offsets.tolist())
        ]


@cache
def _get_translation_table(rule: Callable[[str], str]) -> np.ndarray:
    """Return the lazily filled code point lookup table for ``rule``; 0 marks entries not yet computed."""
    return np.zeros(sys.maxunicode + 1, np.uint32)


def lower_alphanumeric(character: str) -> str:
    """Lowercase letters, marks and digits; map any other character to a space."""
    return character.lower()[0] if category(character)[0] in "LMN" else " "
