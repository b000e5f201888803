"""Detect license notices in text and report their template coverage and character spans.

The alphanumeric characters of each template are fingerprinted by winnowing (Schleimer, Wilkerson and
Aiken, 2003) and stored in an inverted index. A document's fingerprints vote for a template at an offset,
and each cluster of votes is verified by a banded word-level local alignment around that offset. Case,
punctuation, comment markers and line breaks are ignored. The corpus is scanned once, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays, execution
from tillhouse.llm.license_templates import LICENSE_TEMPLATES
from tillhouse.llm.text import (
    SPACE,
    CodePointBatch,
    lower_alphanumeric,
    find_true_runs,
    to_python_strings,
    winnow,
)

# Any shared run of WINDOW_CHARACTERS alphanumeric characters is guaranteed to produce a vote.
WINDOW_CHARACTERS = 14
_NGRAM_CHARACTERS = 10
_MIN_VOTE_SHARE = 0.2

# In templates with fewer words than this, adding or dropping one word can identify a different license, so the
# name, conditions and version must match exactly. These are the words left after removing boilerplate.
_SHORT_TEMPLATE_WORDS = 16
_BOILERPLATE_WORDS = frozenset(
    """a an and are article available code content distributed file generic international into is it its licence
    licenced license licensed marked of program project provided released software terms the this under universal
    unported v version with work""".split()
)
_NEGATION_WORDS = frozenset("aren isn longer neither never nor not unlike wasn".split())

_MATCH_SCORE, _EDIT_COST = 2, 1
_NOTICE_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES,
    *,
    min_coverage: float = 0.6,
    band: int = 12,
) -> DataFrame:
    """Add or replace the ``notices`` (in text order) and ``licenses`` (distinct values) columns.

    Each notice has a ``license``, a ``coverage`` (the fraction of template words matched), and zero-based
    ``start`` and ``end`` character offsets. Up to ``band`` consecutive words may be inserted or deleted.
    For templates under 16 words, the license name must match exactly and negated paraphrases are rejected.
    Overlapping notices are resolved by highest alignment score, then highest coverage, then license name.

    Only the ``text`` column is read, without truncation; null or empty text has no notices. The templates
    are sent to every executor.
    """
    index = TemplateIndex(templates, min_coverage, band)
    notice_type = (
        "ARRAY<STRUCT<license: STRING, coverage: DOUBLE, start: BIGINT, end: BIGINT>>"
    )
    notices = execution.map_texts(docs, "text", index.scan, notice_type)
    return docs.withColumns(
        {
            "licenses": F.sort_array(F.array_distinct(notices["license"])),
            "notices": notices,
        }
    )


class Alignment(NamedTuple):
    """A local alignment's score, matched word count, and inclusive word range (``first`` to ``last``) in the text."""

    score: int
    matched: int
    first: int
    last: int


def align(
    template: Sequence[str], words: Sequence[str], low: int, high: int
) -> Alignment:
    """Run banded Smith-Waterman, comparing template word i only with words ``i + low`` to ``i + high``."""
    best = Alignment(0, 0, 0, 0)
    empty_cell = (0, 0, 0)
    prev_row = [empty_cell] * (high - low + 3)
    for i, template_word in enumerate(template):
        curr_row = [empty_cell] * len(prev_row)
        for j in range(max(i + low, 0), min(i + high + 1, len(words))):
            band_idx = j - i - low + 1
            if words[j] == template_word:
                score, matched, first = prev_row[band_idx]
                curr_row[band_idx] = (
                    score + _MATCH_SCORE,
                    matched + 1,
                    first if score else j,
                )
                if curr_row[band_idx][0] > best.score:
                    best = Alignment(*curr_row[band_idx], j)
            else:
                score, matched, first = max(
                    prev_row[band_idx], prev_row[band_idx + 1], curr_row[band_idx - 1]
                )
                if score > _EDIT_COST:
                    curr_row[band_idx] = score - _EDIT_COST, matched, first
        prev_row = curr_row
    return best


class _FingerprintedBatch:
    """The words of a batch of texts, with winnowing fingerprints that map back to word positions."""

    def __init__(self, texts: list[str]):
        self.characters = CodePointBatch.of(texts, lower_alphanumeric)
        is_word_char = self.characters.points != SPACE
        self.starts, self.ends = find_true_runs(is_word_char)
        self.first_words = np.searchsorted(self.starts, self.characters.offsets)
        word_chars = self.characters.points[is_word_char].astype(np.uint8)
        self._changed, self.fingerprints = winnow(
            word_chars, _NGRAM_CHARACTERS, WINDOW_CHARACTERS
        )

    def words_at(self, fingerprint_indices: np.ndarray) -> np.ndarray:
        """Return the word index at each fingerprint's window midpoint, which always falls inside the hashed n-gram."""
        midpoints = self._changed[fingerprint_indices] + WINDOW_CHARACTERS // 2
        return arrays.find_segment_ids(
            arrays.lengths_to_offsets(self.ends - self.starts), midpoints
        )

    def words(self, start: int, end: int) -> list[str]:
        return (
            self.characters.points[self.starts[start] : self.ends[end - 1]]
            .tobytes()
            .decode("utf-32-le")
            .split()
        )


class TemplateIndex:
    """An inverted index from fingerprints to template ids and word positions."""

    def __init__(
        self, templates: Mapping[str, Sequence[str]], min_coverage: float, band: int
    ):
        self._min_coverage = min_coverage
        self._band = band
        self._licenses, self._words, postings = [], [], []
        for name, text in (
            (name, text) for name in sorted(templates) for text in templates[name]
        ):
            template = _FingerprintedBatch([text])
            if not (count := len(template.fingerprints)):
                raise ValueError(
                    f"a template of {name} has fewer than {WINDOW_CHARACTERS} letters and digits"
                )
            postings.append(
                (
                    template.fingerprints,
                    np.full(count, len(postings)),
                    template.words_at(np.arange(count)),
                )
            )
            self._licenses.append(name)
            self._words.append(template.words(0, len(template.starts)))
        if not postings:
            raise ValueError("there are no templates")
        fingerprints, template_ids, positions = map(np.concatenate, zip(*postings))
        order = np.argsort(fingerprints)
        self._fingerprints, self._sizes = arrays.value_counts(fingerprints)
        self._templates = template_ids[order]
        self._places = positions[order]
        self._votes_needed = np.bincount(template_ids) * _MIN_VOTE_SHARE
        self._names = [
            (
                [word for word in words if word not in _BOILERPLATE_WORDS]
                if len(words) < _SHORT_TEMPLATE_WORDS
                else None
            )
            for words in self._words
        ]
        self._naming_words = {word for name in self._names if name for word in name}

    def scan(self, column: pa.Array) -> pa.ListArray:
        texts = _FingerprintedBatch(to_python_strings(column))
        matches = []
        for row, template_id, low, high in self._candidates(texts):
            template_words = self._words[template_id]
            for alignment in self._alignments(texts, row, template_id, low, high):
                matches.append(
                    (
                        alignment,
                        alignment.matched / len(template_words),
                        self._licenses[template_id],
                        row,
                    )
                )

        notices: list[list[dict]] = [[] for _ in range(len(column))]
        is_covered = np.zeros(len(texts.starts), bool)
        for alignment, coverage, name, row in sorted(
            matches, key=lambda match: (-match[0].score, -match[1], match[2])
        ):
            if not is_covered[alignment.first : alignment.last + 1].any():
                is_covered[alignment.first : alignment.last + 1] = True
                row_offset = texts.characters.offsets[row] + 1
                start = texts.starts[alignment.first] - row_offset
                end = texts.ends[alignment.last] - row_offset
                notices[row].append(
                    {"license": name, "coverage": coverage, "start": start, "end": end}
                )
        return pa.array(
            [
                sorted(row_notices, key=lambda notice: notice["start"])
                for row_notices in notices
            ],
            pa.list_(_NOTICE_TYPE),
        )

    def _candidates(
        self, texts: _FingerprintedBatch
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield the row, template id, and min and max template start word for each cluster with enough votes."""
        hits, entries = arrays.find_in_sorted(self._fingerprints, texts.fingerprints)
        postings = arrays.concat_ranges(
            arrays.lengths_to_offsets(self._sizes)[entries], self._sizes[entries]
        )
        hit_positions = np.repeat(texts.words_at(hits), self._sizes[entries])
        hit_rows = arrays.find_segment_ids(texts.first_words, hit_positions)
        votes = np.stack(
            [
                hit_positions - self._places[postings],
                self._templates[postings],
                hit_rows,
            ]
        )
        offsets, template_ids, rows = votes[:, np.lexsort(votes)]
        is_cluster_start = arrays.mark_run_starts(rows, template_ids)
        # Consecutive copies of a short template are less than a band apart and must not merge into one cluster.
        max_gaps = np.minimum(
            self._band, np.array([len(words) // 2 for words in self._words])
        )
        is_cluster_start[1:] |= np.diff(offsets) > max_gaps[template_ids[1:]]
        for start, end in pairwise(
            [*np.flatnonzero(is_cluster_start).tolist(), len(is_cluster_start)]
        ):
            if end - start >= self._votes_needed[template_ids[start]]:
                yield int(rows[start]), int(template_ids[start]), int(
                    offsets[start]
                ), int(offsets[end - 1])

    def _alignments(
        self,
        texts: _FingerprintedBatch,
        row: int,
        template_id: int,
        low: int,
        high: int,
    ) -> Iterator[Alignment]:
        """Yield the best alignment in the band if it passes the coverage and name checks, then repeat on each side."""
        template_words = self._words[template_id]
        name = self._names[template_id]
        low, high = low - self._band, high + self._band
        min_matches = max(len(template_words) * self._min_coverage, 1)
        pending_spans = [
            (
                max(low, texts.first_words[row]),
                min(high + len(template_words), texts.first_words[row + 1]),
            )
        ]
        while pending_spans:
            start, end = map(int, pending_spans.pop())
            if end - start >= min_matches and set(name or ()).issubset(
                words := texts.words(start, end)
            ):
                best = align(template_words, words, low - start, high - start)
                if best.matched >= min_matches:
                    if name is None or self._states_license(template_id, words, best):
                        yield best._replace(
                            first=start + best.first, last=start + best.last
                        )
                    pending_spans += [
                        (start, start + best.first),
                        (start + best.last + 1, end),
                    ]

    def _states_license(
        self, template_id: int, words: list[str], alignment: Alignment
    ) -> bool:
        """Return whether a short template's license name appears intact, not negated or as part of a longer name."""
        name, notice = (
            self._names[template_id],
            words[alignment.first : alignment.last + 1],
        )
        if notice == self._words[template_id]:
            return True
        extra_words = set(
            words[max(alignment.first - 2, 0) : alignment.last]
        ).difference(self._words[template_id])
        if not name or extra_words & _NEGATION_WORDS:
            return False
        notice = ["", *notice, ""]
        positions = [
            pos
            for pos, word in enumerate(notice)
            if word and word not in _BOILERPLATE_WORDS
        ]
        for window in zip(*(positions[shift:] for shift in range(len(name)))):
            adjacent_words = {notice[window[0] - 1], notice[window[-1] + 1]}
            # A single-word name such as MIT is ambiguous unless followed by "license" or "licence".
            next_word = words[alignment.first + window[-1] :][:1]
            is_license = len(name) > 1 or next_word in (["license"], ["licence"])
            if (
                [notice[pos] for pos in window] == name
                and is_license
                and not adjacent_words & self._naming_words
            ):
                return True
        return False
