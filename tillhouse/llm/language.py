"""Language identification with hyperdimensional profiles.

Based on Joshi, Halseth and Kanerva, "Language geometry using random indexing" (2016). Each letter maps to a
random +1/-1 vector derived from its code point. An n-gram's vector is the element-wise product of its letter
vectors, each rotated by its position. A text's profile is the sum of its n-gram vectors, and a language's
prototype is the sum of its texts' profiles. Texts are assigned to the prototype with the highest cosine
similarity. Model size is independent of the corpus size and its scripts.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from itertools import pairwise
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays, execution
from tillhouse.llm.text import SPACE, CodePointBatch, to_python_strings

UNDETERMINED = "und"

# Prototypes are collected to the driver, so this limit guards against an id column being passed as the labels.
MAX_LANGUAGES = 2048

_NGRAMS_PER_PRODUCT = 512

# Text length is measured in distinct n-grams and bucketed on a log scale, with two buckets per doubling.
_LENGTH_BUCKETS = 64

# A text is rejected as an unknown language if it scores under _FOREIGN_SHARE of the median for its length and is
# _FOREIGN_RANGES interquartile ranges (IQRs) below that median. Small samples underestimate the IQR, so an
# estimate from n examples is widened by _UNSEEN_RANGE / n.
_FOREIGN_SHARE = 0.5
_FOREIGN_RANGES = 3
_UNSEEN_RANGE = 0.1

logger = logging.getLogger(__name__)


def _normalize_character(character: str) -> str:
    return character.lower()[0] if category(character)[0] in "LM" else " "


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as profiles. ``dimensions`` must be a multiple of 64, the vector rotation step."""

    dimensions: int = 2048
    gram_letters: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions % 64 or not 0 < self.gram_letters <= self.dimensions // 64:
            raise ValueError(
                "dimensions must be a multiple of 64, with at least 64 for each letter of an n-gram"
            )

    def profiles(self, texts: list[str], group_ids: np.ndarray) -> np.ndarray:
        """Sum the text profiles by group, given the group id of each text.

        Each n-gram is weighted by the rounded square root of its count in a text, so repeated words do not
        dominate. Integer weights make the sums independent of how texts are batched.
        """
        return self.profiles_and_bands(texts, group_ids)[0]

    def profiles_and_bands(
        self, texts: list[str], group_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the summed profile of each group (see ``profiles``) and the length bucket of each text."""
        ngrams, ngram_ids, text_ids, counts = self._count_grams(texts)
        weights = np.sqrt(counts, dtype=np.float32).round()
        entry_groups = group_ids[text_ids]
        profiles = np.zeros((group_ids.max() + 1, self.dimensions), np.float32)
        chunk_starts = np.arange(
            0, len(ngrams) + _NGRAMS_PER_PRODUCT, _NGRAMS_PER_PRODUCT
        )
        for start, bounds in zip(
            chunk_starts, pairwise(np.searchsorted(ngram_ids, chunk_starts))
        ):
            chunk = slice(*bounds)
            vectors = self.gram_vectors(ngrams[start : start + _NGRAMS_PER_PRODUCT])
            group_mask = np.bincount(entry_groups[chunk], minlength=len(profiles)) > 0
            weight_matrix = np.zeros((group_mask.sum(), len(vectors)), np.float32)
            flat_indices = (
                (np.cumsum(group_mask) - 1)[entry_groups[chunk]] * len(vectors)
                + ngram_ids[chunk]
                - start
            )
            np.add.at(weight_matrix.ravel(), flat_indices, weights[chunk])
            profiles[group_mask] += weight_matrix @ vectors
        return profiles, (
            2 * np.log2(np.bincount(text_ids, minlength=len(texts)).clip(1))
        ).astype(np.int64)

    def gram_vectors(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a +1/-1 vector for each row of code points. Signs are bit-packed and multiplied using XOR."""
        letters, letter_ids = np.unique(ngrams, return_inverse=True)
        streams = (
            np.arange(self.dimensions // 64, dtype=np.uint64) * arrays.GOLDEN_GAMMA
        )
        letter_bits = arrays.mix64(
            arrays.mix64(letters + (np.uint64(self.seed + 1) << 32))[:, None] + streams
        )
        ngram_bits = np.zeros((len(ngrams), len(streams)), "<u8")
        for position, column in enumerate(letter_ids.reshape(ngrams.shape).T):
            ngram_bits ^= np.roll(letter_bits, position, axis=1)[column]
        return (
            1 - 2 * np.unpackbits(ngram_bits.view(np.uint8), axis=1).view(np.int8)
        ).astype(np.float32)

    def _count_grams(
        self, texts: list[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct n-grams, then the n-gram index, text index and count of each (n-gram, text) pair."""
        characters = CodePointBatch.of(texts, _normalize_character)
        keep_mask = (characters.points != SPACE) | arrays.mark_run_starts(
            characters.points
        )
        keep_mask[characters.offsets[:-1]] = True
        code_points = characters.points[keep_mask]
        lengths = np.add.reduceat(keep_mask, characters.offsets[:-1], dtype=np.int64)
        ngrams_per_text = np.maximum(lengths - self.gram_letters + 1, 0)
        starts = arrays.concat_ranges(
            arrays.lengths_to_offsets(lengths)[:-1], ngrams_per_text
        )
        hashes = np.zeros(len(starts), np.uint64)
        for position in range(self.gram_letters):
            hashes *= arrays.GOLDEN_GAMMA
            hashes += code_points[position:][starts]
        encoded = pc.dictionary_encode(hashes)
        ngram_ids = encoded.indices.to_numpy().astype(np.int64)
        ngram_offsets = np.empty(len(encoded.dictionary), np.int64)
        ngram_offsets[ngram_ids] = starts
        pair_keys, counts = arrays.value_counts(
            ngram_ids * len(texts) + arrays.lengths_to_segment_ids(ngrams_per_text)
        )
        return (
            code_points[ngram_offsets[:, None] + np.arange(self.gram_letters)],
            *np.divmod(pair_keys, len(texts)),
            counts,
        )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Holds one unit-length prototype per language, in alphabetical order.

    ``magnitudes`` are the L2 norms of the prototypes, as summed over ``examples``, before normalization.
    """

    encoder: Encoder
    languages: tuple[str, ...]
    prototypes: np.ndarray
    magnitudes: np.ndarray
    examples: DataFrame | None

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score`` (cosine similarity clipped to 0..1), replacing them if they exist.

        Only ``text`` is read, and it is used in full. The result is ``und`` and 0 if the text is null or has no
        letters, or if the model has no languages. Ties go to the first language in alphabetical order.
        """
        prediction = self._best(docs)
        return docs.withColumns(
            {"lang_pred": prediction["language"], "score": prediction["score"]}
        )

    def recognised(self, docs: DataFrame, min_z_score: float = 2.0) -> DataFrame:
        """Filter to rows whose text matches a known language about as well as its examples of similar length do.

        The training examples are rescanned to calibrate the thresholds. A text must also score more than
        ``min_z_score`` standard deviations above chance: the cosine similarity of unrelated profiles has a
        standard deviation of ``1 / sqrt(dimensions)``.
        If the model has no languages, every text that contains a letter is kept.
        """
        if not self.languages:
            logger.warning(
                "no language was learned, so every text with a letter is kept"
            )
            return docs.filter(F.col("text").rlike(r"\p{L}"))
        thresholds = np.maximum(
            self._rejection_levels(), min_z_score / self.encoder.dimensions**0.5
        )
        model = self._for_executors()

        def is_known_language(column: pa.Array) -> pa.Array:
            lang_ids, scores, buckets = model._nearest(to_python_strings(column))
            return pa.array((lang_ids >= 0) & (scores > thresholds[lang_ids, buckets]))

        return docs.filter(
            execution.map_texts(docs, "text", is_known_language, "BOOLEAN")
        )

    def _rejection_levels(self) -> np.ndarray:
        """Compute, per language and length bucket, the score at or below which a text is rejected."""
        score_stats = (
            execution.map_slices(
                self.examples,
                self._for_executors()._own_scores,
                "lang LONG, band LONG, score DOUBLE",
            )
            .groupBy("lang", "band")
            .agg(
                F.count("*").alias("n"),
                F.expr("percentile(score, array(0.25, 0.5, 0.75)) AS quartiles"),
            )
            .groupBy("lang")
            .agg(
                F.expr(
                    "sort_array(collect_list(concat(array(double(band), double(n)), quartiles)))"
                )
            )
        )
        thresholds = np.zeros((len(self.languages), _LENGTH_BUCKETS))
        # For texts shorter than any example, cosine similarity scales with the square root of the length.
        sqrt_lengths = 2 ** (np.arange(_LENGTH_BUCKETS) / 4)
        for lang_id, bucket_stats in score_stats.collect():
            buckets, counts, q1, medians, q3 = np.array(bucket_stats).T
            observed_sqrt_lengths = sqrt_lengths[buckets.astype(int)]
            expected_scores = np.interp(
                sqrt_lengths, [0, *observed_sqrt_lengths], [0, *medians]
            )
            iqrs = np.interp(
                sqrt_lengths, observed_sqrt_lengths, q3 - q1 + _UNSEEN_RANGE / counts
            )
            thresholds[lang_id] = np.minimum(
                expected_scores * _FOREIGN_SHARE,
                expected_scores - _FOREIGN_RANGES * iqrs,
            )
        # Random letters have more distinct n-grams than any prose, and must not lower the top buckets' thresholds.
        return np.maximum.accumulate(thresholds, axis=1)

    def _own_scores(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Compute each example's leave-one-out cosine similarity with its language's prototype.

        Scores are rounded to limit the memory needed for exact quartiles.
        """
        lang_ids = (
            pc.index_in(batch["lang"], pa.array(self.languages))
            .to_numpy()
            .astype(np.int64)
        )
        profiles, buckets = self.encoder.profiles_and_bands(
            to_python_strings(batch["text"]), np.arange(len(lang_ids))
        )
        leave_one_out_sums = (self.prototypes * self.magnitudes[:, None]).round()[
            lang_ids
        ] - profiles
        scores = np.einsum(
            "ij,ij->i", _normalize_rows(profiles), _normalize_rows(leave_one_out_sums)
        )
        return pa.record_batch(
            {"lang": lang_ids, "band": buckets, "score": scores.round(3)}
        )

    def _for_executors(self) -> LanguageModel:
        return replace(self, examples=None)

    def _best(self, docs: DataFrame) -> Column:
        return execution.map_texts(
            docs,
            "text",
            self._for_executors()._classify,
            "language STRING, score DOUBLE",
        )

    def _classify(self, column: pa.Array) -> pa.StructArray:
        lang_ids, scores, _ = self._nearest(to_python_strings(column))
        languages = np.array([*self.languages, UNDETERMINED], object)[lang_ids]
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores], ["language", "score"]
        )

    def _nearest(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's nearest language index (-1 if undetermined), cosine similarity and length bucket."""
        lang_ids = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        buckets = np.zeros(len(texts), np.int64)
        alpha_rows = [
            row for row, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if alpha_rows and self.languages:
            alpha_texts = [texts[row] for row in alpha_rows]
            profiles, buckets[alpha_rows] = self.encoder.profiles_and_bands(
                alpha_texts, np.arange(len(alpha_texts))
            )
            similarities = _normalize_rows(profiles) @ self.prototypes.T
            lang_ids[alpha_rows] = similarities.argmax(axis=1)
            scores[alpha_rows] = similarities.max(axis=1).clip(0, 1)
        return lang_ids, scores, buckets


def train(labelled_docs: DataFrame, encoder: Encoder = Encoder()) -> LanguageModel:
    """Train one prototype per ``lang`` on the full ``text`` of each row, skipping rows where either is null."""

    def sum_profiles(batch: pa.RecordBatch) -> pa.RecordBatch:
        languages = batch["lang"].dictionary_encode()
        sums = encoder.profiles(
            to_python_strings(batch["text"]), languages.indices.to_numpy()
        )
        profile_array = arrays.to_list_array(
            sums.ravel(), np.full(len(sums), encoder.dimensions)
        )
        return pa.record_batch({"lang": languages.dictionary, "profile": profile_array})

    examples = labelled_docs.selectExpr(
        "string(lang) AS lang", "string(text) AS text"
    ).dropna()
    totals = (
        execution.map_slices(
            examples, sum_profiles, "lang STRING, profile ARRAY<FLOAT>"
        )
        .selectExpr("lang", "posexplode(profile) AS (dimension, value)")
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(dimension, value))).value AS prototype"
            )
        )
    )
    rows = totals.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    prototypes = np.array([row.prototype for row in rows]).reshape(
        len(rows), encoder.dimensions
    )
    languages = tuple(row.lang for row in rows)
    return LanguageModel(
        encoder,
        languages,
        _normalize_rows(prototypes),
        np.linalg.norm(prototypes, axis=1),
        examples,
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
