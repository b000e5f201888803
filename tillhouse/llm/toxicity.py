"""Toxicity scoring with a weighted lexicon.

Texts are normalized to undo obfuscation by homoglyphs, leetspeak and invisible characters. An
Aho-Corasick automaton then finds all terms and exception phrases in one pass. The weights of the terms
outside exceptions are summed and divided by the text length, and a logistic function maps that density
to a score. The terms and coefficients can be learned from labelled documents in any language.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays, execution
from tillhouse.llm.text import SPACE, CodePointBatch, TextBatch, to_python_strings
from tillhouse.operators.joins import fits_broadcast
from tillhouse.runtime import bounded_tasks, materialize

# Abusive English terms, keyed by weight. A term is a word or phrase; a trailing * makes it a prefix match.
_ABUSE = {
    1.0: "asshole*, bastard*, bitch*, cretin*, dickhead*, dumbass*, fuck*, go die, idiot*, imbecile*, jackass*, "
    "kill yourself, moron*, motherfuck*, piece of shit, scum, scumbag*",
    0.7: "disgusting, dumb, hate you, jerk, loser, losers, pathetic, shit*, shut up, stupid, worthless",
    0.4: "clown, clowns, fool, freak, garbage, liar, trash, ugly",
}
DEFAULT_TERMS = {
    term: weight for weight, terms in _ABUSE.items() for term in terms.split(", ")
}

# Allowlist of harmless phrases that contain a term.
DEFAULT_EXCEPTIONS = tuple(
    "april fool, circus clown*, clown fish, dumb luck, garbage can*, garbage collect*, idiot proof, jerk chicken, "
    "knee jerk, pathetic fallacy, pond scum, shitake, soap scum, take out the trash, trash bag*, trash bin*, "
    "trash can*, ugly duckling".split(", ")
)

# Cyrillic and Greek homoglyphs of Latin letters. "1" can mean either "i" or "l", so both normalize to "i".
_HOMOGLYPHS = {
    **dict(zip("авекмнорстухіјѕԁ", "abekmhopctyxijsd")),
    **dict(zip("αβεικνορτυχ", "abeikvoptux")),
    "ı": "i",
    "l": "i",
}
_SUBSTITUTIONS = str.maketrans("01345789@$!", "oieastbgasi")
_SYMBOLS = "@$!"
_INVISIBLE = "\u200b"

# Smoothing term added to each word count, so that one match cannot dominate the score of a very short text.
_PRIOR_WORDS = 20
_STEM_LETTERS = (4, 6)

_MATCH_TYPE = "density DOUBLE, n_matches BIGINT"
_ROUNDING_ROOM = 1e-9

# Standard deviations of the Gaussian prior on the intercept and slope, centered on the initial model.
_CURVE_DEVIATIONS = (2.0, 20.0)
_NEWTON_STEPS = 100

# About 50 MB as a hash table.
BROADCAST_LABELS = 1_000_000

# Broadcast up to this many candidates to filter the clean vocabulary; above it, all words and stems are shuffled.
_BROADCAST_TERMS = 1_000_000


def _normalize_character(character: str) -> str:
    """Normalize a character. Accented letters distinguish words and are kept; uncomposed accents are ignored."""
    if unicodedata.category(character) == "Cf" or "\u0300" <= character <= "\u036f":
        return _INVISIBLE
    base = unicodedata.normalize("NFKC", character)[0].lower()[0]
    return (
        _HOMOGLYPHS.get(base, base)
        if unicodedata.category(base)[0] in "LMN" or base in _SYMBOLS
        else " "
    )


def _deobfuscate_word(word: str) -> str:
    """Convert leetspeak digits and symbols to letters, except for plain numbers and trailing symbols."""
    word = word.rstrip(_SYMBOLS).lstrip("!") or word
    return word.translate(_SUBSTITUTIONS) if any(map(str.isalpha, word)) else word


def normalize_texts(texts: list[str]) -> list[str]:
    """Lowercase and deobfuscate each text, strip punctuation and collapse whitespace."""
    normalized = CodePointBatch.of(
        [unicodedata.normalize("NFC", text) for text in texts], _normalize_character
    )
    # Normalization removes all newlines, so a newline can safely mark the start of each text.
    normalized.points[normalized.offsets[:-1]] = ord("\n")
    code_points = normalized.points[normalized.points != ord(_INVISIBLE)]
    code_points = code_points[(code_points != SPACE) | np.roll(code_points > SPACE, 1)]

    # Only words with a digit or symbol can be leetspeak, and those code points all lie between space and "A".
    separators = np.append(np.flatnonzero(code_points <= SPACE), len(code_points))
    obfuscated_indices = np.unique(
        np.searchsorted(
            separators, np.flatnonzero((code_points > SPACE) & (code_points < ord("A")))
        )
    )
    boundaries = (
        np.column_stack(
            [separators[obfuscated_indices - 1] + 1, separators[obfuscated_indices]]
        )
        .ravel()
        .tolist()
    )
    joined = code_points.tobytes().decode("utf-32-le")
    segments = [
        joined[start:end] for start, end in pairwise([0, *boundaries, len(joined)])
    ]
    segments[1::2] = map(_deobfuscate_word, segments[1::2])
    return [text.rstrip(" ") for text in "".join(segments).split("\n")[1:]]


def _build_term_patterns(terms: list[str]) -> list[str]:
    """Build the patterns that match the terms in normalized text padded with a space on either side."""
    return [
        f" {normalized}" if term.endswith("*") else f" {normalized} "
        for term, normalized in zip(terms, normalize_texts(terms))
    ]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with weights up to 1 that scores text as ``logistic(intercept + slope * sqrt(density))``."""

    terms: Mapping[str, float] = field(default_factory=DEFAULT_TERMS.copy)
    exceptions: tuple[str, ...] = DEFAULT_EXCEPTIONS
    intercept: float = -4.0
    slope: float = 60.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``score`` (0 to 1), ``density`` and ``n_matches`` columns.

        Scoring uses the full ``text`` and no other column; null or empty text has density 0. When several
        terms start at the same word, only the highest weight counts.
        """
        matches = execution.map_texts(docs, "text", self._match, _MATCH_TYPE)
        score = 1 / (
            1 + F.exp(-(self.intercept + self.slope * F.sqrt(matches["density"])))
        )
        return docs.withColumns(
            {
                "score": score,
                "density": matches["density"],
                "n_matches": matches["n_matches"],
            }
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Automaton mapping each pattern to its length and weight. The weight is None for exception phrases."""
        terms_by_weight = sorted(self.terms, key=self.terms.get)
        weights = dict(
            zip(
                _build_term_patterns(terms_by_weight),
                map(self.terms.get, terms_by_weight),
            )
        )
        automaton = ahocorasick.Automaton()
        for pattern, weight in {
            **weights,
            **dict.fromkeys(_build_term_patterns(list(self.exceptions))),
        }.items():
            if pattern.strip():
                automaton.add_word(pattern, (len(pattern), weight))
        automaton.make_automaton()
        return automaton

    def _weights_in(self, normalized_text: str) -> list[float]:
        weights: dict[int, float] = {}
        excluded_positions: set[int] = set()
        for end, (length, weight) in (
            self._automaton.iter(f" {normalized_text} ") if self._automaton else ()
        ):
            start = end - length + 1
            if weight is None:
                excluded_positions.update(range(start, end))
            else:
                weights[start] = max(weight, weights.get(start, 0))
        return [
            weight
            for start, weight in weights.items()
            if start not in excluded_positions
        ]

    def _match(self, column: pa.Array) -> pa.StructArray:
        return self._measure(normalize_texts(to_python_strings(column)))

    def _match_folded(self, column: pa.Array) -> pa.StructArray:
        return self._measure(to_python_strings(column))

    def _measure(self, texts: list[str]) -> pa.StructArray:
        match_weights = [self._weights_in(text) for text in texts]
        densities = [
            sum(weights) / (text.count(" ") + 1 + _PRIOR_WORDS)
            for text, weights in zip(texts, match_weights)
        ]
        columns = [
            pa.array(densities, pa.float64()),
            pa.array(map(len, match_weights), pa.int64()),
        ]
        return pa.StructArray.from_arrays(columns, ["density", "n_matches"])


def join_labels(
    docs: DataFrame, labels: DataFrame, broadcast_threshold: int = BROADCAST_LABELS
) -> DataFrame:
    """Inner join documents to labels on ``doc_id``, returning the ``text`` and ``toxic`` columns for ``train``.

    Labels are much smaller than texts, so up to ``broadcast_threshold`` of them are broadcast. Above
    that, both sides are shuffled, and a shuffle hash join avoids sorting the texts.
    """
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(toxic) AS toxic"
    ).dropna()
    if valid_labels.count() <= broadcast_threshold:
        valid_labels = F.broadcast(valid_labels)
    elif not fits_broadcast(valid_labels):
        valid_labels = valid_labels.hint("shuffle_hash")
    return docs.select("doc_id", "text").join(valid_labels, "doc_id").drop("doc_id")


def train(
    labelled_docs: DataFrame,
    start: ToxicityModel = ToxicityModel(),
    *,
    min_lift: float = 12.0,
    min_evidence: float = 11.0,
    max_terms: int = 100_000,
) -> ToxicityModel:
    """Extend a model's lexicon and fit its coefficients on rows with non-null ``text`` and ``toxic`` of 0 or 1.

    A word or stem becomes a term if it is at least ``min_lift`` times as frequent in toxic texts as in
    clean ones, with a log-likelihood ratio of at least ``min_evidence``. Only the top ``max_terms`` by
    evidence are added, which bounds the size of the model sent to every executor. Returns ``start``
    unchanged unless both classes are present.
    """
    valid_rows = (
        labelled_docs.selectExpr("string(text) AS text", "int(toxic) AS toxic")
        .dropna()
        .filter("toxic IN (0, 1)")
    )
    normalized = execution.map_slices(
        valid_rows, _normalize_examples, "text STRING, toxic INT, n_words BIGINT"
    )
    examples = execution.materialize_result(
        labelled_docs.sparkSession, lambda: normalized
    )
    word_counts = dict(
        examples.groupBy("toxic")
        .agg(F.expr("double(greatest(sum(n_words), 1))"))
        .collect()
    )
    if len(word_counts) < 2:
        return start
    with bounded_tasks(examples):
        # If min_lift < 1, evidence can also come from being rare in toxic texts, so candidates cannot be pruned.
        term_stats = _term_evidence(
            examples,
            word_counts[1],
            word_counts[0],
            min_evidence if min_lift >= 1 else 0.0,
        )
        significant_terms = term_stats.filter(
            (F.col("lift") >= min_lift) & (F.col("evidence") >= min_evidence)
        )
        learned_terms = (
            significant_terms.orderBy(F.desc("evidence"), "term")
            .select("term", "weight", "toxic")
            .take(max_terms)
        )
    return _calibrate(
        replace(start, terms={**start.terms, **_drop_redundant_stems(learned_terms)}),
        examples,
    )


def _drop_redundant_stems(
    learned_terms: Sequence[tuple[str, float, float]],
) -> dict[str, float]:
    """Return weights by term, dropping stems that mostly match one learned word (e.g. "path*" and "pathetic")."""
    term_counts = {term: count for term, _, count in learned_terms}
    words = [term for term in term_counts if not term.endswith("*")]
    stems = (
        (f"{word[:stem_length]}*", term_counts[word])
        for word in words
        for stem_length in _STEM_LETTERS
    )
    redundant_stems = {
        stem for stem, count in stems if 2 * count > term_counts.get(stem, 0)
    }
    return {
        term: weight for term, weight, _ in learned_terms if term not in redundant_stems
    }


def _normalize_examples(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = normalize_texts(to_python_strings(batch["text"]))
    n_words = pa.array([text.count(" ") + bool(text) for text in texts], pa.int64())
    return pa.record_batch(
        {
            "text": pa.array(texts, pa.string()),
            "toxic": batch["toxic"],
            "n_words": n_words,
        }
    )


def _count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Count the occurrences of each word in normalized texts."""
    counts = pc.value_counts(_split_words(batch["text"]))
    return pa.record_batch(
        {"word": counts.field("values"), "uses": counts.field("counts")}
    )


def _count_terms_by_context(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Count each word and stem in normalized texts by ``context``, a hash of the two adjacent words."""
    words = TextBatch.of(batch["text"]).words()
    row_ids = arrays.lengths_to_segment_ids(words.counts)
    prev_hashes, next_hashes = (
        np.where(np.roll(row_ids, shift) == row_ids, np.roll(words.hashes, shift), 0)
        for shift in (1, -1)
    )
    prev_hashes[:1] = next_hashes[-1:] = 0
    contexts = (
        (arrays.mix64(prev_hashes) + next_hashes).astype(np.uint32).view(np.int32)
    )
    occurrences = pa.table(
        {
            "term": _split_words(batch["text"]),
            "context": contexts,
            "uses": np.ones(len(row_ids), np.int64),
        }
    )
    return _add_stem_counts(_sum_counts(occurrences))


def _split_words(normalized_texts: pa.Array) -> pa.Array:
    return pc.list_flatten(
        pc.split_pattern(
            normalized_texts.filter(pc.not_equal(normalized_texts, "")), " "
        )
    )


def _sum_counts(uses: pa.Table) -> pa.Table:
    keys = [name for name in uses.column_names if name != "uses"]
    return (
        uses.group_by(keys, use_threads=False)
        .aggregate([("uses", "sum")])
        .rename_columns({"uses_sum": "uses"})
    )


def _add_stem_counts(word_counts: pa.Table) -> pa.RecordBatch:
    """Append aggregated stem counts to the whole-word counts."""
    tables = [word_counts]
    for stem_length in _STEM_LETTERS:
        eligible_words = word_counts.filter(
            pc.greater_equal(pc.utf8_length(word_counts["term"]), stem_length)
        )
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(eligible_words["term"], 0, stem_length), "*", ""
        )
        tables.append(_sum_counts(eligible_words.set_column(0, "term", stems)))
    term_counts = pa.concat_tables(tables)
    return pa.record_batch(
        {name: term_counts[name].combine_chunks() for name in term_counts.column_names}
    )


def _vocabulary(texts: DataFrame, slice_bytes: int) -> DataFrame:
    """Count each distinct word in normalized texts, emitting a (``term``, ``uses``) row for it and each stem."""
    partial_counts = execution.map_slices(
        texts, _count_words, "word STRING, uses BIGINT", slice_bytes
    )
    word_counts = partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    stems = (
        F.expr(
            f"if(length(word) >= {stem_length}, left(word, {stem_length}) || '*', NULL)"
        )
        for stem_length in _STEM_LETTERS
    )
    return word_counts.select(
        F.explode(F.array("word", *stems)).alias("term"), "uses"
    ).dropna(subset="term")


def _term_evidence(
    examples: DataFrame, toxic_words: float, clean_words: float, min_evidence: float
) -> DataFrame:
    """Compute ``lift``, ``evidence`` and ``weight`` for every term that could reach ``min_evidence``.

    Duplicates of one toxic text would make all its rare words look toxic. The toxic count is therefore the
    effective number of contexts, which is 1 for any number of occurrences between the same two words.

    Clean occurrences only reduce a toxic term's evidence. Most of the vocabulary misses the threshold on
    toxic counts alone and is pruned. The remaining candidates grow with the corpus, so clean word counts
    are aggregated before the join: joining per slice would scale as slices times candidates.
    """
    base_rate = toxic_words / (toxic_words + clean_words)
    toxic_count = F.expr("toxic * toxic / squares")
    clean_count = F.expr("coalesce(clean, 0)")
    clean_texts, toxic_texts = (
        examples.filter(F.col("toxic") == label).select("text") for label in (0, 1)
    )
    slice_bytes = 4 * execution.SLICE_BYTES
    candidates = materialize(
        execution.map_slices(
            toxic_texts,
            _count_terms_by_context,
            "term STRING, context INT, uses BIGINT",
            slice_bytes,
        )
        .groupBy("term", "context")
        .agg(F.sum("uses").cast("double").alias("uses"))
        .groupBy("term")
        .agg(F.expr("sum(uses) AS toxic"), F.expr("sum(uses * uses) AS squares"))
        .filter(toxic_count * (_ROUNDING_ROOM - math.log(base_rate)) >= min_evidence)
    )
    clean_vocab = _vocabulary(clean_texts, slice_bytes)
    if candidates.count() <= _BROADCAST_TERMS:
        clean_vocab = clean_vocab.join(
            F.broadcast(candidates.select("term")), "term", "left_semi"
        )
    term_counts = candidates.join(
        clean_vocab.groupBy("term").agg(F.expr("double(sum(uses)) AS clean")),
        "term",
        "left",
    )
    toxic_rate = toxic_count / (toxic_count + clean_count)
    return term_counts.select(
        "term",
        "toxic",
        (toxic_count / toxic_words / ((clean_count + 0.5) / clean_words)).alias("lift"),
        (
            toxic_count * F.log(toxic_rate / base_rate)
            + F.coalesce(
                clean_count * F.log((1 - toxic_rate) / (1 - base_rate)), F.lit(0)
            )
        ).alias("evidence"),
        (toxic_count / (toxic_count + clean_count + 1)).alias("weight"),
    )


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit the coefficients to a histogram of the examples by Newton's method, with the current ones as the prior."""
    matches = execution.map_texts(examples, "text", model._match_folded, _MATCH_TYPE)
    with_density = examples.withColumn("density", matches["density"])
    histogram = with_density.groupBy(F.round(F.sqrt("density"), 3)).agg(
        F.count("*"), F.sum("toxic")
    )
    sqrt_densities, totals, toxic_counts = np.array(
        sorted(histogram.collect()), float
    ).T
    features = np.column_stack([np.ones_like(sqrt_densities), sqrt_densities])
    prior_mean = np.array([model.intercept, model.slope])
    prior_precision = np.diag(1 / np.square(_CURVE_DEVIATIONS))
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        predicted = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (
            totals * predicted - toxic_counts
        ) + prior_precision @ (coefficients - prior_mean)
        hessian = (
            features.T * (totals * predicted * (1 - predicted))
        ) @ features + prior_precision
        coefficients -= np.linalg.solve(hessian, gradient) / 2
    return replace(
        model, intercept=float(coefficients[0]), slope=float(coefficients[1])
    )
