"""Detect benchmark items in a corpus, even when their numbers, names or units have been changed.

A text's template is its sequence of lowercase tokens, with a typed placeholder in each slot: a number,
a unit, or a name. Adjacent tokens of the same type share one slot, so "Mary Jane" can replace "Alice" and
"forty-two" can replace "3". Sliding windows over the templates are hash-joined, as are literal windows,
which catch copies with different capitalisation. Windows that are mostly slots are common, so they are
compared in a second pass, only for candidate document-item pairs found by the other windows. The matching
windows in each region of a document are then checked for slot consistency: a re-parameterised question
replaces a value with the same new value throughout, and keeps distinct names distinct.

Uses only built-in DataFrame functions. Tokens are stored as 64-bit hashes.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import bloom
from tillhouse.runtime import materialize

# English words that fill a slot, and words that are never treated as names even when capitalised.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen half twice""".split()
UNITS = """% percent $ € £ ¥ dollar dollars euro euros cent cents
    mm cm km meter meters metre metres kilometer kilometers kilometre kilometres inch inches foot feet ft yard
    yards mile miles mph mg kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons
    ml liter liters litre litres gallon gallons cup cups degrees
    second seconds minute minutes hour hours day days week weeks month months year years""".split()
FUNCTION_WORDS = """a after all an and are as at be before but by can did do does each every find for from given he
    her his how if in is it its let no not of on or she so suppose that the their then there these they this to
    was we were what when where which while who why will with you""".split()

# Broadcast the index if its windows cover at most this many tokens (about 130 MB). A larger index is shuffled,
# along with the corpus windows that pass a Bloom filter built from it.
BROADCAST_TOKENS = 3_200_000

# Scripts written without spaces: Thai, Lao, Tibetan, Myanmar, Khmer, the Tai scripts, kana, Bopomofo, Han and Yi.
_UNSPACED_SCRIPT_RANGES = r"฀-႟ក-៿ᥐ-᧟ᨠ-᪯々-ㄯㆠ-ㇿ㐀-꒏豈-﫿" r"ｦ-ﾟ\x{20000}-\x{3FFFF}"
# Check the single wide range first, since it rejects most characters immediately.
_UNSPACED_SCRIPT_PATTERN = r"[฀-\x{3FFFF}&&[" + _UNSPACED_SCRIPT_RANGES + "]]"
_NUMBER_OR_SYMBOL_PATTERN = (
    r"[0-9]++(?:[.,][0-9]++){0,8}|[$€£¥](?= ?[0-9])|[$€£¥%](?<=[0-9] ?.)"
)
_TOKEN_PATTERN = r"[\p{L}\p{M}]++|" + _NUMBER_OR_SYMBOL_PATTERN
_TOKEN_OR_LETTER_PATTERN = (
    r"[\p{L}\p{M}&&[^"
    + _UNSPACED_SCRIPT_RANGES
    + r"]]++|\p{L}\p{M}*+|"
    + _NUMBER_OR_SYMBOL_PATTERN
)
_NUMBER, _UNIT, _NAME = _SLOT_TYPES = 1, 2, 3
_MATCH_COLUMNS = ["doc_id", "text_hash", "item_hash", "item_tokens"]
_DOCUMENT_WINDOW_COLUMNS = [
    "doc_id",
    "text_hash",
    "start",
    "window_hash",
    "bounds",
    "covered",
]

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Decontaminator:
    """Matches documents (``doc_id``, ``text``) against a benchmark (``item_id``, ``text``).

    A region of a document matches an item if windows of ``window`` tokens cover at least ``min_tokens``
    of the item's tokens, or a ``min_coverage`` fraction of them, and at least a ``min_consistency`` fraction
    of the covered slots are consistent. Windows belong to the same region while their alignment drifts by at
    most ``max_drift`` tokens, e.g. after an inserted word. A slot whose length changed counts as one token,
    and two values are considered equal if they share a token.

    A seed is a window with at least ``min_literals`` non-slot tokens. In a region with a seed, all of the
    item's windows count. A region without a seed must match the item's entire template. If that template has
    only slots and function words, like "Room 1 and 2", it needs at least ``min_literals`` of them, excluding
    changed names.

    In scripts written without spaces, each letter is a token. Items shorter than a window must match in full.
    Items shorter than ``min_item_tokens`` are indistinguishable from ordinary prose and never match; their count
    is logged as a warning. Null or empty texts never match, on either side. Rows with duplicate IDs share their
    matches, documents with a null ID have no matches, and other columns are never read.
    """

    window: int = 8
    min_tokens: int = 13
    min_coverage: float = 0.7
    min_consistency: float = 0.75
    min_literals: int = 4
    min_item_tokens: int = 5
    max_drift: int = 4
    broadcast_tokens: int = BROADCAST_TOKENS

    def matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the best match for each document-item pair.

        Columns: ``doc_id``, ``item_id``, ``coverage``, ``consistency``, ``changed_slots`` (0 for a verbatim
        copy), and ``first_token`` and ``last_token`` (1-based positions in the document).
        """
        item_ids = benchmark.selectExpr("item_id", "xxhash64(text) AS item_hash")
        best_match = F.max(
            F.struct(
                "coverage", "consistency", "changed_slots", "first_token", "last_token"
            )
        )
        return (
            self._matching_places(docs, benchmark)
            .join(item_ids, "item_hash")
            .groupBy("doc_id", "item_id")
            .agg(best_match.alias("best"))
            .select("doc_id", "item_id", "best.*")
        )

    def report(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``contaminated``, maximum ``coverage`` and per-item ``matches`` for each input row."""
        matches = self.matches(docs, benchmark)
        matches_by_doc = matches.groupBy("doc_id").agg(
            F.max("coverage").alias("coverage"),
            F.sort_array(F.collect_list(F.struct(*matches.columns[1:]))).alias(
                "matches"
            ),
        )
        return (
            docs.select("doc_id")
            .join(matches_by_doc, "doc_id", "left")
            .selectExpr(
                "doc_id",
                "matches IS NOT NULL AS contaminated",
                "coalesce(coverage, 0) AS coverage",
                "coalesce(matches, array()) AS matches",
            )
        )

    def clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop documents that match any benchmark item and return the remaining rows unchanged."""
        return docs.join(
            self._matching_places(docs, benchmark).select("doc_id").distinct(),
            "doc_id",
            "left_anti",
        )

    def _matching_places(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        regions = self._places(self._window_hits(docs, benchmark))
        has_min_overlap = (F.col("matched") >= self.min_tokens) | (
            F.col("coverage") >= self.min_coverage
        )
        is_distinctive = F.col("has_content") | (
            F.col("steady_forms") >= self.min_literals
        )
        is_full_match = (
            (F.col("missed") == 0)
            & (F.col("matched") >= self.min_item_tokens)
            & is_distinctive
        )
        return regions.filter(
            has_min_overlap
            & (F.col("seeded") | is_full_match)
            & (F.col("consistency") >= self.min_consistency)
        )

    def _index(self, benchmark: DataFrame) -> DataFrame:
        """Index the literal and template windows of each distinct benchmark text, with their tokens and types.

        Windows flagged ``sought`` are joined against the full corpus: all seeds, or one window if there is no seed.
        """
        if num_short_items := benchmark.filter(
            F.size(_tokenize()) < self.min_item_tokens
        ).count():
            logger.warning(
                "%d benchmark items have under %d tokens and match nothing",
                num_short_items,
                self.min_item_tokens,
            )
        items = (
            _build_token_representations(benchmark.select("text").distinct())
            .selectExpr(
                "*",
                "size(literal) AS item_tokens",
                f"least(size(forms), {self.window}) AS width",
            )
            .filter(F.col("item_tokens") >= self.min_item_tokens)
            .filter(
                (F.size("forms") >= self.min_literals)
                | F.exists("forms", _is_content_word)
            )
        )
        literals = F.filter(
            F.expr("slice(forms, start, width)"), lambda form: ~form.isin(*_SLOT_TYPES)
        )
        by_literal_count = Window.partitionBy("text_hash", "is_template").orderBy(
            F.desc("literals"), "item_start"
        )
        return (
            _build_sliding_windows(items)
            .withColumn("literals", F.size(literals))
            .selectExpr(
                "window_hash",
                "text_hash",
                "is_template",
                "literals",
                f"literals >= {self.min_literals} AS seed",
                "item_tokens",
                "start AS item_start",
                "bounds AS item_bounds",
                "covered AS item_covered",
                "slice(types, bounds[0], size(covered)) AS types",
            )
            .withColumn(
                "sought", F.col("seed") | (F.row_number().over(by_literal_count) == 1)
            )
            .withColumnRenamed("text_hash", "item_hash")
            .drop("is_template", "literals")
            .distinct()
        )

    def _window_hits(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        index = materialize(self._index(benchmark))
        docs = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
        index_stats = (
            index.groupBy("sought", F.size("item_bounds") - 1)
            .agg(F.sum(F.size("types")))
            .collect()
        )
        tokens_by_width = {
            width: num_tokens
            for is_first_pass, width, num_tokens in index_stats
            if is_first_pass
        }
        windows = _build_document_windows(
            docs, sorted(tokens_by_width) or [self.window]
        ).select(_DOCUMENT_WINDOW_COLUMNS)
        first_pass_index = index.filter("sought")
        if sum(tokens_by_width.values()) <= self.broadcast_tokens:
            hits = windows.join(F.broadcast(first_pass_index), "window_hash")
        else:
            # Without the hint, Spark estimates the windows to be as small as their texts and might broadcast them.
            hits = bloom.apply_bloom_filter(
                windows, first_pass_index, "window_hash"
            ).join(first_pass_index.hint("merge"), "window_hash")
        if all(row.sought for row in index_stats):
            return hits
        hits = materialize(hits)
        return hits.unionByName(
            self._remaining_hits(docs, hits, index.filter("NOT sought"))
        )

    def _remaining_hits(
        self, docs: DataFrame, hits: DataFrame, remaining_index: DataFrame
    ) -> DataFrame:
        """Match each item's windows in ``remaining_index`` against documents where it already has ``hits``."""
        candidate_index = materialize(
            hits.select("doc_id", "text_hash", "item_hash")
            .distinct()
            .join(remaining_index, "item_hash")
        )
        candidate_docs = docs.join(
            materialize(candidate_index.select("doc_id").distinct()), "doc_id", "semi"
        )
        windows = _build_document_windows(candidate_docs, [self.window]).select(
            _DOCUMENT_WINDOW_COLUMNS
        )
        filtered_windows = bloom.apply_bloom_filter(
            windows, candidate_index, "window_hash"
        )
        return filtered_windows.join(
            candidate_index.hint("merge"), ["window_hash", "doc_id", "text_hash"]
        )

    def _places(self, hits: DataFrame) -> DataFrame:
        """Return one row per document region aligned with an item, with its coverage and slot consistency."""
        by_shift = Window.partitionBy(*_MATCH_COLUMNS).orderBy("shift")
        # A window spanning a slot whose length changed has multiple shifts, so it links the windows on either side.
        shifts = F.zip_with(
            "bounds",
            "item_bounds",
            lambda doc_bound, item_bound: doc_bound - item_bound,
        )
        prev_max_shift = F.max("widest_shift").over(
            by_shift.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_region_start = (F.col("shift") - prev_max_shift > self.max_drift).cast("int")
        # A list of values also matches itself at other offsets. Prefer seeds, then the offset with the most windows.
        support = F.count("*").over(
            Window.partitionBy(*_MATCH_COLUMNS, "place", "offset")
        )
        best_alignment_sql = """min(struct(
            if(seed, NULL, struct(-support, offset)) AS precedence,
            found != expected AS changed, size(found), first, type, expected, found, form
        )) AS best"""
        is_changed_name = F.col("best.changed") & (F.col("best.type") == _NAME)
        has_conflict_sql = f"""exists(slots, other -> other.type = slot.type AND if(
            arrays_overlap(other.expected, slot.expected),
            NOT arrays_overlap(other.found, slot.found),
            other.found = slot.found AND slot.type = {_NAME}
        ))"""
        return (
            hits.repartition("doc_id")
            .withColumns(
                {"shift": F.array_min(shifts), "widest_shift": F.array_max(shifts)}
            )
            .withColumn("jumps", F.coalesce(is_region_start, F.lit(0)))
            .withColumn("place", F.sum("jumps").over(by_shift))
            .withColumn("offset", F.col("start") - F.col("item_start"))
            .withColumn("support", support)
            .transform(_align_tokens)
            .groupBy(*_MATCH_COLUMNS, "place", "position")
            .agg(F.expr(best_alignment_sql), F.bool_or("seed").alias("seed"))
            .withColumns(
                {
                    "form": F.col("best.form"),
                    "best": F.col("best").dropFields("precedence", "form"),
                }
            )
            .groupBy(*_MATCH_COLUMNS, "place")
            .agg(
                F.size(F.collect_set("best.first")).alias("matched"),
                (F.col("item_tokens") - F.count("*")).alias("missed"),
                F.expr(
                    "bigint(size(collect_set(best.first) FILTER (WHERE best.changed))) AS changed_slots"
                ),
                F.min("best.first").alias("first_token"),
                F.expr("max(best.first + size(best.found) - 1) AS last_token"),
                F.expr(
                    f"collect_set(best) FILTER (WHERE best.type IN {_SLOT_TYPES}) AS slots"
                ),
                F.bool_or("seed").alias("seeded"),
                F.bool_or(_is_content_word(F.col("best.type"))).alias("has_content"),
                F.size(F.collect_set(F.when(~is_changed_name, F.col("form")))).alias(
                    "steady_forms"
                ),
            )
            .selectExpr(
                "*",
                "matched / (matched + missed) AS coverage",
                f"1 - size(filter(slots, slot -> {has_conflict_sql})) / greatest(size(slots), 1) AS consistency",
            )
        )


def _align_tokens(hits: DataFrame) -> DataFrame:
    """Explode each window hit into one row per item ``position``, with the ``expected`` and ``found`` tokens.

    ``first`` is the document position where ``found`` starts. Slots of equal length are compared token by token;
    other slots are compared as a whole.
    """
    return (
        hits.selectExpr("*", "explode(sequence(0, size(bounds) - 2)) AS step")
        .selectExpr(
            "*",
            "bounds[step + 1] - bounds[step] AS length",
            "item_bounds[step + 1] - item_bounds[step] AS item_length",
            "explode(sequence(item_bounds[step], item_bounds[step + 1] - 1)) AS position",
        )
        .selectExpr("*", "length = item_length AS by_token")
        .selectExpr("*", "if(by_token, position - item_bounds[step], 0) AS skipped")
        .selectExpr(
            *_MATCH_COLUMNS,
            "place",
            "position",
            "seed",
            "offset",
            "support",
            "item_start + step AS form",
            "bounds[step] + skipped AS first",
            "types[position - item_bounds[0]] AS type",
            """slice(
                item_covered, item_bounds[step] - item_bounds[0] + skipped + 1, if(by_token, 1, item_length)
            ) AS expected""",
            "slice(covered, bounds[step] - bounds[0] + skipped + 1, if(by_token, 1, length)) AS found",
        )
    )


def _build_document_windows(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    return _build_sliding_windows(
        _build_token_representations(docs, "doc_id").withColumn(
            "width", F.explode(F.array(*map(F.lit, widths)))
        )
    )


def _build_sliding_windows(representations: DataFrame) -> DataFrame:
    """Return one row per window of ``width`` forms, with its hash, ``covered`` tokens and form ``bounds``."""
    return (
        representations.filter("size(forms) >= width")
        .selectExpr("*", "explode(sequence(1, size(forms) - width + 1)) AS start")
        .selectExpr(
            "*",
            "xxhash64(slice(forms, start, width)) AS window_hash",
            "slice(edges, start, width + 1) AS bounds",
            "slice(literal, edges[start - 1], edges[start + width - 1] - edges[start - 1]) AS covered",
        )
    )


def _tokenize() -> Column:
    """Tokenize ``text``. The two patterns are equivalent without unspaced scripts, and the word pattern is faster."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    letter_tokens, word_tokens = (
        F.regexp_extract_all(text, F.lit(pattern), 0)
        for pattern in (_TOKEN_OR_LETTER_PATTERN, _TOKEN_PATTERN)
    )
    return F.when(text.rlike(_UNSPACED_SCRIPT_PATTERN), letter_tokens).otherwise(
        word_tokens
    )


def _build_token_representations(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return two rows per text: one with its ``literal`` token hashes as ``forms``, and one with its template.

    ``edges`` holds the 1-based token position where each form starts, followed by the end of the text. ``types`` is
    ``literal`` with every slot token replaced by its placeholder.
    """
    is_form_boundary_sql = f"at = 1 OR at > size(types) OR types[at - 1] != types[at - 2] OR types[at - 1] NOT IN {_SLOT_TYPES}"
    template_sql = (
        "transform(slice(slot_edges, 1, size(slot_edges) - 1), at -> types[at - 1])"
    )
    representations = [
        F.expr("struct(literal AS forms, token_edges AS edges, false AS is_template)"),
        F.expr("struct(template AS forms, slot_edges AS edges, true AS is_template)"),
    ]
    return (
        df.select(
            *passthrough_cols,
            F.xxhash64("text").alias("text_hash"),
            _tokenize().alias("tokens"),
        )
        .withColumn(
            "literal", F.transform("tokens", lambda token: F.xxhash64(F.lower(token)))
        )
        .withColumn("types", F.zip_with("tokens", "literal", _to_template_token))
        .withColumn("token_edges", F.expr("sequence(1, size(literal) + 1)"))
        .withColumn(
            "slot_edges", F.expr(f"filter(token_edges, at -> {is_form_boundary_sql})")
        )
        .withColumn("template", F.expr(template_sql))
        .select(
            *passthrough_cols,
            "text_hash",
            "literal",
            "types",
            F.inline(F.array(*representations)),
        )
    )


def _is_in_word_list(literal: Column, words: Sequence[str]) -> Column:
    return literal.isin([F.xxhash64(F.lit(word)) for word in words])


def _is_content_word(form: Column) -> Column:
    return ~form.isin(*_SLOT_TYPES) & ~_is_in_word_list(form, FUNCTION_WORDS)


def _to_template_token(token: Column, literal: Column) -> Column:
    is_mixed_case = (F.xxhash64(token) != literal) & (token != F.upper(token))
    return (
        F.when(
            (token < ":") & (token >= "0") | _is_in_word_list(literal, NUMBER_WORDS),
            _NUMBER,
        )
        .when(_is_in_word_list(literal, UNITS), _UNIT)
        .when(is_mixed_case & ~_is_in_word_list(literal, FUNCTION_WORDS), _NAME)
        .otherwise(literal)
    )
