"""Exact top-k BM25 retrieval over a sharded corpus.

Document frequencies and mean document length are computed over the whole corpus, so scores do not depend
on sharding and the global top k is a subset of the per-shard top-k results. Neither side is broadcast:
each (query block, shard) pair, or tile, runs in one task, which indexes the shard one segment at a time
(see ``wand``) and carries each query's score threshold across segments.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import arrays, execution
from tillhouse.llm.text import (
    CodePointBatch,
    TextBatch,
    WordSpans,
    lower_alphanumeric,
    to_python_strings,
)
from tillhouse.llm.wand import TopKRankings, BM25Saturation, SegmentIndex
from tillhouse.runtime import materialize

_COUNTING_BYTES = 2**23

# Per-document overhead, in words, added to the segment size to bound the number of documents per segment.
_WORDS_PER_ROW = 64


@dataclass(frozen=True)
class Bm25Search:
    """Ranks documents (``doc_id``, ``text``) for queries (``query_id``, ``text``).

    Terms are the lowercased alphanumeric runs in the full text. Each occurrence of a term in the
    query adds ``idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / mean length))``, where
    ``idf = ln(1 + (N - df + 0.5) / (df + 0.5))``. The size settings limit per-task memory and do not
    affect results.
    """

    k: int = 10
    k1: float = 1.2
    b: float = 0.75
    shard_bytes: int = 2**26
    segment_words: int = 2**20
    query_block_terms: int = 2**21

    def top_k(self, docs: DataFrame, queries: DataFrame) -> DataFrame:
        """Return each query's top k as ``query_id``, ``rank`` (one-based), ``doc_id`` and ``score`` (six decimals).

        Ties are broken by ascending ``doc_id``. Only documents that share a term with the query are ranked,
        so null or empty text never matches, although such documents still count toward N. Rows with a
        duplicate ``doc_id`` are ranked separately; rows with the same ``query_id`` are merged into one query
        using each term's maximum count. Rows with a null id are dropped and other columns are ignored.
        """
        doc_texts = docs.selectExpr(
            "bigint(doc_id) AS id", "string(text) AS text"
        ).filter("id IS NOT NULL")
        query_texts = queries.selectExpr(
            "bigint(query_id) AS id", "string(text) AS text"
        ).filter("id IS NOT NULL")

        def compute_top_k() -> DataFrame:
            schema = "term BIGINT, docs BIGINT, uses BIGINT"
            partial_counts = execution.map_slices(
                doc_texts.select("text"), _count_terms, schema, _COUNTING_BYTES
            )
            frequencies = materialize(
                partial_counts.groupBy("term")
                .sum("docs", "uses")
                .toDF(*partial_counts.columns)
            )
            total_docs = doc_texts.count()
            total_words = frequencies.agg(F.sum("uses")).first()[0] or 1
            weighted_queries = materialize(
                _weight_query_terms(query_texts, frequencies, total_docs)
            )
            saturation = BM25Saturation(
                self.k1, self.b, total_words / max(total_docs, 1)
            )
            candidates = self._tiles(doc_texts, weighted_queries).mapInArrow(
                lambda batches: self._search_tiles(batches, saturation),
                "query_id BIGINT, doc_id BIGINT, score DOUBLE",
            )
            rank = F.row_number().over(
                Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
            )
            return candidates.select(
                "query_id", rank.alias("rank"), "doc_id", "score"
            ).filter(F.col("rank") <= self.k)

        return execution.materialize_result(docs.sparkSession, compute_top_k)

    def _tiles(self, docs: DataFrame, queries: DataFrame) -> DataFrame:
        """Build one partition per (query block, shard) pair, with queries sorted before documents."""
        total_bytes = execution.estimate_text_bytes(docs)
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        num_shards = max(
            round(total_bytes / self.shard_bytes),
            min(
                parallelism, execution.count_chunks(total_bytes, execution.SLICE_BYTES)
            ),
        )
        num_blocks = execution.count_chunks(
            queries.agg(F.sum(F.size("terms"))).first()[0] or 0, self.query_block_terms
        )
        query_side = queries.selectExpr(
            "*",
            f"int(pmod(xxhash64(id), {num_blocks})) AS block",
            f"explode(sequence(0, {num_shards - 1})) AS shard",
        )
        doc_side = docs.filter("text IS NOT NULL").selectExpr(
            "*",
            f"explode(sequence(0, {num_blocks - 1})) AS block",
            f"int(pmod(xxhash64(id), {num_shards})) AS shard",
        )
        combined = query_side.unionByName(
            doc_side, allowMissingColumns=True
        ).selectExpr(
            f"block * {num_shards} + shard AS tile",
            "text IS NOT NULL AS is_doc",
            "id",
            "text",
            "terms",
            "weights",
        )
        return combined.repartitionById(
            num_blocks * num_shards, "tile"
        ).sortWithinPartitions("tile", "is_doc")

    def _search_tiles(
        self, batches: Iterator[pa.RecordBatch], saturation: BM25Saturation
    ) -> Iterator[pa.RecordBatch]:
        queries_by_tile = {}
        for (tile, is_doc), tile_batches in groupby(
            _split_by_tile_and_side(batches), key=_get_tile_and_side
        ):
            if not is_doc:
                queries_by_tile = {tile: pa.Table.from_batches(tile_batches)}
            elif (queries := queries_by_tile.get(tile)) is not None:
                (terms, query_lengths), (weights, _) = map(
                    arrays.flatten_lists, (queries["terms"], queries["weights"])
                )
                rankings = TopKRankings(
                    terms.view(np.uint64), weights, query_lengths, self.k
                )
                for segment in self._segments(tile_batches):
                    SegmentIndex(*segment, saturation).search(rankings)
                query_idx, result_idx = np.nonzero(rankings.scores)
                columns = {
                    "doc_id": rankings.ids[query_idx, result_idx],
                    "score": rankings.scores[query_idx, result_idx],
                }
                yield pa.record_batch(
                    {"query_id": queries["id"].to_numpy()[query_idx], **columns}
                )

    def _segments(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[Iterable[np.ndarray]]:
        """Yield document ids, lengths and word hashes in segments of about ``segment_words`` words."""
        pending, segment_size = [], 0
        for batch in batches:
            for row_slice in execution.slice_by_bytes(
                batch["text"], min(execution.SLICE_BYTES, self.segment_words)
            ):
                words = _extract_terms(batch["text"][row_slice])
                pending.append(
                    (
                        batch["id"][row_slice].to_numpy().copy(),
                        words.counts,
                        words.hashes,
                    )
                )
                segment_size += len(words.hashes) + len(words.counts) * _WORDS_PER_ROW
                if segment_size >= self.segment_words:
                    yield map(np.concatenate, zip(*pending))
                    pending, segment_size = [], 0
        if pending:
            yield map(np.concatenate, zip(*pending))


def _extract_terms(texts: pa.Array) -> WordSpans:
    normalized_texts = CodePointBatch.of(
        to_python_strings(texts), lower_alphanumeric
    ).strings()
    return TextBatch.of(pa.array(normalized_texts, pa.large_string())).words()


def _build_postings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the term hash, row index and term frequency of each distinct term in each text, sorted by term."""
    chunks = [
        (words.hashes, words.counts)
        for words in (
            _extract_terms(texts[row_slice])
            for row_slice in execution.slice_by_bytes(texts)
        )
    ]
    hashes, lengths = map(np.concatenate, zip(*chunks))
    terms = arrays.Groups(hashes)
    posting_keys, counts = arrays.value_counts(
        terms.spread(np.arange(len(terms.keys)) * len(texts))
        + arrays.lengths_to_segment_ids(lengths)
    )
    term_indices, rows = np.divmod(posting_keys, len(texts))
    return terms.keys[term_indices].view(np.int64), rows, counts


def _count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    terms, _, counts = _build_postings(batch["text"])
    run_starts = np.flatnonzero(arrays.mark_run_starts(terms))
    doc_frequencies = np.diff(run_starts, append=len(terms))
    total_counts = np.add.reduceat(counts, run_starts)
    return pa.record_batch(
        {"term": terms[run_starts], "docs": doc_frequencies, "uses": total_counts}
    )


def _extract_query_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    terms, rows, counts = _build_postings(batch["text"])
    return pa.record_batch(
        {"id": batch["id"].take(rows), "term": terms, "repeats": counts}
    )


def _weight_query_terms(
    queries: DataFrame, frequencies: DataFrame, total_docs: int
) -> DataFrame:
    """Return each query's ``terms`` that occur in the corpus and their ``weights`` (query term frequency * IDF)."""
    idf = F.log1p((total_docs - F.col("docs") + 0.5) / (F.col("docs") + 0.5))
    return (
        execution.map_slices(
            queries, _extract_query_terms, "id BIGINT, term BIGINT, repeats BIGINT"
        )
        .join(frequencies, "term")
        .repartition("id")
        .groupBy("id", "term")
        .agg(F.max(F.col("repeats") * idf).alias("weight"))
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("pairs"))
        .selectExpr("id", "pairs.term AS terms", "pairs.weight AS weights")
    )


def _split_by_tile_and_side(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        run_starts = np.flatnonzero(
            arrays.mark_run_starts(
                np.asarray(batch["tile"]), np.asarray(batch["is_doc"])
            )
        )
        for start, end in pairwise([*run_starts.tolist(), len(batch)]):
            yield batch[start:end]


def _get_tile_and_side(part: pa.RecordBatch) -> tuple[int, bool]:
    return part["tile"][0].as_py(), part["is_doc"][0].as_py()
