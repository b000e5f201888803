"""Byte-level substring deduplication using Burrows-Wheeler indexes over size-bounded shards.

A suffix array of the whole corpus would not fit on one machine, and one per partition would miss most
duplicates. Text is therefore sharded by content. Every minimum-length window has a winnowing
fingerprint, identical windows have the same fingerprint, and the fingerprint alone determines the shard,
so all copies of a window are co-located in one index:

* A fingerprint that occurs in only one document needs no shard.
* A rare fingerprint is routed by the location of one representative occurrence. The fingerprints of a
  duplicated passage choose the same route, so the passage is shuffled whole rather than as overlapping
  windows.
* A common fingerprint is routed by its own hash, which spreads a widely shared passage across shards.
* A hot fingerprint's passages could overflow any shard. They are exploded into individual windows and
  aggregated, which gives the same result as the index.

Identical passages are indexed once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays, bwt, execution
from tillhouse.llm.census import (
    BLOCK_BYTES,
    MAX_DOC_ID,
    Block,
    BlockedCorpus,
    KeyAggregation,
    compute_frequency_levels,
    count_cross_document_occurrences,
)
from tillhouse.llm.text import SPANS_TYPE, TextBatch, winnow
from tillhouse.operators.joins import lookup
from tillhouse.runtime import materialize

_CHUNK_BYTES = 4096
_SEGMENT_WINDOWS = 64
_SHARDS_PER_TASK = 32
_PLACEMENT_DTYPE = np.dtype([("level", "u1"), ("stretch", "u4")])


@dataclass(frozen=True)
class ShardingConfig:
    """Sharding settings. They bound per-task memory and never affect the result.

    A fingerprint is rare up to ``2**rare_level`` occurrences and hot above ``2**common_level``.
    """

    block_bytes: int = BLOCK_BYTES
    shard_bytes: int = 2**17
    rare_level: int = 6
    common_level: int = 14


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 50,
    *,
    whole_characters: bool = False,
    carry: Sequence[str] = (),
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Remove every ``min_length``-byte substring that also occurs in a document with a smaller id.

    Texts are compared as UTF-8 bytes. Substrings never cross document boundaries, may overlap, and are
    matched against the original input. With ``whole_characters``, removed spans are widened to character
    boundaries so that the output remains valid UTF-8.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the remaining bytes as ``kept``, the maximal
    removed ``spans``, and the passthrough columns in ``carry``. Other columns are ignored. Null text is
    treated as empty, and text shorter than the minimum length is unchanged. Rows with the same id are
    not deduplicated against each other; null ids sort last.
    """
    if min_length < 1:
        raise ValueError("the minimum length is at least one byte")
    spark = docs.sparkSession
    search = _RepeatSearch(min_length, sharding)
    corpus = BlockedCorpus(docs, sharding.block_bytes, carry)

    def find_min_doc_ids() -> DataFrame:
        placements = corpus.ask(_PLACEMENT_AGGREGATION, search.count_fingerprints)
        schema = "block INT, route BIGINT, passage BINARY, doc_id BIGINT, positions ARRAY<BIGINT>"
        candidates = corpus.map(search.shared_passages, schema, placements)
        passages = materialize(
            candidates.withColumn("digest", F.unhex(F.md5("passage")))
        )
        distinct_passages = passages.groupBy("digest", "route", "passage").agg(
            F.min("doc_id").alias("doc_id")
        )
        num_shards = execution.count_chunks(
            passages.agg(F.sum(F.length("passage"))).first()[0] or 0,
            sharding.shard_bytes,
        )
        index_matches = search.holders_from_indexes(
            distinct_passages.filter("route IS NOT NULL"), num_shards
        )
        hot_key_matches = search.holders_from_windows(
            distinct_passages.filter("route IS NULL")
        )
        occurrences = passages.select("block", "digest", "positions")
        return occurrences.join(
            index_matches.unionByName(hot_key_matches), "digest"
        ).drop("digest")

    min_doc_ids = execution.materialize_result(spark, find_min_doc_ids)
    remove_spans = partial(_remove_duplicate_spans, whole_characters=whole_characters)
    return corpus.per_document(
        corpus.map_with,
        remove_spans,
        f"n_bytes BIGINT, kept BINARY, spans {SPANS_TYPE}",
        min_doc_ids,
    )


def _compute_placements(
    key: np.ndarray, count: np.ndarray, stretch: np.ndarray
) -> np.ndarray:
    groups = arrays.Groups(key)
    placements = np.zeros(len(groups.keys), _PLACEMENT_DTYPE)
    placements["level"] = compute_frequency_levels(groups, count)
    placements["stretch"] = np.where(
        placements["level"] > 0, groups.reduce(np.minimum, stretch), 0
    )
    return groups.spread(placements)


_PLACEMENT_AGGREGATION = KeyAggregation(
    {"count": "u2", "stretch": "u4"}, _compute_placements, _PLACEMENT_DTYPE
)


@dataclass(frozen=True)
class _RepeatSearch:
    """Finds the minimum document id for every window that may occur in multiple documents.

    Both strategies (index search and window aggregation) return a passage's ``digest`` and three parallel
    arrays: ``holders[i]`` is the minimum document id of the windows in bytes ``starts[i]`` to ``ends[i]``.
    """

    length: int
    sharding: ShardingConfig

    def count_fingerprints(self, block: Block) -> tuple[np.ndarray, dict]:
        starts, _, fingerprints = self._segments(block.texts)
        groups = arrays.Groups(fingerprints)
        row_ids = arrays.find_segment_ids(block.texts.offsets, starts)
        chunk_indices = (starts - block.texts.offsets[row_ids]) // _CHUNK_BYTES
        chunk_hashes = arrays.mix64(
            arrays.mix64(block.ids)[row_ids] + chunk_indices.view(np.uint64)
        ).astype(np.uint32)
        return groups.keys, {
            "count": count_cross_document_occurrences(groups, row_ids),
            "stretch": groups.reduce(np.minimum, chunk_hashes),
        }

    def shared_passages(self, block: Block, placements: np.ndarray) -> pa.Table:
        """Return the block's distinct candidate passages, each with its routing key and positions."""
        starts, ends, fingerprints = self._segments(block.texts)
        segment_placements = arrays.Groups(fingerprints).spread(placements)
        is_shared = segment_placements["level"] > 0
        starts = starts[is_shared]
        ends = ends[is_shared]
        fingerprints = fingerprints[is_shared]
        segment_placements = segment_placements[is_shared]
        is_rare = segment_placements["level"] <= self.sharding.rare_level
        routing_keys = np.where(
            is_rare, segment_placements["stretch"], fingerprints
        ).view(np.int64)

        is_passage_start = arrays.mark_run_starts(routing_keys) | ~is_rare
        is_passage_start[1:] |= starts[1:] != ends[:-1]
        starts = starts[is_passage_start]
        ends = ends[np.roll(is_passage_start, -1)] + self.length - 1
        occurrences = {
            "route": pa.array(
                routing_keys[is_passage_start],
                mask=segment_placements["level"][is_passage_start]
                > self.sharding.common_level,
            ),
            "passage": arrays.to_binary_array(
                block.texts.data[arrays.concat_ranges(starts, ends - starts)],
                ends - starts,
            ),
            "doc_id": block.ids[arrays.find_segment_ids(block.texts.offsets, starts)],
            "start": starts,
        }
        grouped = pa.table(occurrences).group_by(
            ["route", "passage"], use_threads=False
        )
        passages = grouped.aggregate([("doc_id", "min"), ("start", "list")])
        passages = passages.rename_columns(
            {"doc_id_min": "doc_id", "start_list": "positions"}
        )
        return passages.add_column(
            0, "block", pa.array(np.full(len(passages), block.number, np.int32))
        )

    def holders_from_indexes(self, passages: DataFrame, num_shards: int) -> DataFrame:
        num_partitions = execution.choose_num_partitions(
            passages.sparkSession, execution.count_chunks(num_shards, _SHARDS_PER_TASK)
        )
        sharded = passages.selectExpr(
            f"pmod(xxhash64(route), {num_shards}) AS shard",
            "digest",
            "passage",
            "doc_id",
        )
        schema = (
            "digest BINARY, starts ARRAY<INT>, ends ARRAY<INT>, holders ARRAY<BIGINT>"
        )
        by_shard = sharded.repartition(num_partitions, "shard").groupBy("shard")
        return by_shard.applyInArrow(lambda shard: self._search_shard(shard), schema)

    def holders_from_windows(self, passages: DataFrame) -> DataFrame:
        starts = passages.selectExpr(
            "*", f"explode(sequence(0, length(passage) - {self.length})) AS start"
        )
        # Materialize, or Spark would estimate the windows at their pre-explode size and might broadcast them.
        windows = materialize(
            starts.selectExpr(
                "digest",
                "doc_id",
                "start",
                f"substring(passage, start + 1, {self.length}) AS window",
            )
        )
        min_doc_ids = materialize(
            windows.groupBy("window").agg(F.min("doc_id").alias("holder"))
        )
        joined = lookup(
            windows.drop("doc_id"),
            min_doc_ids,
            ["window"],
            spread_by="digest",
            how="inner",
        )
        spans = joined.groupBy("digest").agg(
            F.collect_list(F.struct("start", "holder")).alias("pieces")
        )
        ends_expr = f"transform(pieces.start, start -> start + {self.length}) AS ends"
        return spans.selectExpr(
            "digest", "pieces.start AS starts", ends_expr, "pieces.holder AS holders"
        )

    def _segments(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ranges of window starts that share a text and a fingerprint, and each range's fingerprint."""
        change_points, fingerprints = winnow(
            texts.data, max(1, (self.length - 1) // 2), self.length
        )
        starts, _ = arrays.value_counts(
            np.concatenate([change_points, texts.offsets[:-1]])
        )
        limits = (
            texts.offsets[arrays.find_segment_ids(texts.offsets, starts) + 1]
            - self.length
        )
        ends = np.minimum(np.append(starts[1:], len(texts.data)), limits)
        # Periodic text has long runs of one fingerprint; once split, they deduplicate to a few distinct segments.
        segment_counts = -((starts - ends) // _SEGMENT_WINDOWS).clip(max=0)
        starts = (
            np.repeat(starts, segment_counts)
            + arrays.concat_ranges(0, segment_counts) * _SEGMENT_WINDOWS
        )
        ends = np.minimum(np.repeat(ends, segment_counts), starts + _SEGMENT_WINDOWS)
        return (
            starts,
            ends,
            fingerprints[arrays.find_segment_ids(change_points, starts)],
        )

    def _search_shard(self, shard: pa.Table) -> pa.Table:
        data, lengths = arrays.flatten_binary(shard["passage"], np.uint8)
        offsets = arrays.lengths_to_offsets(lengths)
        window_counts = lengths - self.length + 1
        window_starts = arrays.concat_ranges(offsets[:-1], window_counts)
        row_ids = arrays.lengths_to_segment_ids(window_counts)
        # Substrings that cross a passage boundary belong to no document, so they keep the sentinel label.
        labels = np.full(len(data), MAX_DOC_ID)
        labels[window_starts] = shard["doc_id"].to_numpy()[row_ids]
        min_doc_ids = bwt.min_label_by_substring(data, labels, self.length)[
            window_starts
        ]

        is_span_start = arrays.mark_run_starts(row_ids, min_doc_ids)
        passage_starts = offsets[row_ids[is_span_start]]
        span_counts = np.bincount(row_ids[is_span_start])
        columns = {
            "starts": (window_starts[is_span_start] - passage_starts).astype(np.int32),
            "ends": (
                window_starts[np.roll(is_span_start, -1)] - passage_starts + self.length
            ).astype(np.int32),
            "holders": min_doc_ids[is_span_start],
        }
        list_columns = {
            name: arrays.to_list_array(values, span_counts)
            for name, values in columns.items()
        }
        return pa.table({"digest": shard["digest"], **list_columns})


def _remove_duplicate_spans(
    block: Block, passages: pa.Table, whole_characters: bool
) -> dict:
    """Remove the spans found in a document with a smaller id from every occurrence of every passage."""
    positions, occurrence_counts = arrays.flatten_lists(passages["positions"])
    (starts, span_counts), (ends, _), (min_doc_ids, _) = (
        arrays.flatten_lists(passages[name]) for name in ("starts", "ends", "holders")
    )
    passage_ids = arrays.lengths_to_segment_ids(occurrence_counts)
    span_ids = arrays.concat_ranges(
        arrays.lengths_to_offsets(span_counts)[passage_ids], span_counts[passage_ids]
    )
    passage_starts = np.repeat(positions, span_counts[passage_ids])
    is_duplicate = (
        min_doc_ids[span_ids]
        < block.ids[arrays.find_segment_ids(block.texts.offsets, passage_starts)]
    )
    passage_starts = passage_starts[is_duplicate]
    span_ids = span_ids[is_duplicate]
    starts = passage_starts + starts[span_ids]
    ends = passage_starts + ends[span_ids]
    if whole_characters:
        starts = _align_to_char_boundary(block.texts, starts, -1)
        ends = _align_to_char_boundary(block.texts, ends, 1)
    deduplicated, spans = block.texts.cut(*arrays.merge_spans(starts, ends))
    return {"n_bytes": block.texts.lengths, "kept": deduplicated, "spans": spans}


def _align_to_char_boundary(
    texts: TextBatch, positions: np.ndarray, step: int
) -> np.ndarray:
    """Move each position past up to three UTF-8 continuation bytes, staying within its text."""
    text_starts = texts.offsets[arrays.find_segment_ids(texts.offsets, positions)]
    for _ in range(3):
        positions = np.maximum(
            positions + step * (texts.data[positions] >> 6 == 0b10), text_starts
        )
    return positions
