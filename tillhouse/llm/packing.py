"""Pack tokenized documents into training sequences, splitting only those that exceed the sequence capacity.

Computing the packing shuffles only piece lengths, not token ids. Pieces of each length are distributed
round-robin across shards of bounded size, so every shard has the same length distribution and packs nearly
as efficiently as the whole corpus would. Each shard is then bin-packed using ``bins``.
"""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import arrays, bins, execution
from tillhouse.llm.tokenizing import encoder_for
from tillhouse.runtime import materialize

SHARD_PIECES = 2**15

# Pieces are assigned round-robin within a pool of shards. The salt bucket size is approximate and applies per length.
_SHARDS_PER_POOL = 16
_PIECES_PER_SALT_BUCKET = 256


def tokenize(
    docs: DataFrame, tokenizer_file: str, eos_token_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split it into pieces of at most ``capacity`` tokens.

    Only documents over capacity are split: the first piece holds the remainder and the rest are full.
    Output columns are ``doc_id``, ``piece`` (zero-based), ``start`` (offset in the document), ``length``,
    and ``ids`` (little-endian unsigned 32-bit integers). Null or empty text produces only the EOS token.
    Each row is a separate document, even if its id is duplicated or null. Other columns are ignored.

    ``tokenizer_file`` is a JSON file in the ``tokenizers`` library's format; executors do not need access to it.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, doc_lengths = encoder_for(tokenizer_broadcast.value).encode(
            batch["text"], eos_token_id
        )
        piece_counts = -(-doc_lengths // capacity)
        rows = arrays.lengths_to_segment_ids(piece_counts)
        piece_indices = arrays.concat_ranges(0, piece_counts)
        ends = doc_lengths[rows] - (piece_counts[rows] - 1 - piece_indices) * capacity
        lengths = np.minimum(ends, capacity)
        columns = {
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
        }
        serialized_ids = arrays.to_binary_array(
            token_ids.astype("<u4", copy=False), lengths
        )
        return pa.record_batch(
            {"doc_id": batch["doc_id"].take(rows), **columns, "ids": serialized_ids}
        )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
    return execution.map_slices(
        texts, tokenize_batch, schema, 2 * execution.SLICE_BYTES
    )


def pack(
    pieces: DataFrame, capacity: int, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Assign each piece to a sequence, adding or replacing the ``sequence_id`` and ``offset`` columns.

    The input needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length raises
    ``ValueError``. Sequences are contiguous from offset 0. Pieces of equal length are placed in ``doc_id``
    and ``piece`` order, so the result does not depend on partitioning. Duplicate rows are all packed.
    """
    keyed = pieces.drop("sequence_id", "offset").selectExpr(
        "struct(*) AS row", "monotonically_increasing_id() AS key"
    )
    materialized = materialize(keyed)
    length_expr = (
        f"if(row.length BETWEEN 1 AND {capacity}, bigint(row.length), NULL) AS length"
    )
    piece_lengths = materialized.selectExpr(
        "key", "row.doc_id", "row.piece", length_expr
    )
    # Collects only one row per distinct length.
    histogram = dict(piece_lengths.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    num_shards = execution.count_chunks(sum(histogram.values()), shard_pieces)
    sharded = _assign_shards(piece_lengths, histogram, num_shards).repartition(
        execution.choose_num_partitions(pieces.sparkSession, num_shards), "shard"
    )
    schema = "key BIGINT, sequence_id BIGINT, offset BIGINT"
    assignments = sharded.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, capacity), schema
    )
    return materialized.join(assignments.hint("shuffle_hash"), "key").select(
        "row.*", "sequence_id", "offset"
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of each ``sequence_id`` in order, and list its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    concat_ids_expr = (
        "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids)) AS ids"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            concat_ids_expr,
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _assign_shards(
    piece_lengths: DataFrame, histogram: Mapping[int, int], num_shards: int
) -> DataFrame:
    """Add a ``shard`` column. Frequent lengths get more salt buckets to avoid skew in the window sort."""
    num_pools = execution.count_chunks(num_shards, _SHARDS_PER_POOL)
    pool_size = execution.count_chunks(num_shards, num_pools)
    counts = (
        histogram.get(length, 0) for length in range(max(histogram, default=0) + 1)
    )
    buckets_per_pool = F.expr(
        f"array({', '.join(str(execution.count_chunks(count, num_pools * _PIECES_PER_SALT_BUCKET)) for count in counts)})"
    )
    salt = F.pmod(
        F.xxhash64("doc_id", "piece"),
        buckets_per_pool[F.col("length")].cast("long") * num_pools,
    )
    row_number = F.row_number().over(
        Window.partitionBy(salt, "length").orderBy("doc_id", "piece", "key")
    )
    shard_offset = F.pmod(F.xxhash64(salt, "length"), F.lit(pool_size))
    return piece_lengths.withColumn(
        "shard", salt % num_pools * pool_size + (shard_offset + row_number) % pool_size
    )


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    shard = shard.sort_by(
        [(name, "ascending") for name in ("length", "doc_id", "piece", "key")]
    )
    packed_bins = bins.refine_bins(
        bins.best_fit_decreasing(shard["length"].to_pylist(), capacity), capacity
    )
    piece_counts = np.array([len(lengths) for lengths in packed_bins])
    piece_lengths = np.array([length for lengths in packed_bins for length in lengths])
    bin_ids = arrays.lengths_to_segment_ids(piece_counts)
    prefix_sums = arrays.lengths_to_offsets(piece_lengths)
    offsets = (
        prefix_sums[:-1] - prefix_sums[arrays.lengths_to_offsets(piece_counts)[bin_ids]]
    )
    order = np.argsort(piece_lengths, kind="stable")
    sequence_ids = (shard["shard"][0].as_py() << 32) + bin_ids
    return pa.table(
        {
            "key": shard["key"],
            "sequence_id": sequence_ids[order],
            "offset": offsets[order],
        }
    )
