"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Count shingle frequencies across the corpus and compute each document's prefix signatures (``prefixes``).
   Documents with too many unshared shingles get no signatures and are pruned.
2. Deduplicate identical shingle sets, using the document with the smallest id as the representative.
3. Group sets that share signatures around a hub, the most typical set among them.
4. Build an inverted index with one entry per signature and hub group, so probing it yields candidate groups
   rather than candidate pairs. Partition the probe and indexed sets into tiles of bounded size, and verify
   the pairs in each tile that share a signature.

For connected components, sets that are similar to their hub are connected through it and never compared with
each other. A large group of near-duplicates therefore costs one comparison per member.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import arrays, execution
from tillhouse.llm.census import (
    BLOCK_BYTES,
    FREQUENCY_LEVELS,
    Block,
    BlockedCorpus,
    count_cross_document_occurrences,
)
from tillhouse.llm.prefixes import PrefixScheme
from tillhouse.operators.components import connected_components, relabel
from tillhouse.operators.joins import lookup
from tillhouse.runtime import materialize

# Fixed cost in tokens added to each set when sizing tiles, which bounds the number of sets per tile.
_SET_OVERHEAD = 128
_HUB_GROUP_KEYS = ["hub", "linked"]

Counts = TypeVar("Counts", np.ndarray, Column)


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``shingle_words``-word shingles have a similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text shorter than ``shingle_words``
    words forms a single shingle; a null or empty text has no shingles and matches nothing. The threshold
    comparison is exact, and shingles are compared by 64-bit hash. The other fields never affect the result.

    Only ``doc_id`` and ``text`` are read. Rows with the same id are treated as one document, using the text
    that sorts first in byte order. Rows with a null id cannot be identified in the output and are dropped.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    class_levels: tuple[int, ...] = (6, 12)
    block_bytes: int = BLOCK_BYTES
    tile_tokens: int = 2**19

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles have at least one word, and the threshold is above 0 and at most 1"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``.

        The component id is the smallest document id in the connected component.
        """

        def compute() -> DataFrame:
            sets = self._sets(docs)
            members = materialize(_assign_set_ids(sets))
            postings = _build_shared_postings(sets, members)
            assignments = materialize(self._linked_to_hub(_assign_hubs(postings), sets))
            labels = _label_connected_components(
                assignments, self._links(sets, postings, assignments, spanning=True)
            )
            labelled = relabel(members, "set_id", labels, spread_by="doc_id")
            return labelled.withColumnRenamed("set_id", "component_id")

        return execution.materialize_result(docs.sparkSession, compute)

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

        The pairs have ``set_id`` < ``other_set_id`` and their ``similarity``. The mapping has ``doc_id``,
        ``n_shingles`` and ``set_id``, the smallest id among the documents with the same shingles.
        """
        sets = self._sets(docs)
        members = materialize(_assign_set_ids(sets))
        postings = _build_shared_postings(sets, members)
        assignments = materialize(
            _assign_hubs(postings).selectExpr("*", "false AS linked", "doc_id AS node")
        )
        links = self._links(sets, postings, assignments, spanning=False)
        return (
            links.selectExpr(
                "least(a, b) AS set_id", "greatest(a, b) AS other_set_id", "similarity"
            ),
            members,
        )

    def link_counts(self, docs: DataFrame) -> DataFrame:
        """Return the document-to-set mapping from ``pairs`` with ``n_links``, the number of other similar documents.

        Documents with identical shingle sets are counted by group size and never expanded into pairs.
        """

        def compute() -> DataFrame:
            links, members = self.pairs(docs)
            doc_counts = materialize(members.groupBy("set_id").count())
            symmetric_links = materialize(links).selectExpr(
                "stack(2, set_id, other_set_id, other_set_id, set_id) AS (receiver, set_id)"
            )
            neighbour_counts = lookup(
                symmetric_links, doc_counts, ["set_id"], spread_by="receiver"
            ).select("receiver", "count")
            partial_counts = doc_counts.selectExpr(
                "set_id", "count - 1 AS count"
            ).union(neighbour_counts)
            totals = materialize(
                partial_counts.groupBy("set_id").agg(F.sum("count").alias("n_links"))
            )
            return lookup(members, totals, ["set_id"], spread_by="doc_id").select(
                *members.columns, "n_links"
            )

        return execution.materialize_result(docs.sparkSession, compute)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one full row per component: the row with the smallest id and the text used for comparison."""
        canonical_ids = (
            self.components(docs).filter("doc_id = component_id").select("doc_id")
        )
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("text"))
        )
        temp_col = "_" * (1 + max(map(len, docs.columns)))
        ranked = docs.join(canonical_ids, "doc_id", "left_semi").withColumn(
            temp_col, row_number
        )
        return ranked.filter(F.col(temp_col) == 1).drop(temp_col)

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(str(self.threshold))

    def _reaches(self, numerator: Counts, denominator: Counts) -> Counts:
        """Check whether ``numerator / denominator`` meets the threshold, for NumPy arrays or Spark columns."""
        return (
            numerator * self._ratio.denominator >= denominator * self._ratio.numerator
        )

    def _sets(self, docs: DataFrame) -> DataFrame:
        blocks = BlockedCorpus(docs.filter("doc_id IS NOT NULL"), self.block_bytes)
        schema = (
            "doc_id BIGINT, size BIGINT, digest BINARY, typicality DOUBLE, tokens ARRAY<BIGINT>, "
            "indexed ARRAY<BIGINT>, probes ARRAY<BIGINT>"
        )
        return materialize(
            blocks.map(
                self._describe_sets,
                schema,
                blocks.ask(FREQUENCY_LEVELS, self._count_shingles),
            )
        )

    def _shingles(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's distinct shingle hashes in ascending order, and the row index of each hash."""
        words = block.texts.ascii_lower().words()
        lengths = np.where(arrays.mark_run_starts(block.ids), words.counts, 0)
        counts = np.where(
            lengths > 0, np.maximum(lengths - self.shingle_words + 1, 1), 0
        )
        starts = arrays.concat_ranges(words.offsets[:-1], counts)
        rows = arrays.lengths_to_segment_ids(counts)
        widths = np.minimum(lengths, self.shingle_words)
        hashes = np.empty(len(starts), np.uint64)
        for width in np.unique(widths[widths > 0]):
            width_mask = np.repeat(widths == width, counts)
            hashes[width_mask] = words.phrase_hashes(starts[width_mask], width)
        for start, end in pairwise(arrays.lengths_to_offsets(counts).tolist()):
            hashes[start:end].sort()
        distinct_mask = arrays.mark_run_starts(rows, hashes)
        return hashes[distinct_mask], rows[distinct_mask]

    def _count_shingles(self, block: Block) -> tuple[np.ndarray, dict]:
        hashes, rows = self._shingles(block)
        shingles = arrays.Groups(hashes)
        return shingles.keys, {
            "count": count_cross_document_occurrences(shingles, rows)
        }

    def _describe_sets(self, block: Block, shingle_levels: np.ndarray) -> pa.Table:
        """Compute each document's set size and, if it could match another, its shared tokens and signatures."""
        hashes, rows = self._shingles(block)
        all_levels = arrays.Groups(hashes).spread(shingle_levels)
        sizes = np.bincount(rows, minlength=len(block.ids))
        can_link = (sizes > 0) & self._reaches(
            np.bincount(rows[all_levels > 0], minlength=len(sizes)), sizes
        )
        offsets = arrays.lengths_to_offsets(sizes)
        scheme = PrefixScheme(self._ratio, self.class_levels)

        def compute_features(row: int) -> tuple:
            tokens = hashes[offsets[row] : offsets[row + 1]]
            levels = all_levels[offsets[row] : offsets[row + 1]]
            lists = (
                tokens[levels > 0],
                scheme.index_signatures(tokens, levels),
                scheme.probe_signatures(tokens, levels),
            )
            return (
                xxhash.xxh3_128_digest(tokens),
                levels.mean(),
                *(values.view(np.int64) for values in lists),
            )

        list_type = pa.list_(pa.int64())
        types = {
            "digest": pa.binary(),
            "typicality": pa.float64(),
            "tokens": list_type,
            "indexed": list_type,
            "probes": list_type,
        }
        doc_rows = np.flatnonzero(arrays.mark_run_starts(block.ids))
        features = [
            compute_features(row) if can_link[row] else (None,) * len(types)
            for row in doc_rows
        ]
        columns = {
            name: pa.array(values, types[name])
            for name, values in zip(types, zip(*features))
        }
        return pa.table(
            {"doc_id": block.ids[doc_rows], "size": sizes[doc_rows], **columns}
        )

    def _linked_to_hub(self, hubs: DataFrame, sets: DataFrame) -> DataFrame:
        """Add ``linked`` (whether a set is similar to its hub) and ``node`` (the hub if linked, else its own id)."""
        tokens = sets.filter("digest IS NOT NULL")
        hub_tokens = tokens.selectExpr(
            "doc_id AS hub", "size AS hub_size", "tokens AS hub_tokens"
        )
        joined = hubs.join(tokens.select("doc_id", "tokens"), "doc_id").join(
            hub_tokens, "hub"
        )
        overlap = F.size(F.array_intersect("tokens", "hub_tokens")).cast("long")
        with_overlap = joined.select(*hubs.columns, "hub_size", overlap.alias("common"))
        linked = self._reaches(F.col("common"), F.expr("size + hub_size - common"))
        return with_overlap.select(*hubs.columns, linked.alias("linked")).selectExpr(
            "*", "if(linked, hub, doc_id) AS node"
        )

    def _visits(self, postings: DataFrame, assignments: DataFrame) -> DataFrame:
        """Pair each set with every hub group that may contain a similar set it is not yet connected to."""
        assigned_postings = postings.select("signature", "doc_id", "is_indexed").join(
            assignments, "doc_id"
        )
        index = assigned_postings.filter("is_indexed").groupBy(
            "signature", *_HUB_GROUP_KEYS
        )
        group_stats = index.agg(
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
            F.expr("if(count(*) = 1, min(doc_id), NULL) AS only_member"),
        )
        return (
            assigned_postings.alias("guest")
            .join(group_stats.alias("host"), "signature")
            .filter("NOT (guest.linked AND host.linked AND guest.hub = host.hub)")
            .filter("smallest <= size AND NOT (only_member <=> doc_id)")
            .filter(self._reaches(F.col("largest"), F.col("size")))
            .select("doc_id", "size", "node", "host.hub", "host.linked")
            .distinct()
        )

    def _links(
        self,
        sets: DataFrame,
        postings: DataFrame,
        assignments: DataFrame,
        spanning: bool,
    ) -> DataFrame:
        """Return verified links between nodes ``a`` and ``b``; if ``spanning``, only enough to span the components."""
        probe_rows = self._visits(postings, assignments).withColumn(
            "visits", F.lit(True)
        )
        candidates = materialize(
            probe_rows.unionByName(assignments.withColumn("visits", F.lit(False)))
        )

        def build_chunk_count_sql(predicate: str) -> str:
            return f"int(ceil(sum(size + {_SET_OVERHEAD}) FILTER (WHERE {predicate}) / {self.tile_tokens}))"

        grid_sizes = candidates.groupBy(*_HUB_GROUP_KEYS).agg(
            F.expr(f"{build_chunk_count_sql('visits')} AS height"),
            F.expr(f"{build_chunk_count_sql('NOT visits')} AS width"),
        )
        features = sets.filter("digest IS NOT NULL").select(
            "doc_id", "tokens", "indexed", "probes"
        )
        tiles = (
            candidates.join(grid_sizes.filter("height > 0"), _HUB_GROUP_KEYS)
            .join(features, "doc_id")
            .selectExpr(
                *candidates.columns,
                "tokens",
                "width",
                "if(visits, probes, indexed) AS signatures",
                "pmod(xxhash64(doc_id), if(visits, height, width)) AS own_chunk",
                "explode(sequence(0L, if(visits, width, height) - 1L)) AS other_chunk",
            )
            .withColumn(
                "tile",
                F.expr(
                    "if(visits, own_chunk * width + other_chunk, other_chunk * width + own_chunk)"
                ),
            )
            .drop("width", "own_chunk", "other_chunk")
        )

        def verify_tile(tile: pa.Table) -> pa.Table:
            links = np.array(
                list(self._verify(tile, spanning)),
                [("a", "i8"), ("b", "i8"), ("similarity", "f8")],
            )
            return pa.table({name: links[name] for name in links.dtype.names})

        return tiles.groupBy(*_HUB_GROUP_KEYS, "tile").applyInArrow(
            verify_tile, "a BIGINT, b BIGINT, similarity DOUBLE"
        )

    def _verify(
        self, tile: pa.Table, spanning: bool
    ) -> Iterator[tuple[int, int, float]]:
        """Compare each probe set with the indexed sets that share a signature and precede it by size and id."""
        tile = tile.sort_by(
            [("size", "ascending"), ("doc_id", "ascending"), ("visits", "descending")]
        )
        sizes, nodes, is_probe = (
            tile[name].to_numpy() for name in ("size", "node", "visits")
        )
        signatures, tokens = (
            _build_bitsets(tile[name], is_probe) for name in ("signatures", "tokens")
        )
        indexed_rows = np.flatnonzero(~is_probe)
        component_ids = nodes.copy()
        for probe in np.flatnonzero(is_probe):
            candidates = indexed_rows[: np.searchsorted(indexed_rows, probe)]
            candidates = candidates[
                (component_ids[candidates] != component_ids[probe])
                & self._reaches(sizes[candidates], sizes[probe])
            ]
            candidates = candidates[
                (signatures[candidates] & signatures[probe]).any(axis=1)
            ]
            overlaps = np.bitwise_count(tokens[candidates] & tokens[probe]).sum(
                axis=1, dtype=np.int64
            )
            union_sizes = sizes[candidates] + sizes[probe] - overlaps
            matches = np.flatnonzero(self._reaches(overlaps, union_sizes))
            if spanning and len(matches):
                matched_components, first_indices = np.unique(
                    component_ids[candidates[matches]], return_index=True
                )
                component_ids[np.isin(component_ids, matched_components)] = (
                    component_ids[probe]
                )
                matches = matches[first_indices]
            for match_idx in matches:
                yield nodes[probe], nodes[candidates[match_idx]], overlaps[
                    match_idx
                ] / union_sizes[match_idx]


def _build_bitsets(lists: pa.ChunkedArray, is_probe: np.ndarray) -> np.ndarray:
    """Encode each list as a bitset over the values that occur in both probe and indexed rows."""
    values, lengths = arrays.flatten_lists(lists)
    rows = arrays.lengths_to_segment_ids(lengths)
    encoded = pc.dictionary_encode(values)
    codes = encoded.indices.to_numpy()
    seen = np.zeros((2, len(encoded.dictionary)), bool)
    seen[is_probe[rows].view(np.uint8), codes] = True
    on_both_sides = seen.all(axis=0)
    is_shared = on_both_sides[codes]
    columns = (np.cumsum(on_both_sides) - 1)[codes[is_shared]]
    bits = np.zeros((len(lengths), on_both_sides.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bits.ravel(),
        rows[is_shared] * bits.shape[1] + columns // 64,
        1 << (columns % 64).astype(np.uint64),
    )
    return bits


def _assign_set_ids(sets: DataFrame) -> DataFrame:
    set_ids = (
        sets.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("set_id"))
    )
    members = lookup(
        sets.select("doc_id", "size", "digest"), set_ids, ["digest"], spread_by="doc_id"
    )
    return members.selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(set_id, doc_id) AS set_id"
    )


def _build_shared_postings(sets: DataFrame, members: DataFrame) -> DataFrame:
    """Build postings for the signatures that occur in multiple distinct sets and are indexed by at least one.

    Each posting includes ``hub``, the most typical set with that signature.
    """
    postings = (
        sets.filter("digest IS NOT NULL")
        .join(members.filter("doc_id = set_id"), "doc_id", "left_semi")
        .selectExpr(
            "doc_id",
            "size",
            "typicality",
            "size(indexed) AS n_indexed",
            "posexplode(array_union(indexed, probes)) AS (place, signature)",
        )
        .selectExpr(
            "signature",
            "doc_id",
            "size",
            "typicality",
            "place < n_indexed AS is_indexed",
        )
    )
    signature_stats = postings.groupBy("signature").agg(
        F.max_by("doc_id", "typicality").alias("hub"),
        F.max("typicality").alias("hub_typicality"),
        F.expr("count(*) > 1 AND bool_or(is_indexed) AS is_shared"),
    )
    # Materialize first: Spark only splits skewed join partitions if neither side comes directly from an aggregate.
    shared_signatures = materialize(
        signature_stats.filter("is_shared").drop("is_shared")
    )
    return materialize(postings.drop("typicality").join(shared_signatures, "signature"))


def _assign_hubs(postings: DataFrame) -> DataFrame:
    """Assign a hub to every set with a shared signature.

    The choice does not affect correctness, but a typical set saves the most comparisons.
    """
    return postings.groupBy("doc_id").agg(
        F.max("size").alias("size"), F.max_by("hub", "hub_typicality").alias("hub")
    )


def _label_connected_components(assignments: DataFrame, links: DataFrame) -> DataFrame:
    """Map each set with a hub assignment (``node``) to the smallest id in its component (``leader``)."""
    contracted = assignments.filter("doc_id != node")
    contracted_hubs = contracted.join(
        contracted.selectExpr("node AS doc_id").distinct(), "doc_id", "left_semi"
    )
    edges = links.select("a", "b").unionByName(
        contracted_hubs.selectExpr("doc_id AS a", "node AS b")
    )
    labelled = materialize(
        relabel(
            assignments.select("doc_id", "node"),
            "node",
            connected_components(edges),
            "doc_id",
        )
    )
    min_ids = labelled.groupBy("node").agg(F.min("doc_id").alias("leader"))
    return lookup(labelled, min_ids, ["node"], spread_by="doc_id").selectExpr(
        "doc_id AS node", "leader"
    )
