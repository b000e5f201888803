"""Corpus-wide fingerprint aggregation, with results joined back to the source documents.

Deduplication needs an aggregate for a fingerprint at almost every word, such as its document frequency or
the first document containing it. A row-level aggregate and join would shuffle many times the corpus size.
Instead, documents are hash-partitioned into blocks of a few megabytes. Each block reduces its fingerprints
to distinct keys and sends one packed binary payload to each bucket of the key space. The bucket returns
its results in the same order, so neither positions nor keys need to be shuffled back.

A hot key, even one in a third of all documents, costs one record per block. Blocks, their row order and
their keys are deterministic, so Spark can recompute any lost partition.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm import arrays, execution
from tillhouse.llm.text import TextBatch

BLOCK_BYTES = 2**22
MAX_DOC_ID = np.iinfo(np.int64).max

_BLOCKS_PER_TASK = 4
_BLOCKS_PER_BUCKET = 2


class Block:
    """The documents in one block, sorted by ID and text, with null IDs last."""

    def __init__(self, rows: pa.Table):
        self.number = rows["block"][0].as_py()
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids = self.rows["doc_id"].fill_null(MAX_DOC_ID).to_numpy()
        self.texts = TextBatch.of(self.rows["text"])


@dataclass(frozen=True)
class KeyAggregation:
    """Definition of a corpus-wide aggregation by key.

    A key is a 64-bit hash: the upper half selects the bucket and the lower half is sent as the ``key``
    field. The bucket count scales with the corpus, so about one key in 3,000 collides at any corpus size.
    Aggregations that cannot tolerate this should include a longer hash in ``fields``.
    ``answer`` receives all records in a bucket, as one array per field, and returns one value per record.
    """

    fields: Mapping[str, str]
    answer: Callable[..., np.ndarray]
    answer_type: np.dtype | str


@dataclass(frozen=True)
class AggregationResults:
    """Packed results of a key aggregation, sent from the buckets back to the blocks."""

    cells: DataFrame
    answer_type: np.dtype | str


def count_cross_document_occurrences(
    key_groups: arrays.Groups, rows: np.ndarray
) -> np.ndarray:
    """Return each key's occurrence count in a block, or 1 if it occurs in only one document."""
    in_multiple_docs = key_groups.reduce(np.minimum, rows) != key_groups.reduce(
        np.maximum, rows
    )
    return np.where(in_multiple_docs, key_groups.sizes, 1).clip(
        max=np.iinfo(np.uint16).max
    )


def compute_frequency_levels(
    key_groups: arrays.Groups, count: np.ndarray
) -> np.ndarray:
    """Return each key's frequency level: the smallest n such that its total count is at most 2**n."""
    return np.ceil(np.log2(key_groups.reduce(np.add, count.astype(np.int64)))).astype(
        np.uint8
    )


def _aggregate_frequency_levels(key: np.ndarray, count: np.ndarray) -> np.ndarray:
    key_groups = arrays.Groups(key)
    return key_groups.spread(compute_frequency_levels(key_groups, count))


# Level 0 guarantees that a key occurs in only one document. Higher levels may overestimate its count.
FREQUENCY_LEVELS = KeyAggregation({"count": "u2"}, _aggregate_frequency_levels, "u1")


class BlockedCorpus:
    """A corpus hash-partitioned into blocks. All passes within a query reuse one shuffle of the texts."""

    def __init__(
        self, docs: DataFrame, block_bytes: int = BLOCK_BYTES, carry: Sequence[str] = ()
    ):
        execution.ship_library(docs.sparkSession)
        self._carried = {f"carried_{i}": name for i, name in enumerate(carry)}
        df = docs.select(
            F.col("doc_id").cast("long"),
            F.col("text").cast("string"),
            *(F.col(name).alias(alias) for alias, name in self._carried.items()),
        )
        num_blocks = execution.count_chunks(
            execution.estimate_text_bytes(df), block_bytes
        )
        self._buckets = execution.count_chunks(num_blocks, _BLOCKS_PER_BUCKET)
        self._partitions = execution.choose_num_partitions(
            docs.sparkSession, execution.count_chunks(num_blocks, _BLOCKS_PER_TASK)
        )
        block_id = F.pmod(
            F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(num_blocks)
        ).cast("int")
        self._rows = df.withColumn("block", block_id).repartition(
            self._partitions, "block"
        )

    def map(
        self,
        func: Callable[..., pa.Table],
        schema: str | StructType,
        *results: AggregationResults,
    ) -> DataFrame:
        """Apply ``func(block, *values)`` to each block.

        ``values`` holds one array per aggregation in ``results``, with a value for each key the block emitted.
        """
        if not results:
            return self._rows.groupBy("block").applyInArrow(
                lambda rows: func(Block(rows)), schema
            )
        dtypes = [result.answer_type for result in results]

        def process_block(block: Block, payloads: pa.Table) -> pa.Table:
            payloads = payloads.sort_by("bucket")
            columns = (
                payloads.filter(pc.field("census") == i)["values"]
                for i in range(len(dtypes))
            )
            return func(
                block,
                *(arrays.flatten_binary(*pair)[0] for pair in zip(columns, dtypes)),
            )

        tagged_dfs = (
            result.cells.withColumn("census", F.lit(i))
            for i, result in enumerate(results)
        )
        return self.map_with(
            process_block, schema, reduce(DataFrame.unionByName, tagged_dfs)
        )

    def map_with(
        self,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str | StructType,
        other_df: DataFrame,
    ) -> DataFrame:
        """Cogroup with ``other_df`` on ``block`` and apply ``func`` to each block and its matching rows."""
        other_grouped = other_df.repartition(self._partitions, "block").groupBy("block")
        cogrouped = self._rows.groupBy("block").cogroup(other_grouped)
        return cogrouped.applyInArrow(
            lambda rows, other_rows: func(Block(rows), other_rows), schema
        )

    def per_document(
        self,
        mapper: Callable[..., DataFrame],
        func: Callable[..., Mapping],
        schema: str,
        *inputs: object,
    ) -> DataFrame:
        """Use ``map`` or ``map_with`` to apply a function that returns columns with one value per document.

        The result contains ``doc_id``, those columns, and any passthrough columns whose names do not conflict.
        """
        base_schema = StructType.fromDDL(f"doc_id BIGINT, {schema}")
        passthrough_names = {
            alias: name
            for alias, name in self._carried.items()
            if name.lower() not in base_schema.names
        }
        output_schema = StructType(
            [*base_schema, *(self._rows.schema[alias] for alias in passthrough_names)]
        )

        def process_block(block: Block, *values: np.ndarray | pa.Table) -> pa.Table:
            passthrough_columns = {
                alias: block.rows[alias] for alias in passthrough_names
            }
            return pa.table(
                {
                    "doc_id": block.rows["doc_id"],
                    **func(block, *values),
                    **passthrough_columns,
                }
            )

        return mapper(process_block, output_schema, *inputs).withColumnsRenamed(
            passthrough_names
        )

    def ask(
        self,
        aggregation: KeyAggregation,
        extract_keys: Callable[..., tuple[np.ndarray, Mapping]],
        *prior_results: AggregationResults,
    ) -> AggregationResults:
        """Run a key aggregation over the corpus.

        ``extract_keys(block, *values)`` must return distinct keys in ascending order, along with their fields.
        """
        num_buckets = self._buckets
        dtypes = {"key": "u4", **aggregation.fields}

        def pack_keys(block: Block, *values: np.ndarray) -> pa.Table:
            keys, fields = extract_keys(block, *values)
            bucket_ids, sizes = arrays.value_counts(
                ((keys >> 32) * np.uint64(num_buckets) >> 32).astype(np.int32)
            )
            fields = {"key": keys, **fields}
            payloads = {
                name: arrays.to_binary_array(fields[name].astype(dtype), sizes)
                for name, dtype in dtypes.items()
            }
            return pa.table(
                {
                    "bucket": bucket_ids,
                    "block": np.full_like(bucket_ids, block.number),
                    **payloads,
                }
            )

        def aggregate_bucket(payloads: pa.Table) -> pa.Table:
            fields = {
                name: arrays.flatten_binary(payloads[name], dtype)
                for name, dtype in dtypes.items()
            }
            values = aggregation.answer(
                **{name: field for name, (field, _) in fields.items()}
            )
            _, sizes = fields["key"]
            return payloads.select(["bucket", "block"]).append_column(
                "values", arrays.to_binary_array(values, sizes)
            )

        packed_df = self.map(
            pack_keys,
            ", ".join(
                ["bucket INT, block INT", *(f"{name} BINARY" for name in dtypes)]
            ),
            *prior_results,
        )
        by_bucket = packed_df.repartition(self._partitions, "bucket").groupBy("bucket")
        return AggregationResults(
            by_bucket.applyInArrow(
                aggregate_bucket, "bucket INT, block INT, values BINARY"
            ),
            aggregation.answer_type,
        )
