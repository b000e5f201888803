"""A DataFrame-backed Bloom filter for pre-filtering the large side of a join before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 70 MB as a hash table. The false positive rate is about 1% at ten million keys.
DEFAULT_FILTER_WORDS = 2**21

# Each key sets three bits in one 64-bit word. Their positions are the six-bit slices of its hash at these offsets.
_HASH_BIT_OFFSETS = (40, 46, 52)


def apply_bloom_filter(
    df: DataFrame,
    keys_df: DataFrame,
    hash_col: str,
    num_words: int = DEFAULT_FILTER_WORDS,
) -> DataFrame:
    """Return all rows whose 64-bit hash in ``hash_col`` appears in ``keys_df``, plus some false positives.

    The filter is broadcast and has at most ``num_words`` rows of two integers, regardless of the number of keys.
    """
    word_index = F.expr(f"pmod({hash_col}, {num_words})")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_col}, {offset}) & 63))"
            for offset in _HASH_BIT_OFFSETS
        )
    )
    filter_df = keys_df.groupBy(word_index.alias("_cell")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return df.join(
        F.broadcast(filter_df),
        (word_index == F.col("_cell")) & (mask.bitwiseAND(F.col("_bits")) == mask),
        "semi",
    )
