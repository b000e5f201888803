"""Detect potentially skewed keys, so that only their rows incur the cost of skew handling.

Keys are hashed into buckets and rows are counted per bucket. This avoids shuffling the rows, and a
bucket's count is an upper bound on the count of any key in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A single task can easily handle this many rows for one key, regardless of their share of the data.
_MIN_SKEW_ROWS = 1000


def bucket_for_key(key: str, num_buckets: int) -> Column:
    """Return the key's hash bucket, from 0 to ``num_buckets - 1``."""
    return F.pmod(F.xxhash64(key), F.lit(num_buckets))


def crowded_slots(df: DataFrame, key: str, num_buckets: int) -> list[int]:
    """Return buckets exceeding both twice the mean row count and ``_MIN_SKEW_ROWS``. Only the key column is read."""
    counts = dict(df.groupBy(bucket_for_key(key, num_buckets)).count().collect())
    threshold = max(2 * sum(counts.values()) / num_buckets, _MIN_SKEW_ROWS)
    return sorted(bucket for bucket, count in counts.items() if count > threshold)
