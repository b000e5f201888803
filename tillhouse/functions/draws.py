"""Deterministic pseudorandom column expressions.

``rand`` depends on how rows are partitioned, so a retried task could produce different values. These
expressions hash a seed, a salt and the row's key instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KeyedRandom:
    """Random value generator for rows identified by the ``key`` columns. Different salts give independent values."""

    seed: int
    key: tuple[str, ...]

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Return a uniformly distributed integer between ``low`` and ``high``, inclusive."""
        row_hash = F.xxhash64(F.lit(self.seed), F.lit(salt), *self.key)
        return (F.pmod(row_hash, F.lit(high - low + 1)) + low).cast("int")

    def choice(self, salt: str, options: Sequence[str]) -> Column:
        """Select one of the options with equal probability."""
        return F.element_at(F.lit(list(options)), self.integer(salt, 1, len(options)))
