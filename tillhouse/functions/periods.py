"""Calendar periods, keyed by start date and displayed with a label."""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F


class Grain(Enum):
    """The granularity of a period. Weeks run from Monday to Sunday."""

    YEAR = "year"
    MONTH = "month"
    WEEK = "week"
    DAY = "day"

    @property
    def column(self) -> str:
        """The name of the period column in revenue tables."""
        return {"year": "annee", "month": "mois", "week": "semaine", "day": "jour"}[
            self.value
        ]

    def start(self, day: str) -> Column:
        """Truncate the date in column ``day`` to the start of its period."""
        return F.col(day) if self is Grain.DAY else F.trunc(day, self.value)

    def label(self, start_col: str) -> Column:
        """``2024``, ``2024-12``, ``2024-12-30/2025-01-05`` or ``2024-12-30``, from the first day."""
        if self is Grain.WEEK:
            return F.expr(
                f"string({start_col}) || '/' || string(date_add({start_col}, 6))"
            )
        length = {"year": 4, "month": 7, "day": 10}[self.value]
        return F.expr(f"left(string({start_col}), {length})")


def calendar_months_between(start_col: str, end_col: str) -> Column:
    """Count calendar months between two dates: 0 within the same month, negative if reversed."""
    return F.expr(
        f"(year({end_col}) - year({start_col})) * 12 + month({end_col}) - month({start_col})"
    )
