"""Exact cut of a sorted running total, found without sorting all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICES = 2048


def running_cut(rows: DataFrame, key: str, amount: str, budget: float, slices: int = SLICES) -> float | None:
    """The largest ``key`` up to which ``amount``, summed in ascending key order, stays within ``budget``.

    Rows with equal keys count together. None if the smallest key alone passes
    the budget or there are no rows. Each pass sums the range that holds the cut
    in ``slices`` equal parts and narrows it to one of them, so the driver sees
    at most ``slices`` rows a pass; null keys take no part.
    """
    low, high = rows.agg(F.min(key), F.max(key)).first()
    spent, best = 0, None
    while low is not None:
        width = (high - low) / slices
        part = F.least(F.floor((F.col(key) - low) / width), F.lit(slices - 1)) if width else F.lit(0)
        parts = (rows.where(F.col(key).between(low, high)).groupBy(part.alias("part"))
                 .agg(F.sum(amount).alias("amount"), F.min(key).alias("low"), F.max(key).alias("high")).collect())
        low = None
        for row in sorted(parts, key=lambda r: r.part):
            if spent + row.amount > budget:
                if row.low < row.high:
                    low, high = row.low, row.high
                break
            spent += row.amount
            best = row.high
    return best
