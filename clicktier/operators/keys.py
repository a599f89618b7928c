"""Keyed writes without a key index: first write wins.

Within one input, the row with the lowest ``seq`` represents its key; against
stored data, a key that already exists is never replaced. Both steps are
aggregations and joins that Spark partitions by key, with map-side partial
aggregation, so a hot address does not gather its rows in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktier.config import TierWindow
from clicktier.functions.calendar import ntz


def first_by_seq(rows: DataFrame, key: list[str], order: str = "seq") -> DataFrame:
    """One row per key: the one with the lowest ``order`` value (ties: smallest row)."""
    others = [c for c in rows.columns if c not in key and c != order]
    picked = F.min(F.struct(F.col(order), *others))
    return (rows.groupBy(*key).agg(picked.alias("_row"))
            .select(*key, *[F.col(f"_row.{c}").alias(c) for c in [order] + others])
            .select(*rows.columns))


def in_window(window: TierWindow, time: str = "time"):
    t = F.col(time)
    return (t >= ntz(window.start)) & (t < ntz(window.end))


def hot_range_admission(first_events: DataFrame, window: TierWindow) -> DataFrame:
    """One row per key with ``admitted`` true when the hot window holds its time."""
    return first_events.select("ip", "time", "seq", in_window(window).alias("admitted"))


def stored_keys_like(stored: DataFrame, new_keys: DataFrame, key: list[str]) -> DataFrame:
    """Stored keys that also occur among ``new_keys``; Spark broadcasts the new keys if they measure small."""
    return stored.select(*key).join(new_keys.select(*key).distinct(), key, "left_semi")


def absent_rows(new_rows: DataFrame, stored: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``new_rows`` whose key the stored data does not hold."""
    return new_rows.join(stored_keys_like(stored, new_rows, key), key, "left_anti")


class Day(NamedTuple):
    """A day partition, which may be no day of the calendar."""

    year: int
    month: int
    day: int


def day_partition_filter(days: Iterable[dt.date | Day]):
    """A predicate on (year, month, day) partition columns selecting any number of ``days``."""
    names = [f"{d.year}-{d.month}-{d.day}" for d in days]
    return F.concat_ws("-", "year", "month", "day").isin(names) if names else F.lit(False)
