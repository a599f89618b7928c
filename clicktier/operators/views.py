"""The unified event view over both tiers, and the reads built on it.

The hot tier answers for times at or after the boundary month M, the cold tier
for times before it. A cold row only counts when its partition values equal the
date of its time, so a row copied to both tiers shows once and a misplaced cold
row is hidden. When a tier is stored with (year, month, day) partitions, the
same bounds are also stated on the partition columns so that Spark prunes
whole partitions instead of opening their files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktier.config import as_date
from clicktier.functions.calendar import (ntz, partition_before, partition_matches_time,
                                          partition_on_or_after)
from clicktier.schemas import ENRICHED_COLUMNS, EVENT_COLUMNS


def _partitioned(df: DataFrame) -> bool:
    return all(c in df.columns for c in ("year", "month", "day"))


def hot_part(hot: DataFrame, boundary: dt.date) -> DataFrame:
    rows = hot.where(F.col("time") >= ntz(boundary))
    if _partitioned(hot):
        rows = rows.where(partition_on_or_after(boundary))
    return rows.select(*EVENT_COLUMNS)


def cold_part(cold: DataFrame, boundary: dt.date) -> DataFrame:
    return (cold.where((F.col("time") < ntz(boundary)) & partition_before(boundary)
                       & partition_matches_time())
            .select(*EVENT_COLUMNS))


def event_view(hot: DataFrame, cold: DataFrame, boundary: dt.date, start: dt.datetime | dt.date | None = None,
               end: dt.datetime | dt.date | None = None) -> DataFrame:
    """All events: hot rows at or after ``boundary``, placed cold rows before it (a bag).

    A range ``start <= time < end`` is applied to each tier, so that only the
    partitions that can hold it are opened.
    """
    hot, cold = time_range(hot, start, end), time_range(cold, start, end)
    if start is not None:
        cold = cold.where(partition_on_or_after(as_date(start)))
    if end is not None:
        # An end within a day still needs that day.
        cold = cold.where(partition_before(as_date(end) + dt.timedelta(days=1)))
    return hot_part(hot, boundary).unionByName(cold_part(cold, boundary))


def time_range(events: DataFrame, start: dt.datetime | dt.date | None = None,
               end: dt.datetime | dt.date | None = None) -> DataFrame:
    """Rows with ``start <= time < end``; a missing end is unbounded."""
    rows = events
    if start is not None:
        rows = rows.where(F.col("time") >= ntz(start))
    if end is not None:
        rows = rows.where(F.col("time") < ntz(end))
    return rows


def year_to_date(events: DataFrame, run_date: dt.date) -> DataFrame:
    """Events of the run date's year strictly before the run date (empty on 1 January)."""
    return time_range(events, dt.date(run_date.year, 1, 1), run_date)


def unbounded_year_reads(hot: DataFrame, cold: DataFrame, run_date: dt.date) -> DataFrame:
    """The original tag input: every cold row whose partition year is the run year,
    plus every hot row before the run date. No overlap removal, no lower bound."""
    cold_rows = cold.where(F.col("year") == run_date.year).select(*EVENT_COLUMNS)
    hot_rows = hot.where(F.col("time") < ntz(run_date)).select(*EVENT_COLUMNS)
    return cold_rows.unionByName(hot_rows)


def enrich(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Inner join of events with their visitor's profile on ``ip``.

    Profiles grow with the number of visitors, so no broadcast is forced: Spark
    broadcasts them only when their measured size is under the threshold, and
    adaptive execution splits the partition of a hot address on a shuffle join.
    """
    p = profiles.select("ip", "city", "register_day")
    return events.join(p, "ip", "inner").select(*ENRICHED_COLUMNS)
