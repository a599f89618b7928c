"""The monthly move of last month's events from the hot to the cold tier.

The order makes every step safe to repeat and keeps the event view whole:
copy the month to cold without duplicating keys, verify that every hot key of
the month reached cold, record partition statistics, move the view boundary,
and only then drop the month from hot and open the next admission range.
A stop after any step followed by a rerun ends in the same state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktier.config import add_months, as_date
from clicktier.functions.calendar import (ntz, partition_before, partition_matches_time,
                                          partition_on_or_after, partition_values)
from clicktier.operators.keys import Day, day_partition_filter
from clicktier.plans.warehouse import STORED_EVENT_COLUMNS, Warehouse
from clicktier.schemas import EVENT_COLUMNS


class MoveNotVerified(RuntimeError):
    """Raised when hot events of the month are missing from the cold tier."""


def month_rows(hot: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Hot rows with time in [start, end); they lie in the partitions of those days."""
    return month_anywhere(hot, start, end).where(partition_on_or_after(start) & partition_before(end))


def month_anywhere(cold: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Cold rows with time in [start, end), in whatever partition; file statistics skip the other months."""
    return cold.where((F.col("time") >= ntz(start)) & (F.col("time") < ntz(end)))


def missing_in_cold(wh: Warehouse, month_end: dt.date) -> DataFrame:
    """Hot (ip, time) keys of the month before ``month_end`` that no cold row in the partition of its day holds.

    The event view reads cold rows only there, so a misplaced copy is not enough.
    """
    start = add_months(month_end, -1)
    hot_keys = month_rows(wh.table("events_hot"), start, month_end).select("ip", "time")
    cold_keys = (month_anywhere(wh.table("events_cold"), start, month_end).where(partition_matches_time())
                 .select("ip", "time"))
    return hot_keys.join(cold_keys, ["ip", "time"], "left_anti").distinct()


def archive_month(wh: Warehouse, month_end: dt.date) -> DataFrame:
    """Append the hot rows of [month_end - 1 month, month_end) that cold lacks.

    The appended rows are checkpointed first (to the shared checkpoint folder),
    so the returned DataFrame stays what was appended after the write.
    """
    start = add_months(month_end, -1)
    hot = month_rows(wh.table("events_hot"), start, month_end).select(*EVENT_COLUMNS)
    cold_keys = month_anywhere(wh.table("events_cold"), start, month_end).select("ip", "time")
    new = (hot.join(cold_keys, ["ip", "time"], "left_anti")
           .select(*EVENT_COLUMNS, *partition_values("time"))
           .checkpoint(eager=True))
    wh.append_events("events_cold", new)
    return new


def verify_month(wh: Warehouse, month_end: dt.date) -> None:
    missing = missing_in_cold(wh, month_end).limit(1).count()
    if missing:
        raise MoveNotVerified(f"hot events of the month before {month_end} are missing in cold or stored "
                              "under another day; repair_cold_tier mends the latter")


def partition_stats(wh: Warehouse, month: dt.date) -> DataFrame:
    """Compute row statistics for the cold partitions of one month and read them back; no rows if it has none."""
    spark = wh.spark
    name = wh.name("events_cold")
    parts = spark.sql(f"SHOW PARTITIONS {name} PARTITION (year={month.year}, month={month.month})").collect()
    rows = []
    if parts:
        spark.sql(f"ANALYZE TABLE {name} PARTITION (year={month.year}, month={month.month}, day) "
                  f"COMPUTE STATISTICS")
    for (spec,) in parts:
        values = dict(p.split("=") for p in spec.split("/"))
        y, m, d = int(values["year"]), int(values["month"]), int(values["day"])
        described = spark.sql(f"DESCRIBE TABLE EXTENDED {name} "
                              f"PARTITION (year={y}, month={m}, day={d})").collect()
        count = 0
        for r in described:
            if r[0] == "Partition Statistics" and "rows" in r[1]:
                count = int(r[1].split(",")[1].strip().split(" ")[0])
        rows.append((y, m, d, count))
    return spark.createDataFrame(rows, "year SMALLINT, month SMALLINT, day SMALLINT, rows BIGINT")


def shift_hot_window(wh: Warehouse, new_start: dt.date) -> None:
    """Drop the month before ``new_start`` from hot and admit [new_start, +2 months)."""
    wh.drop_month("events_hot", add_months(new_start, -1))
    wh.set_hot_start(new_start)


def roll_month(wh: Warehouse, new_boundary: dt.date | str) -> DataFrame:
    """The whole monthly move to ``new_boundary``; returns the cold rows of the moved month."""
    new_boundary = as_date(new_boundary)
    current = wh.boundary()
    if new_boundary > current and add_months(current, 1) != new_boundary:
        raise ValueError(f"boundary {current} can only move one month; use roll_month_catch_up")
    start = add_months(new_boundary, -1)
    archive_month(wh, new_boundary)
    verify_month(wh, new_boundary)
    partition_stats(wh, start)
    wh.set_boundary(max(new_boundary, current))
    shift_hot_window(wh, max(new_boundary, wh.hot_window().start))
    return month_anywhere(wh.table("events_cold"), start, new_boundary).select(*STORED_EVENT_COLUMNS)


def roll_month_catch_up(wh: Warehouse, target: dt.date | str) -> DataFrame:
    """Move month by month up to ``target``; stop at the first month that fails verification.

    Returns one row per moved month: hot rows before the move, rows copied, and
    cold rows of the month afterwards.
    """
    target = as_date(target)
    report = []
    boundary = wh.boundary()
    while boundary < target:
        nxt = add_months(boundary, 1)
        start = boundary
        hot_rows = month_rows(wh.table("events_hot"), start, nxt).count()
        try:
            copied = archive_month(wh, nxt).count()
            verify_month(wh, nxt)
        except MoveNotVerified:
            break
        partition_stats(wh, start)
        wh.set_boundary(nxt)
        shift_hot_window(wh, nxt)
        cold_rows = month_anywhere(wh.table("events_cold"), start, nxt).count()
        report.append((start, hot_rows, copied, cold_rows))
        boundary = nxt
    return wh.spark.createDataFrame(
        report, "month_start DATE, hot_rows BIGINT, copied BIGINT, cold_rows BIGINT")


def repair_cold_tier(wh: Warehouse) -> DataFrame:
    """Rewrite the cold partitions that hold repeated or misplaced rows.

    Each (ip, time) keeps one row, preferring one whose partition matches its
    time, and is written to the partition of its own day. Only affected
    partitions are rewritten, each replaced as a whole; partitions left empty
    are emptied. The repaired rows are checkpointed before the overwrite so the
    rewrite never reads the files it replaces.
    """
    cold = wh.table("events_cold")
    keyed = cold.groupBy("ip", "time").agg(
        F.count(F.lit(1)).alias("n"), F.min(partition_matches_time().cast("int")).alias("placed"))
    bad_keys = keyed.where((F.col("n") > 1) | (F.col("placed") == 0)).select("ip", "time")
    bad_rows = cold.join(bad_keys, ["ip", "time"], "left_semi")
    affected = (bad_rows.select("year", "month", "day")
                .unionByName(bad_rows.select(*partition_values("time")))
                .distinct().collect())
    days = sorted({Day(*r) for r in affected})
    if not days:
        return cold.select(*STORED_EVENT_COLUMNS).limit(0)
    candidates = cold.where(day_partition_filter(days))
    others = [c for c in EVENT_COLUMNS if c not in ("ip", "time")]
    best = F.max(F.struct(partition_matches_time().cast("int").alias("placed"), *others))
    repaired = (candidates.groupBy("ip", "time").agg(best.alias("b"))
                .select(*[F.col(f"b.{c}").alias(c) if c in others else F.col(c) for c in EVENT_COLUMNS])
                .select(*EVENT_COLUMNS, *partition_values("time"))
                .checkpoint(eager=True))
    wh.replace_days("events_cold", repaired, days, EVENT_COLUMNS)
    return repaired
