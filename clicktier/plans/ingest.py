"""Batch ingest of a log archive, and the keyed writes into the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktier.config import DEFAULT_RULES, SiteRules, TierWindow
from clicktier.functions.calendar import partition_values
from clicktier.operators.diagnostics import ingest_diagnostics
from clicktier.operators.keys import absent_rows, day_partition_filter, first_by_seq, in_window
from clicktier.operators.parse import valid_events
from clicktier.operators.regions import lookup_province
from clicktier.plans.warehouse import Warehouse
from clicktier.sources.tables import read_if_present
from clicktier.schemas import EVENT_COLUMNS, HOT_COLUMNS, PROFILE_COLUMNS


def first_events(lines: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Valid events, one per (ip, time): the one with the lowest seq."""
    return first_by_seq(valid_events(lines, rules), ["ip", "time"])


def first_seen_days(events: DataFrame) -> DataFrame:
    """Per address, the day of its lowest-seq (first to arrive) event."""
    return (events.groupBy("ip").agg(F.min(F.struct("seq", "time")).alias("f"))
            .select("ip", F.to_date("f.time").alias("register_day")))


def first_seen(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """One profile per address: the day of its first event to arrive and its province."""
    return lookup_province(first_seen_days(events), ranges).select(*PROFILE_COLUMNS)


def batch_ingest(lines: DataFrame, out: str, rules: SiteRules = DEFAULT_RULES,
                 window: TierWindow | None = None) -> DataFrame:
    """Parse a log archive into day-partitioned events under ``out``/events.

    Keys already written under ``out`` are not written again, so a rerun over the
    same lines appends nothing. Diagnostics go to ``out``/diagnostics, likewise
    once per (seq, reason).
    """
    spark = lines.sparkSession
    events = first_events(lines, rules).select(*EVENT_COLUMNS, *partition_values("time"))
    events_path, diag_path = f"{out}/events", f"{out}/diagnostics"
    existing = _existing(spark, events_path, events.schema)
    new = events if existing is None else absent_rows(events.checkpoint(eager=True), existing, ["ip", "time"])
    (new.hint("rebalance", "year", "month", "day")
     .write.mode("append").partitionBy("year", "month", "day").parquet(events_path))
    diagnostics = ingest_diagnostics(lines, window, rules)
    seen = _existing(spark, diag_path, diagnostics.schema)
    if seen is not None:
        diagnostics = diagnostics.join(seen.select("seq", "reason"), ["seq", "reason"], "left_anti")
    diagnostics.write.mode("append").parquet(diag_path)
    return spark.read.schema(events.schema).parquet(events_path)


def _existing(spark, path: str, schema):
    return read_if_present(spark, path, schema)


def insert_events_if_absent(wh: Warehouse, events: DataFrame, keep: bool = True) -> DataFrame | None:
    """Append admitted first-write events whose (ip, time) the hot tier lacks.

    ``events`` holds one row per key (see ``first_events``). The admitted ones are
    stored once, so that the key check and the write share one parse of the log.
    With ``keep`` the appended rows are returned.
    """
    admitted = events.where(in_window(wh.hot_window())).select(*EVENT_COLUMNS).checkpoint(eager=True)
    # Only the days of new events, at most the window's, can hold their keys.
    days = admitted.agg(F.collect_set(F.to_date("time"))).first()[0]
    stored = wh.table("events_hot").where(day_partition_filter(sorted(days)))
    new = (absent_rows(admitted, stored, ["ip", "time"])
           .select(*EVENT_COLUMNS, *partition_values("time")))
    if keep:
        new = new.checkpoint(eager=True)
    wh.append_events("events_hot", new)
    return new.select(*HOT_COLUMNS) if keep else None


def insert_profiles_if_absent(wh: Warehouse, first_days: DataFrame, ranges,
                              keep: bool = True) -> DataFrame | None:
    """Append profiles of addresses the profile table lacks; stored rows never change.

    ``first_days`` holds (ip, register_day) and is stored once for the key check and
    the write; the province is looked up only for addresses that are new. With ``keep`` the appended rows are returned.
    """
    new_days = absent_rows(first_days.select("ip", "register_day").checkpoint(eager=True), wh.table("profiles"), ["ip"])
    new = lookup_province(new_days, ranges).select(*PROFILE_COLUMNS)
    if keep:
        new = new.checkpoint(eager=True)
    wh.append_profiles(new)
    return new if keep else None
