"""Rebuild the whole warehouse from the raw log archive."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktier.functions.calendar import ntz, partition_values
from clicktier.operators import tags, views
from clicktier.operators.diagnostics import ingest_diagnostics
from clicktier.operators.keys import in_window
from clicktier.operators.regions import lookup_province
from clicktier.plans.ingest import first_events
from clicktier.plans.recovery import waiting_events, waiting_path
from clicktier.plans.warehouse import Warehouse
from clicktier.schemas import EVENT_COLUMNS, PROFILE_COLUMNS


def rebuild_warehouse(spark: SparkSession, root: str, lines: DataFrame, ranges: DataFrame,
                      boundary: dt.date, run_date: dt.date) -> Warehouse:
    """Fill a new warehouse at ``root`` with events, profiles, the tags of ``run_date`` and diagnostics.

    Events before the boundary month go to the cold tier and those of the hot
    tier's window to the hot tier; later ones wait for their month. ``root`` must
    not hold a warehouse. Until the last step is done the folder counts as
    unfinished and ``Warehouse.open`` refuses it; rebuild in another folder then.
    """
    wh = Warehouse.create(spark, root, boundary, to_fill=True)
    window = wh.hot_window()
    events = first_events(lines).select(*EVENT_COLUMNS).checkpoint(eager=True)
    stored = events.select(*EVENT_COLUMNS, *partition_values("time"))
    wh.append_events("events_cold", stored.where(F.col("time") < ntz(window.start)))
    wh.append_events("events_hot", stored.where(in_window(window)))
    events.where(F.col("time") >= ntz(window.end)).write.parquet(waiting_path(wh))
    days = events.groupBy("ip").agg(F.to_date(F.min("time")).alias("register_day"))
    wh.append_profiles(lookup_province(days, ranges).select(*PROFILE_COLUMNS))
    year = views.event_view(wh.table("events_hot"), wh.table("events_cold"), boundary, dt.date(run_date.year, 1, 1), run_date)
    wh.replace_day("tag_frequent_video", run_date, tags.frequent_video(year, run_date), ["ip"])
    wh.replace_day("tag_new_visitors", run_date, tags.new_visitors(wh.table("profiles"), run_date), ["ip"])
    ingest_diagnostics(lines, window).write.parquet(f"{wh.root}/diagnostics")
    wh.finish()
    return wh


def visitor_places(wh: Warehouse, run_date: dt.date) -> DataFrame:
    """Each profile with the number of its events in either tier and waiting, and the tags it carries on ``run_date``."""
    places = {"hot_events": wh.table("events_hot"), "cold_events": wh.table("events_cold"), "waiting_events": waiting_events(wh)}
    located = reduce(DataFrame.unionByName, (events.select("ip", F.lit(name).alias("place")) for name, events in places.items()))
    counts = located.groupBy("ip").agg(*(F.count_if(F.col("place") == name).alias(name) for name in places))
    result = wh.table("profiles").join(counts, "ip")
    members = {"frequent_video": "tag_frequent_video", "new_visitor": "tag_new_visitors"}
    for name, table in members.items():
        day = wh.table(table).where(F.make_date("year", "month", "day") == F.lit(run_date))
        result = result.join(day.select("ip", F.lit(True).alias(name)), "ip", "left")
    return result.na.fill(False, list(members)).select(*PROFILE_COLUMNS, *places, *members)
