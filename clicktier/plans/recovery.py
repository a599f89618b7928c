"""Save data that the warehouse would lose: events the hot tier refuses, and missing or outdated profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktier.functions.calendar import ntz, partition_values
from clicktier.operators.keys import absent_rows, in_window
from clicktier.operators.regions import lookup_province
from clicktier.plans.ingest import insert_events_if_absent
from clicktier.plans.warehouse import Warehouse
from clicktier.schemas import EVENT, EVENT_COLUMNS, PROFILE_COLUMNS
from clicktier.sources.tables import read_if_present

KEY = ["ip", "time"]
COLD, WAITING = "cold", "waiting"


def waiting_path(wh: Warehouse) -> str:
    """Where events wait for their month to open."""
    return f"{wh.root}/events_waiting"


def waiting_events(wh: Warehouse) -> DataFrame:
    """Events saved for a later month, released ones included."""
    stored = read_if_present(wh.spark, waiting_path(wh), EVENT)
    return wh.spark.createDataFrame([], EVENT) if stored is None else stored


def recover_refused(wh: Warehouse, events: DataFrame) -> DataFrame:
    """Save the events that the hot tier's window refuses; returns the saved ones with their ``destination``.

    ``events`` holds one row per (ip, time). Late events join the cold tier under
    their own day, early ones wait until ``release_waiting`` admits them. An event
    whose key its destination already holds is left out, in whatever partition it
    lies, so a second run over the same events saves nothing.
    """
    window = wh.hot_window()
    refused = events.where(~in_window(window)).select(*EVENT_COLUMNS).checkpoint(eager=True)
    late, early = refused.where(F.col("time") < ntz(window.start)), refused.where(F.col("time") >= ntz(window.end))
    span = late.agg(F.min("time"), F.max("time")).first()
    cold = wh.table("events_cold").where(F.col("time").between(*(F.lit(t).cast("timestamp_ntz") for t in span)))
    to_cold = absent_rows(late, cold, KEY).checkpoint(eager=True)
    to_wait = absent_rows(early, waiting_events(wh), KEY).checkpoint(eager=True)
    wh.append_events("events_cold", to_cold.select(*EVENT_COLUMNS, *partition_values("time")))
    to_wait.write.mode("append").parquet(waiting_path(wh))
    return to_cold.select(*EVENT_COLUMNS, F.lit(COLD).alias("destination")).unionByName(
        to_wait.select(*EVENT_COLUMNS, F.lit(WAITING).alias("destination")))


def release_waiting(wh: Warehouse) -> DataFrame:
    """Insert waiting events that the hot tier's window now admits, first write wins; returns the inserted ones.

    Events whose month has gone by meanwhile join the cold tier.
    """
    waiting = waiting_events(wh)
    recover_refused(wh, waiting.where(F.col("time") < ntz(wh.hot_window().start)))
    return insert_events_if_absent(wh, waiting)


def repaired_profiles(events: DataFrame, profiles: DataFrame, ranges: DataFrame) -> DataFrame:
    """One profile per address with a profile or an event: its earliest known day, and its province by the directory."""
    first = events.groupBy("ip").agg(F.to_date(F.min("time")).alias("first_day"))
    days = profiles.join(first, "ip", "full").select("ip", F.least("register_day", "first_day").alias("register_day"))
    return lookup_province(days, ranges).select(*PROFILE_COLUMNS)


def repair_profiles(wh: Warehouse, ranges: DataFrame) -> None:
    """Replace the profile table by its repaired state; a failed run leaves it as it was."""
    wh.replace_table("profiles", repaired_profiles(wh.table("event_view"), wh.table("profiles"), ranges))
