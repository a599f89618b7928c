"""Which content visitors open next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktier.config import KNOWN_CONTENT_TYPES, SESSION_GAP_SECONDS
from clicktier.functions.calendar import epoch_seconds_of_wall_clock

TOP = 10


def item_visits(events: DataFrame, known_types: tuple[str, ...] = KNOWN_CONTENT_TYPES) -> DataFrame:
    """(ip, second, cms_type, cms_id) of events on a content item, once each."""
    return events.where(F.col("cms_type").isin(*known_types) & (F.col("cms_id") != -1)).select(
        "ip", epoch_seconds_of_wall_clock("time").alias("second"), "cms_type", "cms_id").distinct()


def content_next_steps(events: DataFrame, top: int = TOP, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """For each item, the ``top`` items that visitors opened next within ``gap`` seconds, by number of such steps.

    A visitor's events are cut into spans of ``gap`` seconds and ordered within each,
    so a busy address spreads over many tasks. A step into the next span leads from
    the last event of one to the first event of the other.
    """
    visit = F.struct("second", "cms_type", "cms_id")
    spans = item_visits(events).withColumn("span", F.floor(F.col("second") / gap)).withColumn("visit", visit)
    inside = spans.select("visit", F.lead("visit").over(Window.partitionBy("ip", "span").orderBy("visit")).alias("next"))
    ends = spans.groupBy("ip", "span").agg(F.min("visit").alias("first"), F.max("visit").alias("last"))
    later = ends.select("ip", (F.col("span") - 1).alias("span"), F.col("first").alias("next"))
    across = ends.join(later, ["ip", "span"]).select(F.col("last").alias("visit"), "next")
    steps = inside.unionByName(across).where(
        (F.col("next.second") - F.col("visit.second") <= gap)
        & ((F.col("next.cms_type") != F.col("visit.cms_type")) | (F.col("next.cms_id") != F.col("visit.cms_id"))))
    counted = steps.groupBy("visit.cms_type", "visit.cms_id", F.col("next.cms_type").alias("next_type"), F.col("next.cms_id").alias(
        "next_id")).agg(F.count("*").alias("steps"))
    rank = F.row_number().over(Window.partitionBy("cms_type", "cms_id").orderBy(F.desc("steps"), "next_type", "next_id"))
    return counted.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "cms_type", "cms_id", "rank", "next_type", "next_id", "steps")
