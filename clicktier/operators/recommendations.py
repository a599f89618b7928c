"""Content that each visitor has not opened yet and most likely opens next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktier.config import KNOWN_CONTENT_TYPES
from clicktier.functions.calendar import ntz
from clicktier.operators.next_steps import item_visits
from clicktier.operators.ranks import ranked

TOP = 10
# A visitor's own choice of content types weighs as much as everybody's after this many visits.
PRIOR_VISITS = 20


def content_recommendations(events: DataFrame, until: dt.date, top: int = TOP,
                            known_types: tuple[str, ...] = KNOWN_CONTENT_TYPES) -> DataFrame:
    """For each visitor seen before ``until``, the ``top`` items they never opened that promise most.

    An item's promise is the visitor's liking for its content type (their share of
    visits, drawn towards everybody's) times its share of the type's visits. The
    best unopened items of each type are found from the gaps between the places of
    the opened ones in the type's popularity list, so nobody is paired with the
    whole catalogue, and a visitor gets fewer items only if fewer are left.
    """
    opened = item_visits(events.where(F.col("time") < ntz(until)), known_types).groupBy("ip", "cms_type", "cms_id").agg(
        F.count("*").alias("n")).checkpoint(eager=True)
    items = ranked(opened.groupBy("cms_type", "cms_id").agg(F.sum("n").alias("item_visits")), "cms_type",
                   [F.desc("item_visits"), F.col("cms_id")], "place")
    # One row per content type.
    types = items.groupBy("cms_type").agg(F.sum("item_visits").alias("type_visits"), F.count("*").alias("type_items"))
    types = types.crossJoin(types.agg(F.sum("type_visits").alias("all_visits")))

    of_type = lambda t: F.struct(F.lit(t).alias("cms_type"), F.sum(F.when(F.col("cms_type") == t, F.col("n")).otherwise(0)).alias("own"))
    visitors = opened.groupBy("ip").agg(F.sum("n").alias("visits"), F.array(*map(of_type, known_types)).alias("types")).select(
        "ip", "visits", F.inline("types"))
    liking = (F.col("own") + PRIOR_VISITS * F.col("type_visits") / F.col("all_visits")) / (F.col("visits") + PRIOR_VISITS)
    starts = visitors.join(types, "cms_type").select(
        "ip", "cms_type", F.lit(0).alias("place"), "type_items", (liking / F.col("type_visits")).alias("weight"))

    places = starts.unionByName(opened.join(items, ["cms_type", "cms_id"]).select("ip", "cms_type", "place"), allowMissingColumns=True)
    by_place = Window.partitionBy("ip", "cms_type").orderBy("place")
    gaps = places.select(
        "ip", "cms_type", (F.col("place") + 1).alias("from"), F.lead("place").over(by_place).alias("next"),
        (F.row_number().over(by_place) - 1 + top).alias("enough"),
        *(F.first(c).over(by_place).alias(c) for c in ("type_items", "weight"))).withColumn(
        "to", F.least(F.col("next") - 1, "enough", F.col("type_items").cast("int"))).where(F.col("from") <= F.col("to"))
    candidates = gaps.select("ip", "cms_type", "weight", F.explode(F.sequence("from", "to")).alias("place")).join(items, ["cms_type", "place"])
    best = Window.partitionBy("ip").orderBy(F.desc(F.col("weight") * F.col("item_visits")), "cms_type", "cms_id")
    return candidates.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select("ip", "rank", "cms_type", "cms_id")
