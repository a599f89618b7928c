"""Visitor tags: who qualifies on a run date D.

frequent_video: at least N events of the video type among the events of D's
year before D. new_visitors: registered from D - 7 days to D - 1 day.
Both are stored as a full snapshot of members under D's (year, month, day).
Backfills compute every day of a range in one pass instead of one job per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktier.config import FREQUENT_VIDEO_THRESHOLD, NEW_VISITOR_DAYS, VIDEO_TYPE
from clicktier.functions.calendar import date_lit, ntz


def stamped(ips: DataFrame, day_col: str = "run_date") -> DataFrame:
    d = F.col(day_col)
    return ips.select("ip", F.year(d).cast("smallint").alias("year"),
                      F.month(d).cast("smallint").alias("month"),
                      F.dayofmonth(d).cast("smallint").alias("day"))


def with_run_date(ips: DataFrame, run_date: dt.date) -> DataFrame:
    return stamped(ips.select("ip", date_lit(run_date).alias("run_date")))


def visit_counts(events: DataFrame, content_type: str = VIDEO_TYPE) -> DataFrame:
    """Per visitor: all events and events of one content type; repeats count."""
    return events.groupBy("ip").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("cms_type") == content_type, 1)).alias("video_events"))


def visit_threshold(events: DataFrame, content_type: str = VIDEO_TYPE,
                    threshold: int = FREQUENT_VIDEO_THRESHOLD) -> DataFrame:
    """Addresses with at least ``threshold`` events of ``content_type`` (exact text)."""
    return (events.where(F.col("cms_type") == content_type)
            .groupBy("ip").count()
            .where(F.col("count") >= threshold)
            .select("ip"))


def frequent_video(ytd_events: DataFrame, run_date: dt.date,
                   threshold: int = FREQUENT_VIDEO_THRESHOLD) -> DataFrame:
    return with_run_date(visit_threshold(ytd_events, VIDEO_TYPE, threshold), run_date)


def new_visitor_ips(profiles: DataFrame, run_date: dt.date, days: int = NEW_VISITOR_DAYS) -> DataFrame:
    """Profiles registered in [D - days, D - 1]."""
    first = run_date - dt.timedelta(days=days)
    last = run_date - dt.timedelta(days=1)
    return (profiles.where((F.col("register_day") >= date_lit(first))
                           & (F.col("register_day") <= date_lit(last)))
            .select("ip"))


def new_visitors(profiles: DataFrame, run_date: dt.date, days: int = NEW_VISITOR_DAYS) -> DataFrame:
    return with_run_date(new_visitor_ips(profiles, run_date, days), run_date)


def frequent_video_over_range(events: DataFrame, first: dt.date, last: dt.date,
                              threshold: int = FREQUENT_VIDEO_THRESHOLD) -> DataFrame:
    """Members of the video tag for every run date D in [first, last], as (ip, run_date).

    Video events are counted per visitor and day, accumulated within each year,
    and the first day the running count reaches the threshold gives every later
    run date of that year up to ``last``. The per-visitor window holds at most
    one row per day, so a hot address does not grow it.
    """
    daily = (events.where((F.col("cms_type") == VIDEO_TYPE)
                          & (F.col("time") >= ntz(dt.date(first.year, 1, 1)))
                          & (F.col("time") < ntz(last)))
             .groupBy("ip", F.to_date("time").alias("d")).count()
             .withColumn("yr", F.year("d")))
    w = (Window.partitionBy("ip", "yr").orderBy("d")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    reached = (daily.withColumn("running", F.sum("count").over(w))
               .where(F.col("running") >= threshold)
               .groupBy("ip", "yr").agg(F.min("d").alias("reached")))
    start = F.greatest(F.date_add("reached", 1), date_lit(first))
    stop = F.least(date_lit(last), F.make_date(F.col("yr"), F.lit(12), F.lit(31)))
    return (reached.where(start <= stop)
            .select("ip", F.explode(F.sequence(start, stop)).alias("run_date")))


def new_visitors_over_range(profiles: DataFrame, first: dt.date, last: dt.date,
                            days: int = NEW_VISITOR_DAYS) -> DataFrame:
    """Members of the new-visitor tag for every run date in [first, last], as (ip, run_date).

    A profile registered on R is a member on R + 1 .. R + days.
    """
    start = F.greatest(F.date_add("register_day", 1), date_lit(first))
    stop = F.least(F.date_add("register_day", days), date_lit(last))
    return (profiles.where((F.col("register_day") >= date_lit(first - dt.timedelta(days=days)))
                           & (F.col("register_day") < date_lit(last)))
            .where(start <= stop)
            .select("ip", F.explode(F.sequence(start, stop)).alias("run_date")))


def membership_changes(members: DataFrame, run_date: dt.date) -> DataFrame:
    """From (tag, ip, run_date) rows for D - 1 and D: who joined or left each tag."""
    prev = run_date - dt.timedelta(days=1)
    flags = members.groupBy("tag", "ip").agg(
        F.max((F.col("run_date") == date_lit(run_date)).cast("int")).alias("now"),
        F.max((F.col("run_date") == date_lit(prev)).cast("int")).alias("before"))
    return (flags.where(F.col("now") != F.col("before"))
            .select("tag", "ip", F.when(F.col("now") == 1, F.lit("joined"))
                    .otherwise(F.lit("left")).alias("change")))


def tag_matrix(frequent_ips: DataFrame, new_ips: DataFrame) -> DataFrame:
    """One row per member of either tag with a flag per tag."""
    rows = (frequent_ips.select("ip", F.lit(True).alias("f"), F.lit(False).alias("n"))
            .unionByName(new_ips.select("ip", F.lit(False).alias("f"), F.lit(True).alias("n"))))
    return rows.groupBy("ip").agg(F.bool_or("f").alias("frequent_video"),
                                  F.bool_or("n").alias("new_visitor"))
