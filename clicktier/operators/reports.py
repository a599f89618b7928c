"""Aggregate reports over the event view, the profiles and the raw log.

All of them are grouped aggregations that Spark computes with map-side partial
aggregation (distinct counts are planned as two-phase aggregations), so an
address with a large share of the rows does not end up in a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktier.config import DEFAULT_RULES, KNOWN_CONTENT_TYPES, SiteRules
from clicktier.functions.calendar import date_lit, epoch_seconds_of_wall_clock, month_of, utc_date
from clicktier.functions.logline import first_token
from clicktier.functions.url import url_host

# Register precision (log2 of the register count) of the distinct-visitor sketch:
# relative standard error about 1.04 / sqrt(2^14), under 1%.
SKETCH_LG_K = 14


def daily_active_visitors(events: DataFrame) -> DataFrame:
    return (events.groupBy(F.to_date("time").alias("day"))
            .agg(F.count_distinct("ip").alias("visitors")))


def daily_visitor_sketches(events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per day, a mergeable HyperLogLog sketch of the distinct addresses.

    Sketches can be stored and unioned across days or sources for dashboards.
    For small days the sketch still holds the exact list of hashed addresses, so
    its estimate is exact.
    """
    return (events.groupBy(F.to_date("time").alias("day"))
            .agg(F.hll_sketch_agg("ip", lg_k).alias("sketch")))


def approx_daily_active_visitors(events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    return daily_visitor_sketches(events, lg_k).select(
        "day", F.hll_sketch_estimate("sketch").cast("double").alias("visitors_estimate"))


def visitor_sketch_rollup(events: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct visitors per Monday-based week and per month.

    Daily sketches are computed once and merged for the longer periods, so the
    events are scanned once whatever the number of periods.
    """
    daily = daily_visitor_sketches(events, lg_k)
    weekly = (daily.groupBy(F.next_day(F.date_sub("day", 7), "Mon").alias("period_start"))
              .agg(F.hll_union_agg("sketch").alias("sketch")).withColumn("period", F.lit("week")))
    monthly = (daily.groupBy(F.trunc("day", "month").alias("period_start"))
               .agg(F.hll_union_agg("sketch").alias("sketch")).withColumn("period", F.lit("month")))
    return weekly.unionByName(monthly).select(
        "period", "period_start", F.hll_sketch_estimate("sketch").cast("double").alias("visitors_estimate"))


def daily_traffic_by_content_type(events: DataFrame) -> DataFrame:
    return (events.groupBy(F.to_date("time").alias("day"), "cms_type")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("ip").alias("visitors"),
                 F.sum("traffic").cast("bigint").alias("traffic")))


def monthly_event_counts(events: DataFrame) -> DataFrame:
    return (events.groupBy(month_of("time").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("ip").alias("visitors")))


def top_content_by_visits(events: DataFrame, top: int = 10,
                          known_types: tuple[str, ...] = KNOWN_CONTENT_TYPES) -> DataFrame:
    """The ``top`` most visited ids per month and known content type.

    The rank filter lets Spark keep only the leading rows of each group on the
    map side before the window's shuffle.
    """
    visits = (events.where(F.col("cms_type").isin(list(known_types)) & (F.col("cms_id") != -1))
              .groupBy(month_of("time").alias("month_start"), "cms_type", "cms_id")
              .agg(F.count(F.lit(1)).alias("visits")))
    w = Window.partitionBy("month_start", "cms_type").orderBy(F.col("visits").desc(), "cms_id")
    return (visits.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top)
            .select("month_start", "cms_type", F.col("rank").cast("int").alias("rank"),
                    "cms_id", "visits"))


def province_visitor_counts(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Visitors and events per province; events are counted per visitor before profiles are joined."""
    per_visitor = events.groupBy("ip").agg(F.count("*").alias("n"))
    return per_visitor.join(profiles, "ip").groupBy("city").agg(F.count("*").alias("visitors"), F.sum("n").alias("events"))


def province_content_rollup(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Events and traffic per (province, type), per province, and overall, summed per visitor before profiles are joined."""
    per_visitor = events.groupBy("ip", "cms_type").agg(F.count("*").alias("n"), F.sum("traffic").alias("sent"))
    rolled = per_visitor.join(profiles, "ip").rollup("city", "cms_type").agg(
        F.sum("n").alias("events"), F.sum("sent").cast("bigint").alias("traffic"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, F.lit("city_type"))
             .when(F.col("_gid") == 1, F.lit("city")).otherwise(F.lit("all")))
    return rolled.select(level.alias("level"), "city", "cms_type", "events", "traffic")


def hourly_traffic_profile(events: DataFrame) -> DataFrame:
    return (events.groupBy(F.hour("time").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("events"), F.avg("traffic").alias("avg_traffic")))


def new_visitor_daily_counts(profiles: DataFrame) -> DataFrame:
    """New profiles per registration day and the running total.

    The running total is a window over the per-day counts, whose size is bounded
    by the number of calendar days, not by the number of profiles.
    """
    daily = profiles.groupBy("register_day").agg(F.count(F.lit(1)).alias("new_visitors"))
    w = Window.orderBy("register_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("total_visitors", F.sum("new_visitors").over(w).cast("bigint"))


def visitor_activity_summary(events: DataFrame) -> DataFrame:
    return events.groupBy("ip").agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.to_date("time")).alias("active_days"),
        F.count(F.when(F.col("cms_type") == "video", 1)).alias("video_events"),
        F.sum("traffic").cast("bigint").alias("traffic"))


def traffic_percentiles_by_type(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of the response size per type.

    The percentile sketch returns values present in the group whose rank is
    within n / accuracy of the exact rank.
    """
    rows = events.where(F.col("traffic").isNotNull())
    pct = F.percentile_approx("traffic", [0.5, 0.95], accuracy)
    return (rows.groupBy("cms_type").agg(F.count(F.lit(1)).alias("n"), pct.alias("_p"))
            .select("cms_type", "n", F.col("_p")[0].cast("int").alias("p50"),
                    F.col("_p")[1].cast("int").alias("p95")))


def unknown_content_types(events: DataFrame,
                          known_types: tuple[str, ...] = KNOWN_CONTENT_TYPES) -> DataFrame:
    return (events.where((F.col("cms_type") != "") & ~F.col("cms_type").isin(list(known_types)))
            .groupBy("cms_type").agg(F.count(F.lit(1)).alias("events"),
                                     F.count_distinct("ip").alias("visitors")))


def profile_coverage_report(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per day: events, and events and addresses that no profile covers."""
    per_visitor = events.groupBy(F.to_date("time").alias("day"), "ip").agg(F.count("*").alias("n"))
    flagged = per_visitor.join(profiles.select("ip", F.lit(True).alias("_known")), "ip", "left")
    missing = F.col("_known").isNull()
    return flagged.groupBy("day").agg(
        F.sum("n").alias("events"), F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("events_without_profile"),
        F.count_if(missing).alias("addresses_without_profile"))


def partition_consistency_check(cold: DataFrame) -> DataFrame:
    t = F.col("time")
    wrong = ((F.col("year") != F.year(t)) | (F.col("month") != F.month(t))
             | (F.col("day") != F.dayofmonth(t)))
    return cold.where(wrong).select("year", "month", "day", "ip", "time",
                                    F.to_date("time").alias("time_day"))


def monday_of(day):
    """The Monday on or before a date."""
    return F.next_day(F.date_sub(day, 7), "Mon")


def weekly_cohort_retention(events: DataFrame, profiles: DataFrame, until: dt.date) -> DataFrame:
    """Cohorts by the Monday-based week of registration; per later week, active members.

    Every week offset from 0 whose week starts before ``until`` gets a row, with
    zero when no member was active.
    """
    cohorts = profiles.select("ip", monday_of(F.col("register_day")).alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    weeks_left = F.floor(F.datediff(F.date_sub(date_lit(until), 1), F.col("cohort_week")) / 7)
    grid = (sizes.where(F.col("cohort_week") < date_lit(until))
            .select("cohort_week", "cohort_size",
                    F.explode(F.sequence(F.lit(0), weeks_left.cast("int"))).alias("week_offset")))
    active_weeks = (events.select("ip", monday_of(F.to_date("time")).alias("active_week"))
                    .where(F.col("active_week") < date_lit(until))
                    .distinct())
    active = (active_weeks.join(cohorts, "ip")
              .select("cohort_week", "ip",
                      (F.datediff("active_week", "cohort_week") / 7).cast("int").alias("week_offset"))
              .where(F.col("week_offset") >= 0)
              .groupBy("cohort_week", "week_offset")
              .agg(F.count_distinct("ip").alias("active_visitors")))
    return (grid.join(active, ["cohort_week", "week_offset"], "left")
            .select("cohort_week", F.col("week_offset").cast("int").alias("week_offset"),
                    "cohort_size", F.coalesce("active_visitors", F.lit(0)).cast("bigint")
                    .alias("active_visitors")))


# ---- reports over the raw log -------------------------------------------------

def heavy_hitter_visitors(lines: DataFrame, top: int = 20) -> DataFrame:
    """The addresses with the most distinct records; ties by address text."""
    counts = (lines.where(F.col("value").isNotNull())
              .select(first_token("value").alias("ip"), "seq")
              .groupBy("ip").agg(F.count_distinct("seq").alias("lines")))
    leaders = counts.orderBy(F.col("lines").desc(), F.col("ip")).limit(top)
    w = Window.orderBy(F.col("lines").desc(), F.col("ip"))
    return leaders.select(F.row_number().over(w).cast("int").alias("rank"), "ip", "lines")


def referer_host_breakdown(extracted: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    hosts = extracted.select("seq", url_host("url").alias("host"))
    return (hosts.groupBy("host").agg(F.count_distinct("seq").alias("lines"))
            .select("host", "lines",
                    F.coalesce(F.col("host") == F.lit(rules.host), F.lit(False)).alias("kept")))


LAG_BUCKETS = [(0, "ahead"), (60, "under_1m"), (3600, "under_1h"), (86400, "under_1d"),
               (7 * 86400, "under_7d")]


def late_arrival_report(valid_with_arrival: DataFrame) -> DataFrame:
    """Per arrival day (UTC) and lateness bucket, the number of distinct records."""
    lag = F.unix_seconds("received_at") - epoch_seconds_of_wall_clock("time")
    bucket = F.when(lag < 0, F.lit("ahead"))
    for limit, name in LAG_BUCKETS[1:]:
        bucket = bucket.when(lag < limit, F.lit(name))
    bucket = bucket.otherwise(F.lit("over_7d"))
    return (valid_with_arrival
            .select("seq", utc_date("received_at").alias("received_day"), bucket.alias("bucket"))
            .groupBy("received_day", "bucket").agg(F.count_distinct("seq").alias("events")))


def duplicate_event_report(valid: DataFrame) -> DataFrame:
    """Keys (ip, second) reached by several records, the kept record, and whether they differ."""
    content = F.struct("url", "cms_type", "cms_id", "traffic")
    grouped = valid.groupBy("ip", "time").agg(
        F.count_distinct("seq").alias("records"), F.min("seq").alias("kept_seq"),
        (F.min(content) != F.max(content)).alias("differing"))
    return grouped.where(F.col("records") >= 2)
