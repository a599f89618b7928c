"""Visitor behaviour over time: sessions, activity streaks, segments, outlooks.

Windows here are always partitioned by visitor and run over pre-aggregated rows
whose count per visitor is bounded by time (seconds in an hour, days in a
year), never by the raw number of events a hot address sends.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktier.config import FREQUENT_VIDEO_THRESHOLD, KNOWN_CONTENT_TYPES, SESSION_GAP_SECONDS, VIDEO_TYPE
from clicktier.functions.calendar import date_lit, ntz


def _split_on_gaps(rows: DataFrame, partition: list[str], start: str, end: str,
                   gap_seconds: int) -> DataFrame:
    """Number runs of rows, ordered by ``start``, that no silence longer than the gap separates."""
    w = Window.partitionBy(*partition).orderBy(start)
    gap = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    prev_end = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(prev_end.isNull() | (F.col(start) > prev_end + gap), 1).otherwise(0)
    return (rows.withColumn("_opens", opens)
            .withColumn("_run", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, 0))))


def sessionize(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per visitor: a new one starts after more than ``gap_seconds`` of silence.

    Done in two passes so a hot address never lands in one window partition:
    events are first collapsed per second, cut into session pieces within each
    (visitor, hour), and the pieces are then joined across hour boundaries.
    """
    per_second = events.groupBy("ip", "time").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("cms_type") == VIDEO_TYPE, 1)).alias("v"))
    hourly = per_second.withColumn("_hour", F.date_format("time", "yyyy-MM-dd HH"))
    pieces = (_split_on_gaps(hourly.withColumn("_end", F.col("time")), ["ip", "_hour"], "time", "_end",
                             gap_seconds)
              .groupBy("ip", "_hour", "_run")
              .agg(F.min("time").alias("start"), F.max("time").alias("end"),
                   F.sum("n").alias("n"), F.sum("v").alias("v")))
    sessions = (_split_on_gaps(pieces, ["ip"], "start", "end", gap_seconds)
                .groupBy("ip", "_run")
                .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"),
                     F.sum("n").cast("bigint").alias("events"),
                     F.sum("v").cast("bigint").alias("video_events")))
    return sessions.select("ip", "session_start", "session_end", "events", "video_events")


def visit_streaks(events: DataFrame) -> DataFrame:
    """Each visitor's longest run of consecutive active days (earliest when tied)."""
    days = events.select("ip", F.to_date("time").alias("d")).distinct()
    w = Window.partitionBy("ip").orderBy("d")
    runs = (days.withColumn("_grp", F.date_sub("d", F.row_number().over(w).cast("int")))
            .groupBy("ip", "_grp").agg(F.count(F.lit(1)).alias("len"), F.min("d").alias("start")))
    best = runs.groupBy("ip").agg(F.max(F.struct(F.col("len"), F.negative(F.unix_date("start")).alias("neg"),
                                                 F.col("start"))).alias("b"))
    return best.select("ip", F.col("b.len").cast("int").alias("streak_days"),
                       F.col("b.start").alias("streak_start"))


def content_mix(events: DataFrame, known_types: tuple[str, ...] = KNOWN_CONTENT_TYPES) -> DataFrame:
    """Per visitor: events and the share of each known content type (others pooled)."""
    shares = [F.count(F.when(F.col("cms_type") == t, 1)).alias(t) for t in known_types]
    counts = events.groupBy("ip").agg(F.count(F.lit(1)).alias("events"), *shares)
    return counts.select("ip", "events", *[(F.col(t) / F.col("events")).alias(f"share_{t}")
                                           for t in known_types],
                         (1 - sum(F.col(t) for t in known_types) / F.col("events")).alias("share_other"))


def visitor_segments(events: DataFrame, known_types: tuple[str, ...] = KNOWN_CONTENT_TYPES,
                     focus_share: float = 0.6, light_events: int = 5) -> DataFrame:
    """Segment each visitor by the content mix they view.

    ``light`` for fewer than ``light_events`` events; ``<type>_focused`` when one
    known type has at least ``focus_share`` of their events; otherwise ``mixed``.
    """
    mix = content_mix(events, known_types)
    top_share = F.greatest(*[F.col(f"share_{t}") for t in known_types])
    top_type = F.when(F.lit(False), F.lit(None))
    for t in known_types:
        top_type = top_type.when(F.col(f"share_{t}") == top_share, F.lit(t))
    segment = (F.when(F.col("events") < light_events, F.lit("light"))
               .when(top_share >= focus_share, F.concat(top_type, F.lit("_focused")))
               .otherwise(F.lit("mixed")))
    return mix.select("ip", "events", *[f"share_{t}" for t in known_types], "share_other",
                      segment.alias("segment"))


def daily_type_counts(events: DataFrame) -> DataFrame:
    return events.groupBy(F.to_date("time").alias("day"), "cms_type").agg(
        F.count(F.lit(1)).alias("events"))


def daily_traffic_forecast(events: DataFrame, last_day: dt.date, horizon: int = 7,
                           history_days: int = 28) -> DataFrame:
    """Forecast events per content type for the ``horizon`` days after ``last_day``.

    Seasonal-naive with a level: for each day of the week, the mean count of that
    weekday over the last ``history_days`` days (missing days count as zero).
    Events without a type are forecast as a type of their own, null.
    """
    first = last_day - dt.timedelta(days=history_days - 1)
    daily = daily_type_counts(events.where((F.col("time") >= ntz(first))
                                           & (F.col("time") < ntz(last_day + dt.timedelta(days=1)))))
    types = daily.select("cms_type").distinct()
    calendar = types.select("cms_type", F.explode(F.sequence(date_lit(first), date_lit(last_day)))
                            .alias("day"))
    seen = daily.select(F.col("day").alias("seen_day"), F.col("cms_type").alias("seen_type"), "events")
    filled = (calendar.join(seen, (F.col("day") == F.col("seen_day"))
                            & F.col("cms_type").eqNullSafe(F.col("seen_type")), "left")
              .select("day", "cms_type", F.coalesce("events", F.lit(0)).alias("events")))
    by_weekday = filled.groupBy("cms_type", F.dayofweek("day").alias("dow")).agg(
        F.avg("events").alias("forecast"))
    future = types.select("cms_type", F.explode(F.sequence(date_lit(last_day + dt.timedelta(days=1)),
                                                           date_lit(last_day + dt.timedelta(days=horizon))))
                          .alias("day"))
    return (future.join(by_weekday, future["cms_type"].eqNullSafe(by_weekday["cms_type"])
                        & (F.dayofweek(future["day"]) == by_weekday["dow"]))
            .select(future["day"], future["cms_type"], F.col("forecast").alias("forecast_events")))


def frequent_video_propensity(events: DataFrame, as_of: dt.date,
                              threshold: int = FREQUENT_VIDEO_THRESHOLD) -> DataFrame:
    """Likelihood that each visitor reaches the video threshold by the end of the year.

    Video events of the year so far give a daily rate since the visitor's first
    event of the year; the remaining days' count is taken as Poisson with that
    rate, and the score is the probability it covers what is still missing.
    """
    year_start = dt.date(as_of.year, 1, 1)
    year_end = dt.date(as_of.year + 1, 1, 1)
    ytd = events.where((F.col("time") >= ntz(year_start)) & (F.col("time") < ntz(as_of)))
    per_visitor = ytd.groupBy("ip").agg(
        F.count(F.when(F.col("cms_type") == VIDEO_TYPE, 1)).alias("video_events"),
        F.min(F.to_date("time")).alias("first_day"))
    active_days = F.greatest(F.datediff(date_lit(as_of), F.col("first_day")), F.lit(1))
    rate = F.col("video_events") / active_days
    remaining = (year_end - as_of).days
    needed = F.greatest(F.lit(threshold) - F.col("video_events"), F.lit(0))
    mean = rate * remaining
    scored = per_visitor.select("ip", "video_events", rate.alias("daily_rate"), needed.alias("needed"),
                                mean.alias("expected_more"))
    return scored.withColumn("score", _poisson_at_least(F.col("needed"), F.col("expected_more")))


def _poisson_at_least(k, mean):
    """P(X >= k) for X ~ Poisson(mean), via a normal approximation with continuity correction;
    exact at the edges (k = 0 gives 1, a zero mean gives 0)."""
    sd = F.sqrt(F.greatest(mean, F.lit(1e-12)))
    z = (k - 0.5 - mean) / sd
    upper = F.lit(0.5) - 0.5 * _erf(z / F.sqrt(F.lit(2.0)))
    return (F.when(k <= 0, F.lit(1.0)).when(mean <= 0, F.lit(0.0))
            .otherwise(F.least(F.greatest(upper, F.lit(0.0)), F.lit(1.0))))


def _erf(x):
    """Abramowitz-Stegun 7.1.26 approximation of the error function (|error| < 1.5e-7)."""
    t = 1.0 / (1.0 + 0.3275911 * F.abs(x))
    poly = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    value = 1.0 - poly * F.exp(-(x * x))
    return F.signum(x) * value
