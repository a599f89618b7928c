"""Segments, forecasts and propensity scores: brute force and held-out checks."""

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from clicktier.config import KNOWN_CONTENT_TYPES
from clicktier.operators import behaviour
from clicktier.plans import jobs


def test_segments_match_brute_force(spark, small_dir):
    view = jobs.event_view(spark, small_dir)
    got = {r.ip: r.segment for r in behaviour.visitor_segments(view).collect()}
    per_ip = defaultdict(Counter)
    for r in view.select("ip", "cms_type").collect():
        per_ip[r.ip][r.cms_type] += 1
    for ip, counts in per_ip.items():
        total = sum(counts.values())
        shares = {t: counts[t] / total for t in KNOWN_CONTENT_TYPES}
        top = max(shares.values())
        if total < 5:
            expected = "light"
        elif top >= 0.6:
            expected = [t for t in KNOWN_CONTENT_TYPES if shares[t] == top][0] + "_focused"
        else:
            expected = "mixed"
        assert got[ip] == expected, ip


def test_forecast_equals_weekday_means(spark, small_dir):
    view = jobs.event_view(spark, small_dir)
    last = dt.date(2024, 3, 14)
    got = {(r.day, r.cms_type): r.forecast_events
           for r in behaviour.daily_traffic_forecast(view, last).collect()}
    first = last - dt.timedelta(days=27)
    rows = view.where((F.to_date("time") >= F.lit(first)) & (F.to_date("time") <= F.lit(last))) \
        .select(F.to_date("time").alias("d"), "cms_type").collect()
    counts = Counter((r.d, r.cms_type) for r in rows)
    types = {t for _, t in counts}
    for t in types:
        for k in range(1, 8):
            day = last + dt.timedelta(days=k)
            same = [first + dt.timedelta(days=i) for i in range(28)
                    if (first + dt.timedelta(days=i)).weekday() == day.weekday()]
            expected = sum(counts[(d, t)] for d in same) / len(same)
            assert abs(got[(day, t)] - expected) < 1e-9


def test_forecast_includes_events_without_a_type(spark):
    events = spark.sql("SELECT timestamp_ntz'2024-03-07 10:00:00' AS time, CAST(NULL AS STRING) AS cms_type")
    got = behaviour.daily_traffic_forecast(events, dt.date(2024, 3, 7), history_days=7).collect()
    assert {r.day.day: r.forecast_events for r in got if r.cms_type is None} == {d: float(d == 14) for d in range(8, 15)}


def test_forecast_beats_flat_zero_on_held_out_week(spark, small_dir):
    view = jobs.event_view(spark, small_dir)
    last = dt.date(2024, 3, 7)
    forecast = {(r.day, r.cms_type): r.forecast_events
                for r in behaviour.daily_traffic_forecast(view, last).collect()}
    actual = Counter((r.d, r.cms_type) for r in view.select(F.to_date("time").alias("d"), "cms_type").collect())
    err = sum(abs(v - actual[k]) for k, v in forecast.items())
    zero = sum(actual[k] for k in forecast)
    assert err < zero


def test_propensity_scores_are_probabilities_and_rank_held_out_members(spark, small_dir):
    view = jobs.event_view(spark, small_dir)
    as_of = dt.date(2024, 2, 15)
    scores = {r.ip: r for r in behaviour.frequent_video_propensity(view, as_of, threshold=30).collect()}
    for r in scores.values():
        assert 0.0 <= r.score <= 1.0
        if r.needed == 0:
            assert r.score == 1.0
        if r.video_events == 0:
            assert r.score == 0.0
    later = view.where((F.col("time") >= F.lit("2024-01-01").cast("timestamp_ntz"))
                       & (F.col("time") < F.lit("2024-03-15").cast("timestamp_ntz"))
                       & (F.col("cms_type") == "video")).groupBy("ip").count()
    reached = {r.ip for r in later.where(F.col("count") >= 30).collect()}
    members = [scores[ip].score for ip in reached if ip in scores]
    others = [r.score for ip, r in scores.items() if ip not in reached]
    assert members and others
    assert sum(members) / len(members) > sum(others) / len(others)
