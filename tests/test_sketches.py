"""Sketch-based distinct counts against exact counts on the same events."""

from pyspark.sql import functions as F

from clicktier.operators import reports
from clicktier.plans import jobs


def test_daily_estimates_within_bound_and_exact_when_small(spark, small_dir):
    view = jobs.event_view(spark, small_dir)
    exact = {r.day: r.visitors for r in reports.daily_active_visitors(view).collect()}
    approx = {r.day: r.visitors_estimate for r in reports.approx_daily_active_visitors(view).collect()}
    assert exact.keys() == approx.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n
        if n < 100:
            assert approx[day] == n


def test_rollup_matches_exact_period_counts(spark, small_dir):
    view = jobs.event_view(spark, small_dir)
    got = {(r.period, r.period_start): r.visitors_estimate for r in reports.visitor_sketch_rollup(view).collect()}
    monday = F.next_day(F.date_sub(F.to_date("time"), 7), "Mon")
    weeks = view.groupBy(monday.alias("p")).agg(F.count_distinct("ip").alias("n")).collect()
    months = view.groupBy(F.trunc(F.to_date("time"), "month").alias("p")).agg(
        F.count_distinct("ip").alias("n")).collect()
    expected = {("week", r.p): r.n for r in weeks} | {("month", r.p): r.n for r in months}
    assert got.keys() == expected.keys()
    for k, n in expected.items():
        assert abs(got[k] - n) <= 0.05 * n
