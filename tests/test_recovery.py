"""Refused events find their place, and a failed repair loses no profile."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clicktier.operators.next_steps import content_next_steps
from clicktier.operators.service import percentiles
from clicktier.plans import recovery, tiering
from clicktier.plans.warehouse import Warehouse
from clicktier.session import work_area
from tests.helpers import rows

EVENT = "url string, cms_type string, cms_id int, traffic int, ip string, time timestamp_ntz"


def event(ip, *time, kind="video", item=1):
    return (f"http://www.example.com/{kind}/{item}", kind, item, 5, ip, dt.datetime(*time))


@pytest.fixture
def wh(spark):
    return Warehouse.create(spark, work_area(spark, "recovery"), "2024-02-01")


def test_refused_events_wait_until_their_month_opens(spark, wh):
    stored = event("1.1.1.1", 2024, 1, 5, kind="code")
    # The stored copy lies under the wrong day.
    wh.append_events("events_cold", spark.createDataFrame([(*stored, 2024, 1, 6)], f"{EVENT}, year int, month int, day int"))
    late, early, far, admitted = (event("2.2.2.2", *t) for t in ((2024, 1, 5), (2024, 4, 1), (2024, 9, 1), (2024, 3, 31)))
    events = spark.createDataFrame([event("1.1.1.1", 2024, 1, 5), late, early, far, admitted], EVENT)
    saved = recovery.recover_refused(wh, events)
    assert rows(saved.collect()) == rows([(*late, "cold"), (*early, "waiting"), (*far, "waiting")])
    assert recovery.recover_refused(wh, events).count() == 0
    assert rows(wh.table("event_view").collect()) == rows([late])
    assert recovery.release_waiting(wh).count() == 0
    tiering.roll_month(wh, dt.date(2024, 3, 1))
    assert [r.time for r in recovery.release_waiting(wh).collect()] == [early[-1]]
    assert recovery.release_waiting(wh).count() == 0
    # The month of the last event goes by without a release.
    tiering.roll_month_catch_up(wh, dt.date(2024, 10, 1))
    assert recovery.release_waiting(wh).count() == 0
    assert rows(wh.table("event_view").where("ip = '2.2.2.2'").collect()) == rows([late, early, far])


def test_failed_profile_repair_loses_nothing(spark, wh):
    ranges = spark.createDataFrame([(0, 2**32 - 1, "x|0|North|0|0")], "start_ip long, end_ip long, region string")
    day = lambda d: dt.date(2024, 2, d)
    before = [("1.1.1.1", None, day(9)), ("3.3.3.3", "Old", day(1))]
    wh.append_profiles(spark.createDataFrame(before, "ip string, city string, register_day date"))
    wh.load(hot=spark.createDataFrame([event("1.1.1.1", 2024, 2, 5), event("2.2.2.2", 2024, 2, 7), event("3.3.3.3", 2024, 2, 3)], EVENT))
    broken = recovery.repaired_profiles(wh.table("event_view"), wh.table("profiles"), ranges).withColumn(
        "city", F.when(F.col("ip") == "2.2.2.2", F.raise_error(F.lit("made-up failure"))).otherwise(F.col("city")))
    with pytest.raises(Exception, match="made-up failure"):
        wh.replace_table("profiles", broken)
    assert rows(wh.table("profiles").collect()) == rows(before)
    want = rows([("1.1.1.1", "North", day(5)), ("2.2.2.2", "North", day(7)), ("3.3.3.3", "North", day(1))])
    for _ in range(2):
        recovery.repair_profiles(wh, ranges)
        assert rows(wh.table("profiles").collect()) == want
    wh.append_profiles(spark.createDataFrame([("4.4.4.4", "", day(8))], "ip string, city string, register_day date"))
    assert Warehouse.open(spark, wh.root, f"{wh.database}_again").table("profiles").count() == 4


def test_misplaced_rows_under_an_impossible_day_are_repaired(spark, wh):
    made = event("1.1.1.1", 2024, 1, 5)
    wh.append_events("events_cold", spark.createDataFrame([(*made, 2024, 2, 30)], f"{EVENT}, year int, month int, day int"))
    tiering.repair_cold_tier(wh)
    assert [tuple(r)[-3:] for r in wh.table("events_cold").collect()] == [(2024, 1, 5)]


def test_next_steps_cross_spans_of_a_busy_address(spark):
    """One address opens items every 10 to 40 minutes for days, some of them at the same second."""
    start, gaps, at, visits = dt.datetime(2024, 2, 1), [600, 1800, 1801, 0, 2400, 1], 0, []
    for k in range(600):
        at += gaps[k % 6]
        visits.append((at, "code" if k % 4 else "video", k % 7))
    events = spark.createDataFrame([("u", t, i, 1, "9.9.9.9", start + dt.timedelta(seconds=s)) for s, t, i in visits * 2], EVENT)
    ordered, counts = sorted(set(visits)), {}
    for (s, *a), (e, *b) in zip(ordered, ordered[1:]):
        if e - s <= 1800 and a != b:
            counts.setdefault(tuple(a), {}).setdefault(tuple(b), []).append(1)
    want = [(*a, k + 1, *b, n) for a, nexts in counts.items()
            for k, (n, b) in enumerate((-m, b) for m, b in sorted((-len(x), b) for b, x in nexts.items())[:10])]
    assert sorted(map(tuple, content_next_steps(events).collect())) == sorted(want)


def test_percentiles_are_values_that_occur(spark):
    made = {"a": [1] * 19 + [7], "b": [3, 9], "c": list(range(-50, 50)), "d": [None, 4]}
    counts = spark.createDataFrame([(g, v) for g, values in made.items() for v in values], "g string, v int").groupBy("g", "v").agg(
        F.count("*").alias("n"))
    got = {r.g: (r.half, r.most) for r in percentiles(counts, ["g"], "v", {"half": 50, "most": 95}).collect()}
    assert got == {"a": (1, 1), "b": (3, 9), "c": (-1, 44), "d": (4, 4)}
