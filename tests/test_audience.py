"""Audience reports, recommendations and ranks against plain computations, and rebuilt warehouses that failed on the way."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from clicktier.operators import audience
from clicktier.operators.ranks import ranked
from clicktier.operators.recommendations import content_recommendations
from clicktier.plans import rebuild
from clicktier.plans.warehouse import Warehouse
from clicktier.session import work_area

EVENT = "cms_type string, cms_id int, ip string, time timestamp_ntz"
LOG = "seq long, value string, received_at timestamp"


def line(ip, clock, parameters="", referer="http://www.example.com/video/7"):
    """A made-up access-log line."""
    return f'{ip} - - [{clock:%Y-%m-%d %H:%M:%S}] "GET /x HTTP/1.1" 200 5 "h" "{referer}" {parameters}'


def log(spark, values):
    return spark.createDataFrame([(k, v, dt.datetime(2024, 3, 1)) for k, v in enumerate(values)], LOG)


def test_visitor_flow_fills_silent_months(spark):
    active = {"a": (1, 2, 6), "b": (2,), "c": (6,)}
    events = spark.createDataFrame([("video", 1, ip, dt.datetime(2024, m, 9)) for ip, months in active.items() for m in months] * 2, EVENT)
    got = {r.month_start.month: tuple(r)[1:] for r in audience.monthly_visitor_flow(events).collect()}
    assert got == {1: (1, 1, 0, 0, 0), 2: (2, 1, 1, 0, 0), 3: (0, 0, 0, 0, 2), 4: (0,) * 5, 5: (0,) * 5, 6: (2, 1, 0, 1, 0)}
    assert audience.monthly_visitor_flow(events.where("false")).count() == 0


def test_bursts_cross_pieces_of_time(spark):
    hour = dt.datetime(2024, 2, 1, 10)
    seconds = {"a": [-59, -58, 0, 1, 1, 2], "b": [-1, 58, 59], "c": [5], "d": [0, 59, 3600, 3659]}
    lines = log(spark, [line(ip, hour + dt.timedelta(seconds=s)) for ip, at in seconds.items() for s in at])
    got = {r.ip: (r.peak_lines, (r.peak_start - hour).total_seconds()) for r in audience.request_bursts(lines.union(lines)).collect()}
    assert got == {"a": (4, -58), "b": (2, -1), "c": (1, 5), "d": (2, 0)}


def test_accounts_are_numbers_of_the_first_parameter_that_names_one(spark):
    named = {"a": ["uid=1", "x=2&uid=2&uid=3", "uid=1&y", "xuid=9"], "b": ["uid=1", "uid=01x&uid=2", "uid=", "UID=3"], "c": ["uid=1", "uid=01"]}
    values = [line(ip, dt.datetime(2024, 2, 1), p) for ip, parameters in named.items() for p in parameters]
    lines = log(spark, [*values, None, "", "d"])
    assert sorted(map(tuple, audience.shared_addresses(lines.union(lines)).collect())) == [("a", 2, 3, 2), ("c", 2, 2, 1)]


def test_ranks_count_on_across_partitions(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 5 > 0, "big").when(F.col("id") % 10 > 0, "small").alias("g"), F.col("id").alias("v"))
    places = {}
    for r in sorted(ranked(rows, "g", [F.desc("v")]).collect(), key=lambda r: -r.v):
        places.setdefault(r.g, []).append(r["rank"])
    assert {g: len(p) for g, p in places.items()} == {"big": 4000, "small": 500, None: 500}
    assert all(p == list(range(1, len(p) + 1)) for p in places.values())


def test_recommendations_equal_scores_of_every_unopened_item(spark):
    draw, until = random.Random(5), dt.date(2024, 3, 1)
    kinds = {"video": 30, "code": 12, "learn": 2}
    visits = set()
    for v in range(40):
        # The first visitor opens nearly everything, the second nearly nothing.
        for k in range({0: 400, 1: 1}.get(v, draw.randint(1, 60))):
            kind = draw.choice(list(kinds))
            visits.add((kind, min(int(draw.expovariate(0.2)), kinds[kind] - 1), f"v{v}", dt.datetime(2024, 2, 1) + dt.timedelta(seconds=k)))
    later = [("article", 1, "v1", dt.datetime(2024, 3, 1)), ("other", 1, "v1", dt.datetime(2024, 2, 1)), ("code", -1, "v2", dt.datetime(2024, 2, 1))]
    got = {}
    for r in content_recommendations(spark.createDataFrame([*visits, *visits, *later], EVENT), until).orderBy("ip", "rank").collect():
        got.setdefault(r.ip, []).append((r.cms_type, r.cms_id))
        assert r["rank"] == len(got[r.ip])
    count = lambda keep: sum(1 for v in visits if keep(v))
    items = {v[:2]: count(lambda w, v=v: w[:2] == v[:2]) for v in visits}
    of_type = {t: count(lambda w, t=t: w[0] == t) for t in kinds}
    for ip in {v[2] for v in visits}:
        own, mine = {v[:2] for v in visits if v[2] == ip}, count(lambda v: v[2] == ip)
        liking = {t: (count(lambda v: v[2] == ip and v[0] == t) + 20 * of_type[t] / len(visits)) / (mine + 20) for t in kinds}
        promise = {i: liking[i[0]] * n / of_type[i[0]] for i, n in items.items() if i not in own}
        best = got.get(ip, [])
        assert len(set(best)) == len(best) == min(10, len(promise)) and set(best) <= set(promise)
        assert [promise[i] for i in best] == pytest.approx(sorted(promise.values(), reverse=True)[:10])


def test_failed_rebuild_does_not_pass_for_a_warehouse(spark):
    lines = log(spark, [line("1.1.1.1", dt.datetime(2024, m, 20)) for m in (1, 3, 5)])
    ranges = spark.createDataFrame([(0, 2**32 - 1, "x|0|North|0|0")], "start_ip long, end_ip long, region string")
    args = dt.date(2024, 2, 1), dt.date(2024, 3, 22)
    broken = ranges.withColumn("region", F.raise_error(F.lit("made-up failure")).cast("string"))
    root = work_area(spark, "failed-rebuild")
    with pytest.raises(Exception, match="made-up failure"):
        rebuild.rebuild_warehouse(spark, root, lines, broken, *args)
    with pytest.raises(RuntimeError, match="unfinished"):
        Warehouse.open(spark, root, "half_filled")
    with pytest.raises(ValueError, match="new folder"):
        rebuild.rebuild_warehouse(spark, root, lines, ranges, *args)
    root = work_area(spark, "rebuild")
    rebuild.rebuild_warehouse(spark, root, lines, ranges, *args)
    again = Warehouse.open(spark, root, "filled_again")
    assert [tuple(r) for r in rebuild.visitor_places(again, args[1]).collect()] == [
        ("1.1.1.1", "North", dt.date(2024, 1, 20), 1, 1, 1, False, False)]
    assert again.table("event_view").count() == 2
