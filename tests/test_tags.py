"""Tag rules on small shuffled inputs, and the one-pass backfills against per-day runs."""

import datetime as dt
import random

from pyspark.sql import functions as F

from clicktier.operators import tags, views
from clicktier.plans import jobs
from clicktier.schemas import EVENT
from clicktier.sources.tables import InputTables

D = dt.date(2024, 3, 15)


def events_df(spark, rows):
    return spark.createDataFrame(rows, EVENT)


def test_video_threshold_counts_repeats_and_only_video(spark):
    t = dt.datetime(2024, 3, 1, 10)
    rows = ([("u", "video", 1, 10, "192.0.2.1", t)] * 100 + [("u", "code", 1, 10, "192.0.2.2", t)] * 100
            + [("u", "video", 1, 10, "192.0.2.3", t)] * 99 + [("u", "Video", 1, 10, "192.0.2.3", t)] * 5)
    random.Random(7).shuffle(rows)
    got = [r.ip for r in tags.frequent_video(views.year_to_date(events_df(spark, rows), D), D).collect()]
    assert got == ["192.0.2.1"]


def test_year_to_date_is_empty_on_first_of_january(spark):
    rows = [("u", "video", 1, 10, "192.0.2.1", dt.datetime(2023, 12, 31, 23, 59, 59))] * 120
    assert views.year_to_date(events_df(spark, rows), dt.date(2024, 1, 1)).count() == 0


def test_new_visitors_window(spark):
    profiles = spark.createDataFrame(
        [("a", "", dt.date(2024, 3, 14)), ("b", "", dt.date(2024, 3, 8)), ("c", "", dt.date(2024, 3, 7)),
         ("d", "", dt.date(2024, 3, 15))], "ip STRING, city STRING, register_day DATE")
    assert {r.ip for r in tags.new_visitors(profiles, D).collect()} == {"a", "b"}


def test_backfills_equal_day_by_day(spark, small_dir):
    t = InputTables(spark, small_dir)
    view = views.event_view(t.hot_events(), t.cold_events(), dt.date(2024, 2, 1))
    first, last = dt.date(2024, 3, 1), dt.date(2024, 3, 15)
    once = {(r.ip, r.run_date) for r in tags.frequent_video_over_range(view, first, last).collect()}
    daily = set()
    for i in range((last - first).days + 1):
        d = first + dt.timedelta(days=i)
        daily |= {(r.ip, d) for r in tags.visit_threshold(views.year_to_date(view, d)).collect()}
    assert once == daily
    new_once = {(r.ip, r.run_date) for r in tags.new_visitors_over_range(t.profiles(), first, last).collect()}
    new_daily = set()
    for i in range((last - first).days + 1):
        d = first + dt.timedelta(days=i)
        new_daily |= {(r.ip, d) for r in tags.new_visitor_ips(t.profiles(), d).collect()}
    assert new_once == new_daily


def test_backfill_crosses_the_new_year(spark):
    rows = [("u", "video", 1, 10, "192.0.2.1", dt.datetime(2023, 12, 30, 10))] * 100
    view = events_df(spark, rows)
    got = sorted(r.run_date for r in
                 tags.frequent_video_over_range(view, dt.date(2023, 12, 29), dt.date(2024, 1, 2)).collect())
    assert got == [dt.date(2023, 12, 31)]


def test_tag_snapshot_is_replaced_even_when_empty(spark, sample_dir):
    from clicktier.plans.warehouse import Warehouse
    from clicktier.session import work_area
    wh = Warehouse.create(spark, work_area(spark, "tag-test"), dt.date(2024, 2, 1))
    members = spark.createDataFrame([("192.0.2.1",), ("192.0.2.2",)], "ip STRING")
    other_day = D - dt.timedelta(days=1)
    wh.replace_day("tag_new_visitors", other_day, members, ["ip"])
    wh.replace_day("tag_new_visitors", D, members, ["ip"])
    wh.replace_day("tag_new_visitors", D, members.where(F.lit(False)), ["ip"])
    by_day = {(r.day, r.ip) for r in wh.table("tag_new_visitors").collect()}
    assert by_day == {(14, "192.0.2.1"), (14, "192.0.2.2")}
    assert spark.sql(f"SELECT count(*) FROM {wh.name('tag_new_visitors')} WHERE day = 14").collect()[0][0] == 2


def test_membership_changes_and_matrix_agree(spark, small_dir):
    changes = jobs.tag_changes(spark, small_dir).collect()
    matrix = {r.ip: (r.frequent_video, r.new_visitor) for r in jobs.tag_matrix(spark, small_dir).collect()}
    for r in changes:
        now = matrix.get(r.ip, (False, False))[0 if r.tag == "frequent_video" else 1]
        assert now == (r.change == "joined")
