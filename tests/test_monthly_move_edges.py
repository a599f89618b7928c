"""The monthly move with misplaced copies, empty months and long history; small rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clicktier.functions.url import url_host
from clicktier.operators.keys import day_partition_filter
from clicktier.operators.reshape import shard_and_retime
from clicktier.operators.views import event_view
from clicktier.plans import tiering
from clicktier.plans.warehouse import Warehouse
from clicktier.session import checkpoint_dir, work_area

COLD = ("url STRING, cms_type STRING, cms_id INT, traffic INT, ip STRING, time TIMESTAMP_NTZ, "
        "year SMALLINT, month SMALLINT, day SMALLINT")
AT = dt.datetime(2024, 2, 10, 8)
EVENT = ("http://www.example.com/video/1", "video", 1, 10, "1.2.3.4")


def warehouse(spark, label, hot=(), cold=()):
    wh = Warehouse.create(spark, work_area(spark, label), dt.date(2024, 2, 1))
    hot_rows = spark.createDataFrame([(*EVENT, t) for t in hot], COLD.split(", year")[0])
    cold_rows = spark.createDataFrame([(*EVENT, t, d.year, d.month, d.day) for t, d in cold], COLD)
    return wh.load(hot=hot_rows, cold=cold_rows)


def test_a_copy_stored_under_another_day_stops_the_move(spark):
    wh = warehouse(spark, "misplaced", hot=[AT], cold=[(AT, dt.date(2024, 2, 12))])
    with pytest.raises(tiering.MoveNotVerified):
        tiering.roll_month(wh, "2024-03-01")
    assert wh.table("event_view").count() == 1 and wh.boundary() == dt.date(2024, 2, 1)
    tiering.repair_cold_tier(wh)
    assert tiering.roll_month(wh, "2024-03-01").count() == 1
    assert wh.table("event_view").count() == 1


def test_a_distant_cold_copy_is_not_archived_again(spark):
    wh = warehouse(spark, "distant", hot=[AT], cold=[(AT, AT.date()), (AT, dt.date(2024, 4, 2))])
    assert tiering.archive_month(wh, dt.date(2024, 3, 1)).count() == 0


def test_a_leap_day_event_under_the_next_day_is_returned(spark):
    leap = dt.datetime(2024, 2, 29, 23)
    wh = warehouse(spark, "leap", hot=[leap], cold=[(leap, leap.date()), (leap, dt.date(2024, 3, 1))])
    assert tiering.roll_month(wh, "2024-03-01").count() == 2


def test_an_empty_month_moves(spark):
    wh = warehouse(spark, "empty")
    assert tiering.roll_month(wh, "2024-03-01").count() == 0
    assert wh.boundary() == dt.date(2024, 3, 1)


def test_a_thousand_days_are_selected(spark):
    days = [dt.date(2021, 1, 1) + dt.timedelta(days=i) for i in range(1000)]
    table = spark.createDataFrame([(2021, 5, 6), (2030, 1, 1)], "year SMALLINT, month SMALLINT, day SMALLINT")
    assert table.where(day_partition_filter(days)).count() == 1


def test_a_range_opens_only_its_partitions(spark):
    wh = warehouse(spark, "years", cold=[(dt.datetime(y, 1, 5), dt.date(y, 1, 5)) for y in (2021, 2022, 2023, 2024)])
    view = event_view(wh.table("events_hot"), wh.table("events_cold"), dt.date(2024, 2, 1), dt.date(2024, 1, 1), dt.date(2024, 3, 1))
    assert view.count() == 1
    assert [f for f in view.inputFiles() if "year=202" in f] and "year" in view._jdf.queryExecution().toString()
    scan = view._jdf.queryExecution().executedPlan().toString()
    assert "2024" in scan.split("PartitionFilters: [")[-1]


def test_urls_without_a_scheme_have_no_host(spark):
    urls = spark.createDataFrame([("//www.example.com/video/1",), ("http://www.example.com/a",)], "url STRING")
    assert [r[0] for r in urls.select(url_host("url")).collect()] == [None, "www.example.com"]


def test_retimed_clocks_ignore_summer_time(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        lines = spark.createDataFrame([("a - - [x y] z", 0)], "value STRING, position LONG")
        value = shard_and_retime(lines, 1, dt.datetime(2024, 3, 10, 2, 30), 1).first().value
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert value == "a - - [2024-03-10 02:30:00] z"


def test_checkpoint_folder_exists_locally(spark):
    assert checkpoint_dir(spark)
