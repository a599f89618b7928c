"""Warehouse writes: first write wins, reruns change nothing, the monthly move keeps the view whole."""

import datetime as dt

from pyspark.sql import functions as F

from clicktier.plans import ingest, tiering
from clicktier.plans.warehouse import Warehouse
from clicktier.schemas import EVENT_COLUMNS
from clicktier.session import work_area
from clicktier.sources.tables import InputTables
from tests.helpers import rows

OLD, NEW = dt.date(2024, 2, 1), dt.date(2024, 3, 1)


def warehouse(spark, folder, label):
    t = InputTables(spark, folder)
    wh = Warehouse.create(spark, work_area(spark, label), OLD)
    return wh.load(hot=t.hot_events(), cold=t.cold_events(), profiles=t.profiles()), t


def view_rows(wh):
    return rows(wh.table("event_view").select(*EVENT_COLUMNS).collect())


def test_insert_twice_equals_once(spark, sample_dir):
    wh, t = warehouse(spark, sample_dir, "insert-twice")
    firsts = ingest.first_events(t.log_lines())
    first = ingest.insert_events_if_absent(wh, firsts).count()
    after_first = wh.table("events_hot").count()
    assert first > 0
    assert ingest.insert_events_if_absent(wh, firsts).count() == 0
    assert wh.table("events_hot").count() == after_first
    days = ingest.first_seen_days(ingest.valid_events(t.log_lines()))
    added = ingest.insert_profiles_if_absent(wh, days, t.ip_ranges()).count()
    assert ingest.insert_profiles_if_absent(wh, days, t.ip_ranges()).count() == 0
    assert wh.table("profiles").count() == t.profiles().count() + added


def test_stored_rows_are_never_replaced(spark, sample_dir):
    wh, t = warehouse(spark, sample_dir, "no-replace")
    stored = wh.table("events_hot").limit(1).collect()[0]
    changed = (spark.createDataFrame([stored.asDict()], wh.table("events_hot").schema)
               .withColumn("traffic", F.lit(-5)).withColumn("seq", F.lit(0).cast("bigint")))
    assert ingest.insert_events_if_absent(wh, changed).count() == 0
    kept = wh.table("events_hot").where((F.col("ip") == stored.ip) & (F.col("time") == stored.time)).collect()
    assert [r.traffic for r in kept] == [stored.traffic]


def test_roll_month_keeps_the_view_and_reruns_are_harmless(spark, sample_dir):
    wh, _ = warehouse(spark, sample_dir, "roll")
    before = view_rows(wh)
    cold_month = tiering.roll_month(wh, NEW)
    assert view_rows(wh) == before
    assert wh.boundary() == NEW
    assert wh.table("events_hot").where(F.col("time") < F.lit("2024-03-01").cast("timestamp_ntz")).count() == 0
    assert tiering.missing_in_cold(wh, NEW).count() == 0
    once = rows(cold_month.collect())
    again = tiering.roll_month(wh, NEW)
    assert rows(again.collect()) == once
    assert view_rows(wh) == before


def test_move_stopped_after_each_step_then_rerun(spark, sample_dir):
    whole, _ = warehouse(spark, sample_dir, "whole-move")
    tiering.roll_month(whole, NEW)
    expected = (rows(whole.table("events_hot").collect()), rows(whole.table("events_cold").collect()))
    steps = [
        lambda wh: tiering.archive_month(wh, NEW),
        lambda wh: tiering.verify_month(wh, NEW),
        lambda wh: tiering.partition_stats(wh, OLD),
        lambda wh: wh.set_boundary(NEW),
        lambda wh: tiering.shift_hot_window(wh, NEW),
    ]
    for stop in range(1, len(steps)):
        wh, _ = warehouse(spark, sample_dir, f"stop-{stop}")
        before = view_rows(wh)
        for step in steps[:stop]:
            step(wh)
            assert view_rows(wh) == before
        reopened = Warehouse.open(spark, wh.root, wh.database)
        tiering.roll_month(reopened, NEW)
        got = (rows(reopened.table("events_hot").collect()), rows(reopened.table("events_cold").collect()))
        assert got == expected, stop


def test_catch_up_moves_in_order(spark, sample_dir):
    wh, _ = warehouse(spark, sample_dir, "catch-up")
    report = tiering.roll_month_catch_up(wh, dt.date(2024, 4, 1)).orderBy("month_start").collect()
    assert [r.month_start for r in report] == [OLD, NEW]
    assert wh.boundary() == dt.date(2024, 4, 1)
    assert wh.table("events_hot").count() == 0
    for r in report:
        assert r.cold_rows >= r.copied


def test_cold_repair_leaves_one_placed_row_per_key(spark, sample_dir):
    wh, t = warehouse(spark, sample_dir, "repair")
    keys = t.cold_events().select("ip", "time").distinct().count()
    tiering.repair_cold_tier(wh)
    cold = wh.table("events_cold")
    assert cold.count() == keys
    assert cold.select("ip", "time").distinct().count() == keys
    assert cold.where((F.col("year") != F.year("time")) | (F.col("month") != F.month("time"))
                      | (F.col("day") != F.dayofmonth("time"))).count() == 0


def test_create_keeps_rows_unless_dropping(spark, sample_dir):
    wh, _ = warehouse(spark, sample_dir, "keep")
    n = wh.table("events_hot").count()
    again = Warehouse.create(spark, wh.root, OLD, database=wh.database)
    assert again.table("events_hot").count() == n
    dropped = Warehouse.create(spark, wh.root, OLD, database=wh.database, drop=True)
    assert dropped.table("events_hot").count() == 0
    cols = {(r.table_name, r.column_name): (r.data_type, r.is_partition) for r in dropped.describe().collect()}
    assert cols[("events_hot", "time")] == ("timestamp_ntz", False)
    assert cols[("events_cold", "day")] == ("smallint", True)
    assert cols[("event_external_view", "register_day")] == ("date", False)


def test_batch_ingest_twice_equals_once(spark, sample_dir):
    t = InputTables(spark, sample_dir)
    out = work_area(spark, "batch-twice")
    once = rows(ingest.batch_ingest(t.log_lines(), out).collect())
    twice = rows(ingest.batch_ingest(t.log_lines(), out).collect())
    assert once == twice
    diag = spark.read.parquet(f"{out}/diagnostics")
    assert diag.count() == diag.select("seq", "reason").distinct().count()


def test_compaction_keeps_rows_and_merges_files(spark, sample_dir):
    wh, t = warehouse(spark, sample_dir, "compact")
    firsts = ingest.first_events(t.log_lines())
    for part in range(4):
        ingest.insert_events_if_absent(wh, firsts.where(F.col("seq") % 4 == part), keep=False)
    before_rows = rows(wh.table("events_hot").collect())
    days = sorted({r[0] for r in wh.table("events_hot").select(F.to_date("time")).distinct().collect()})
    before_files = len(wh.table("events_hot").inputFiles())
    wh.compact_days("events_hot", days)
    assert rows(wh.table("events_hot").collect()) == before_rows
    assert len(wh.table("events_hot").inputFiles()) < before_files
