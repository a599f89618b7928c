"""Stream jobs: results do not depend on micro-batch boundaries, and state expires."""

import time

from pyspark.sql import functions as F

from clicktier.plans import ingest
from clicktier.session import work_area
from clicktier.sources.tables import InputTables
from clicktier.streaming import jobs as stream_jobs
from clicktier.streaming.ingest import read_diagnostics, start_ingest
from clicktier.streaming.sinks import DailyCountSink, ExpiringProfilesSink, FirstSeenSink, FrequentVideoSink
from clicktier.streaming.jobs import run_sink, run_to_end
from clicktier.operators.parse import valid_events
from clicktier.schemas import HOT_COLUMNS
from tests.helpers import rows


def staged(spark, folder, files=4):
    """The log split into files of contiguous seq ranges, written in seq order."""
    lines = InputTables(spark, folder).log_lines()
    lo, hi = lines.agg(F.min("seq"), F.max("seq")).collect()[0]
    step = (hi - lo) // files + 1
    target = work_area(spark, "staged") + "/source"
    for k in range(files):
        lines.where((F.col("seq") >= lo + k * step) & (F.col("seq") < lo + (k + 1) * step)) \
            .coalesce(1).write.mode("append").parquet(target)
    return target


def test_stream_ingest_in_many_batches_equals_one_batch(spark, sample_dir):
    one = rows(stream_jobs.stream_ingest(spark, sample_dir).collect())
    area = work_area(spark, "many-batches")
    wh, sink = stream_jobs.ingest_warehouse(spark, sample_dir, area)
    run_to_end(start_ingest(spark, staged(spark, sample_dir), sink, f"{area}/checkpoint", max_files_per_trigger=1))
    assert rows(wh.table("events_hot").select(*HOT_COLUMNS).collect()) == one
    diag = read_diagnostics(spark, f"{area}/diagnostics")
    assert diag.count() == diag.select("seq", "reason").distinct().count()


def test_stream_equals_batch_for_new_events_and_profiles(spark, sample_dir):
    area = work_area(spark, "stream-vs-batch")
    wh, sink = stream_jobs.ingest_warehouse(spark, sample_dir, area)
    hot_before = wh.table("events_hot").count()
    profiles_before = wh.table("profiles").count()
    run_to_end(start_ingest(spark, staged(spark, sample_dir, 3), sink, f"{area}/checkpoint",
                            max_files_per_trigger=1))
    t = InputTables(spark, sample_dir)
    batch_wh, _ = stream_jobs.ingest_warehouse(spark, sample_dir, work_area(spark, "batch"))
    ingest.insert_profiles_if_absent(batch_wh, ingest.first_seen_days(valid_events(t.log_lines())), t.ip_ranges())
    ingest.insert_events_if_absent(batch_wh, ingest.first_events(t.log_lines()))
    assert rows(wh.table("profiles").collect()) == rows(batch_wh.table("profiles").collect())
    assert rows(wh.table("events_hot").collect()) == rows(batch_wh.table("events_hot").collect())
    assert wh.table("events_hot").count() > hot_before
    assert wh.table("profiles").count() > profiles_before


def test_stream_side_jobs_do_not_depend_on_batches(spark, sample_dir):
    source = staged(spark, sample_dir, 4)
    t = InputTables(spark, sample_dir)
    for make, job in [
        (lambda p: FirstSeenSink(spark, p, t.ip_ranges()), stream_jobs.stream_first_seen),
        (lambda p: DailyCountSink(spark, p), stream_jobs.stream_daily_event_counts),
        (lambda p: FrequentVideoSink(spark, p, 2024, threshold=5), None),
    ]:
        area = work_area(spark, "split")
        sink = make(area)
        run_sink(spark, source, sink, f"{area}/checkpoint", max_files_per_trigger=1)
        split = rows(sink.result().collect())
        area2 = work_area(spark, "whole")
        sink2 = make(area2)
        run_sink(spark, t.path("log_lines"), sink2, f"{area2}/checkpoint")
        assert split == rows(sink2.result().collect())
        if job is not None:
            assert split == rows(job(spark, sample_dir).collect())


def _expiring_run(spark, source, area, ranges, ttl_ms):
    sink = ExpiringProfilesSink(spark, area, ranges, ttl_ms)
    run_sink(spark, source, sink, f"{area}/checkpoint")
    return sink


def test_backlog_in_several_micro_batches_equals_one(spark, sample_dir):
    """The copies are dealt over files in no order of seq."""
    t = InputTables(spark, sample_dir)
    source = work_area(spark, "shuffled") + "/log"
    t.log_lines().repartition(5).write.parquet(source)
    wh, ingest_sink = stream_jobs.ingest_warehouse(spark, sample_dir, work_area(spark, "paced"))
    assert stream_jobs.run_backlog(spark, source, ingest_sink, work_area(spark, "paced-log"), batch_rows=400) > 2
    assert rows(wh.table("events_hot").select(*HOT_COLUMNS).collect()) == rows(stream_jobs.stream_ingest(spark, sample_dir).collect())
    area = work_area(spark, "paced-profiles")
    sink = FirstSeenSink(spark, area, t.ip_ranges())
    assert stream_jobs.run_backlog(spark, source, sink, area, batch_rows=400) > 2
    assert rows(sink.result().collect()) == rows(stream_jobs.stream_first_seen(spark, sample_dir).collect())


def test_replayed_batch_emits_the_same_profiles(spark, sample_dir):
    t = InputTables(spark, sample_dir)
    sink = ExpiringProfilesSink(spark, work_area(spark, "ttl-replay"), t.ip_ranges())
    sink(t.log_lines(), 0)
    first = rows(sink.result().collect())
    sink(t.log_lines(), 0)
    assert rows(sink.result().collect()) == first
    sink(t.log_lines(), 1)
    assert rows(sink.result().collect()) == first


def test_expiring_state_emits_again_after_ttl(spark, sample_dir):
    """An address seen again after its state's lifetime is emitted again; within it, never."""
    lines = InputTables(spark, sample_dir).log_lines()
    ranges = InputTables(spark, sample_dir).ip_ranges()
    middle = lines.agg(F.expr("percentile_approx(seq, 0.5)")).collect()[0][0]
    for ttl_ms, expect_repeats in [(3_600_000, False), (1_000, True)]:
        area = work_area(spark, "ttl")
        source = f"{area}/source"
        lines.where(F.col("seq") <= middle).coalesce(1).write.parquet(source)
        _expiring_run(spark, source, area, ranges, ttl_ms)
        time.sleep(2)
        lines.where(F.col("seq") > middle).coalesce(1).write.mode("append").parquet(source)
        sink = _expiring_run(spark, source, area, ranges, ttl_ms)
        emitted = sink.result()
        distinct = emitted.select("ip").distinct().count()
        assert distinct == valid_events(lines).select("ip").distinct().count()
        assert (emitted.count() > distinct) == expect_repeats


def test_first_event_of_a_second_decides_across_batches(spark, sample_dir):
    """Made-up lines: a code page, then a video, from one address in one second."""
    line = '1.2.3.4 - - [2024-03-01 10:00:00] "GET / HTTP/1.1" 200 5 "-" "http://www.example.com/{}/1" - "x" "-" u 200 1 1'
    schema = InputTables(spark, sample_dir).log_lines().schema
    results = []
    for batches in ([[(1, "code"), (2, "video")]], [[(1, "code")], [(2, "video")]]):
        sink = FrequentVideoSink(spark, work_area(spark, "one-second"), 2024, threshold=1)
        for number, batch in enumerate(batches):
            data = [tuple({"seq": seq, "value": line.format(kind)}.get(f.name) if f.name in ("seq", "value") else None
                          for f in schema) for seq, kind in batch]
            sink(spark.createDataFrame(data, schema), number)
        results.append(sink.result().count())
    assert results == [0, 0]
