"""Entry points that run a stream over the ``log_lines`` table of a data folder.

Each starts the query with an available-now trigger (process what is there,
then stop), waits for it, and returns the table the sink wrote. State and
checkpoints go to a fresh folder in the shared work area.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clicktier.plans.warehouse import Warehouse
from clicktier.schemas import HOT_COLUMNS
from clicktier.session import work_area
from clicktier.sources.lines import stream_lines
from clicktier.sources.tables import InputTables
from clicktier.streaming.backlog import BATCH_ROWS, replay
from clicktier.streaming.ingest import IngestBatch
from clicktier.streaming.sinks import DailyCountSink, EnrichSink, ExpiringProfilesSink, FirstSeenSink, FrequentVideoSink

VIEW_BOUNDARY = dt.date(2024, 2, 1)


def run_to_end(query: StreamingQuery, timeout: int | None = None) -> None:
    """Wait until an available-now query ends; with a timeout, stop it and fail if it takes longer."""
    finished = query.awaitTermination(timeout) if timeout else query.awaitTermination() or True
    if not finished:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish within {timeout} s")
    if query.exception() is not None:
        raise query.exception()


def run_sink(spark: SparkSession, source: str, sink, checkpoint: str,
              max_files_per_trigger: int | None = None) -> None:
    lines = stream_lines(spark, source, max_files_per_trigger)
    query = (lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_to_end(query)


def run_backlog(spark: SparkSession, source: str, sink, area: str, batch_rows: int = BATCH_ROWS) -> int:
    """Hand all records of ``source`` to a sink in seq order, in micro-batches of about ``batch_rows``; returns their number."""
    return replay(spark, source, area, lambda folder: run_sink(spark, folder, sink, f"{area}/checkpoint"), batch_rows)


def ingest_warehouse(spark: SparkSession, data_dir: str, area: str,
                     boundary: dt.date = VIEW_BOUNDARY) -> tuple[Warehouse, IngestBatch]:
    """A warehouse holding the folder's hot events and profiles, and its ingest sink."""
    t = InputTables(spark, data_dir)
    wh = Warehouse.create(spark, f"{area}/warehouse", boundary)
    wh.load(hot=t.hot_events(), profiles=t.profiles())
    return wh, IngestBatch(wh, t.ip_ranges(), f"{area}/diagnostics")


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into the hot tier and profiles (first write wins) with diagnostics; returns the hot table."""
    area = work_area(spark, "stream-ingest")
    wh, sink = ingest_warehouse(spark, data_dir, area)
    run_backlog(spark, InputTables(spark, data_dir).path("log_lines"), sink, area)
    return wh.table("events_hot").select(*HOT_COLUMNS)


def stream_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per address from the stream, for its first event to arrive."""
    area = work_area(spark, "stream-first-seen")
    t = InputTables(spark, data_dir)
    sink = FirstSeenSink(spark, area, t.ip_ranges())
    run_backlog(spark, t.path("log_lines"), sink, area)
    return sink.result()


def stream_first_seen_ttl(spark: SparkSession, data_dir: str, ttl_ms: int = 3_600_000) -> DataFrame:
    """Profiles from the stream, forgetting an address an hour after it was last seen."""
    area = work_area(spark, "stream-first-seen-ttl")
    t = InputTables(spark, data_dir)
    sink = ExpiringProfilesSink(spark, area, t.ip_ranges(), ttl_ms)
    run_backlog(spark, t.path("log_lines"), sink, area)
    return sink.result()


def stream_enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed first-write events joined with the stored visitor profile."""
    area = work_area(spark, "stream-enriched")
    t = InputTables(spark, data_dir)
    sink = EnrichSink(spark, area, t.profiles())
    run_backlog(spark, t.path("log_lines"), sink, area)
    return sink.result()


def stream_daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of first-write events per day and content type."""
    area = work_area(spark, "stream-daily-counts")
    t = InputTables(spark, data_dir)
    sink = DailyCountSink(spark, area)
    run_backlog(spark, t.path("log_lines"), sink, area)
    return sink.result()


def stream_frequent_video(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Alert once per address when its video events this year reach the threshold."""
    area = work_area(spark, "stream-frequent-video")
    t = InputTables(spark, data_dir)
    sink = FrequentVideoSink(spark, area, year)
    run_backlog(spark, t.path("log_lines"), sink, area)
    return sink.result()


def stream_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log as a stream into a store and return what arrived."""
    from clicktier.schemas import LOG_LINE
    from clicktier.streaming.store import KeyedBatchStore
    area = work_area(spark, "stream-lines")
    columns = T.StructType([LOG_LINE[c] for c in ("seq", "value", "received_at")])
    store = KeyedBatchStore(spark, f"{area}/lines", ["seq"], columns)
    run_sink(spark, InputTables(spark, data_dir).path("log_lines"), lambda b, i: store.put(b, i),
              f"{area}/checkpoint")
    return store.read().select("seq", "value", "received_at")


