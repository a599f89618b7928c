"""Streaming ingest: log records -> hot events, visitor profiles and diagnostics.

Every micro-batch, in this order:
1. parse the records and keep, per (ip, second), the lowest-seq valid event;
2. append profiles of addresses the profile table lacks (refused and late
   events count too), so the enriched view never hides a stored event;
3. append the events the hot tier's window admits and whose key it lacks;
4. replace this batch's diagnostics folder (dropped, warned and refused records).
Every step only adds what is missing or replaces this batch's own output, so a
micro-batch replayed after a restart changes nothing that was already written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clicktier.config import DEFAULT_RULES, SiteRules, TierWindow
from clicktier.operators.diagnostics import diagnostics_of, reported_text
from clicktier.operators.keys import first_by_seq
from clicktier.operators.parse import checked_lines, valid_of
from clicktier.plans.ingest import first_seen_days, insert_events_if_absent, insert_profiles_if_absent
from clicktier.plans.warehouse import Warehouse
from clicktier.sources.lines import stream_lines


class IngestBatch:
    """The ``foreachBatch`` function of the streaming ingest."""

    def __init__(self, wh: Warehouse, ranges: DataFrame, diagnostics_path: str,
                 rules: SiteRules = DEFAULT_RULES):
        self.wh = wh
        self.ranges = ranges
        self.diagnostics_path = diagnostics_path.rstrip("/")
        self.rules = rules

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The batch is parsed once; the checked records feed profiles, events and diagnostics.
        # Only diagnostics need a line's text, so the others' is not held.
        window = self.wh.hot_window()
        checked = reported_text(checked_lines(batch, self.rules), window, self.rules).persist()
        try:
            valid = valid_of(checked)
            self.write_profiles(valid)
            self.write_events(valid)
            self.write_diagnostics(checked, window, batch_id)
        finally:
            checked.unpersist()

    def write_profiles(self, valid: DataFrame) -> None:
        insert_profiles_if_absent(self.wh, first_seen_days(valid), self.ranges, keep=False)

    def write_events(self, valid: DataFrame) -> None:
        insert_events_if_absent(self.wh, first_by_seq(valid, ["ip", "time"]), keep=False)

    def write_diagnostics(self, checked: DataFrame, window: TierWindow, batch_id: int) -> None:
        (diagnostics_of(checked, window, self.rules)
         .write.mode("overwrite").parquet(f"{self.diagnostics_path}/batch_id={batch_id}"))


def start_ingest(spark: SparkSession, source: str, sink: IngestBatch, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start the ingest stream over Parquet log files at ``source``."""
    lines = stream_lines(spark, source, max_files_per_trigger, columns=["seq", "value", "received_at"])
    writer = lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_diagnostics(spark: SparkSession, path: str) -> DataFrame:
    from clicktier.schemas import DIAGNOSTIC
    return spark.read.schema(DIAGNOSTIC).parquet(f"{path.rstrip('/')}/batch_id=*").distinct()
