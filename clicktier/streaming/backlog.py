"""Replay a large folder of log records through a stream in several micro-batches.

First-write-wins sinks need records in seq order, but files lie in any order. The
backlog is therefore cut into ranges of seq, and each range is handed to the stream
as one micro-batch of as many files as Spark likes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktier import schemas

BATCH_ROWS = 50_000_000


def seq_ranges(lines: DataFrame, batch_rows: int) -> list[tuple[int | None, int | None]]:
    """Ranges [low, high) of seq with about ``batch_rows`` records each; None is an open end."""
    parts = -(-lines.count() // batch_rows)
    if parts < 2:
        return [(None, None)]
    cuts = lines.approxQuantile("seq", [k / parts for k in range(1, parts)], 0.1 / parts)
    cuts = sorted({int(cut) for cut in cuts})
    return list(zip([None, *cuts], [*cuts, None]))


def replay(spark: SparkSession, source: str, area: str, run: Callable[[str], None], batch_rows: int = BATCH_ROWS) -> int:
    """Call ``run(folder)`` once per micro-batch, which streams what is new in the folder; returns the number of batches.

    A backlog of one batch is streamed from where it lies; larger ones are copied
    to ``area`` range by range.
    """
    lines = spark.read.schema(schemas.LOG_LINE).parquet(source)
    ranges = seq_ranges(lines, batch_rows)
    if len(ranges) == 1:
        run(source)
        return 1
    for low, high in ranges:
        part = lines if low is None else lines.where(F.col("seq") >= low)
        part = part if high is None else part.where(F.col("seq") < high)
        part.write.mode("append").parquet(f"{area}/backlog")
        run(f"{area}/backlog")
    return len(ranges)
