"""Prepare a log archive for replay: equal contiguous shards with rewritten clocks.

Line positions are computed without a global window: lines are counted per
block of ``seq`` values, the (small) table of block counts gives each block's
starting offset, and row numbers are then taken within each block only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktier.functions.calendar import ntz

# Replay pacing: positions per second are m // SECONDS_PER_90_DAYS (at least 1).
SECONDS_PER_90_DAYS = 7776000
TARGET_ROWS_PER_BLOCK = 1_000_000


def positions(lines: DataFrame, order: str = "seq", rows_per_block: int = TARGET_ROWS_PER_BLOCK) -> DataFrame:
    """Add ``position`` (0-based, in ``order`` order) to every row; ties keep any order."""
    stats = lines.agg(F.min(order).alias("lo"), F.max(order).alias("hi"),
                      F.count(F.lit(1)).alias("n")).collect()[0]
    if not stats["n"]:
        return lines.withColumn("position", F.lit(None).cast("bigint"))
    span = int(stats["hi"]) - int(stats["lo"]) + 1
    blocks = max(1, -(-int(stats["n"]) // rows_per_block))
    width = max(1, -(-span // blocks))
    blocked = lines.withColumn("_block", F.floor((F.col(order) - F.lit(int(stats["lo"]))) / width))
    counts = blocked.groupBy("_block").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_block", (F.sum("_n").over(Window.orderBy("_block")) - F.col("_n"))
                            .alias("_offset"))
    # One row per block, bounded by ceil(n / rows_per_block): safe to broadcast.
    w = Window.partitionBy("_block").orderBy(order)
    return (blocked.join(F.broadcast(offsets), "_block")
            .withColumn("position", F.col("_offset") + F.row_number().over(w) - 1)
            .drop("_block", "_offset"))


def shard_and_retime(lines: DataFrame, shards: int, start: dt.datetime, line_count: int) -> DataFrame:
    """Cut positioned lines into ``shards`` shards of m = N // shards lines (the last
    N mod shards lines are dropped) and rewrite tokens 3 and 4 of each line to
    ``start + (pos // r)`` seconds, r = max(1, m // 7776000)."""
    m = line_count // shards
    r = max(1, m // SECONDS_PER_90_DAYS)
    kept = lines.where(F.col("position") < F.lit(m * shards)) if m else lines.where(F.lit(False))
    shard = (F.col("position") / F.lit(max(m, 1))).cast("int")
    pos = F.col("position") - shard.cast("bigint") * F.lit(max(m, 1))
    clock = F.timestamp_add("SECOND", F.floor(pos / F.lit(r)), ntz(start)).cast("string")
    parts = F.split("value", " ")
    rewritten = F.array_join(F.transform(parts, lambda x, i: F.when(i == 3, F.concat(
        F.lit("["), F.substring(clock, 1, 10))).when(i == 4, F.concat(
            F.substring(clock, 12, 8), F.lit("]"))).otherwise(x)), " ")
    value = F.when(F.size(parts) >= 5, rewritten).otherwise(F.col("value"))
    return kept.select(shard.alias("shard"), pos.alias("pos"), value.alias("value"))
