"""Plain text log files, with every line numbered in file order.

Spark reads a large file in blocks, on many machines at once. A line's number is
the number of lines in the blocks before its own, plus its place in its block. The
lines are stored once with those places, since a later read may cut blocks elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktier.session import work_area
from clicktier.sources.tables import read_if_present

FILE_COLUMNS = {"file": "file_path", "block": "file_block_start", "received_at": "file_modification_time"}


def text_lines(spark: SparkSession, path: str, stream: bool = False, line_end: str | None = None,
               files_per_batch: int | None = None) -> DataFrame:
    """(file, block, received_at, value and the folder's partition columns) of each line, in batch or as a stream.

    Lines end at a line feed, a carriage return or both together, or only at
    ``line_end`` if it is given; nothing else of the text is changed.
    """
    reader = spark.readStream if stream else spark.read
    if line_end:
        reader = reader.option("lineSep", line_end)
    if stream and files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Partition values such as 01 stay text.
    lines = reader.text(path)
    return lines.select(*(F.col(f"_metadata.{source}").alias(name) for name, source in FILE_COLUMNS.items()), *lines.columns)


def numbered_lines(lines: DataFrame, store: str) -> DataFrame:
    """``text_lines`` with ``line_number``, which counts each file's lines from 1; they are stored under ``store`` first."""
    spark = lines.sparkSession
    lines.withColumn("place", F.monotonically_increasing_id()).write.mode("overwrite").parquet(store)
    placed = spark.read.parquet(store)
    blocks = placed.groupBy("file", "block").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file", "block", (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return placed.join(starts, ["file", "block"]).withColumn("line_number", F.col("place") + F.col("shift")).drop("place", "shift", "block")


def in_file_order(numbered: DataFrame) -> DataFrame:
    """Log records (seq, value, received_at) of numbered lines: files follow each other by path, seq counts from 1."""
    files = numbered.groupBy("file").agg(F.max("line_number").alias("lines"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("start"))
    return numbered.join(starts, "file").select((F.col("start") + F.col("line_number")).alias("seq"), "value", "received_at")


def read_text_lines(spark: SparkSession, path: str, line_end: str | None = "\n") -> DataFrame:
    """Log records of plain text files; ``received_at`` is the file's modification time."""
    return in_file_order(numbered_lines(text_lines(spark, path, line_end=line_end), work_area(spark, "text-lines")))


class TextImport:
    """A ``foreachBatch`` function that numbers the lines of each batch's files and stores them under ``path``.

    A micro-batch takes whole files, so a file's numbers do not depend on the batch
    it arrives in, and a replayed batch replaces its own rows.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        numbered_lines(batch, f"{self.path}/raw/batch_id={batch_id}").write.mode("overwrite").parquet(
            f"{self.path}/lines/batch_id={batch_id}")


def import_text_stream(spark: SparkSession, source: str, store: str, line_end: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame | None:
    """Import the files that arrived in ``source`` since the last call; returns all lines imported so far, if any."""
    lines = text_lines(spark, source, True, line_end, files_per_batch)
    lines.writeStream.foreachBatch(TextImport(store)).option("checkpointLocation", f"{store}/checkpoint").trigger(
        availableNow=True).start().awaitTermination()
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in lines.drop("block").schema)
    stored = read_if_present(spark, f"{store}/lines", f"{fields}, line_number long, batch_id long")
    return None if stored is None else stored.drop("batch_id")
