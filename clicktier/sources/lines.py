"""Raw log records from Parquet files or a message topic, batch or stream.

Every source yields ``seq BIGINT, value STRING, received_at TIMESTAMP``: the
record's text is decoded unchanged (no trimming; carriage returns and null
values are kept).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktier import schemas

LINE_COLUMNS = ["seq", "value", "received_at"]


def _stream_path(path: str) -> str:
    """File sources stream from folders; a single file becomes a glob matching only it."""
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of Parquet log records."""
    return spark.read.schema(schemas.LOG_LINE).parquet(path).select(*LINE_COLUMNS)


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                 columns: list[str] | None = None) -> DataFrame:
    """Streaming read of Parquet log records; new files in the folder become new micro-batches."""
    reader = spark.readStream.schema(schemas.LOG_LINE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_path(path)).select(*(columns or LINE_COLUMNS))


def decode_topic_records(records: DataFrame) -> DataFrame:
    """Kafka-shaped records (binary key and value, offset, timestamp) to log records."""
    return records.select(
        F.col("offset").cast("bigint").alias("seq"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("received_at"),
    )


def stream_topic(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """Subscribe to a Kafka topic (needs the Kafka connector on the classpath)."""
    records = (spark.readStream.format("kafka")
               .option("kafka.bootstrap.servers", bootstrap_servers)
               .option("subscribe", topic)
               .option("startingOffsets", "earliest")
               .load())
    return decode_topic_records(records)
