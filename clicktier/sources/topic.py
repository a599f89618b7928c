"""Publishing log records to a message topic for replay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def topic_records(lines: DataFrame, topic: str) -> DataFrame:
    """One record per line with text: the topic, a null key and the line unchanged."""
    return (lines.where(F.col("value").isNotNull())
            .select(F.lit(topic).alias("topic"),
                    F.lit(None).cast("string").alias("key"),
                    F.col("value")))


def publish(records: DataFrame, bootstrap_servers: str) -> None:
    """Write records to Kafka (needs the Kafka connector on the classpath)."""
    (records.write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .save())
