"""Line sources and topic records: exact round trips."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from clicktier.plans import jobs
from clicktier.session import work_area
from clicktier.sources.lines import decode_topic_records, read_lines
from clicktier.sources.text_files import import_text_stream, numbered_lines, read_text_lines, text_lines
from clicktier.sources.topic import topic_records


def test_parquet_lines_keep_text_unchanged(spark, sample_dir):
    lines = read_lines(spark, os.path.join(sample_dir, "log_lines.parquet"))
    raw = spark.read.parquet(os.path.join(sample_dir, "log_lines.parquet"))
    assert sorted(lines.select("seq", "value").collect()) == sorted(raw.select("seq", "value").collect())
    assert lines.where(F.col("value").isNull()).count() == raw.where(F.col("value").isNull()).count()


def text_folder(files):
    """Made-up log files, one folder per host."""
    folder = tempfile.mkdtemp(prefix="text-lines-", dir="/tmp")
    for name, content in files.items():
        os.makedirs(os.path.join(folder, os.path.dirname(name)), exist_ok=True)
        with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as f:
            f.write(content)
    return folder


def test_text_lines_follow_file_order(spark):
    values = ["198.51.100.1 - - [2024-03-05 08:15:00] a", "198.51.100.2  - - x\r", "", "203.0.113.9 y"]
    more = [f"line {k} é{'x' * (k % 50)}" for k in range(5000)]
    folder = text_folder({"a.log": "\n".join(values), "b.log": "\n".join(more) + "\n", "c.log": "last"})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    # Blocks of a few lines, read by different tasks, with several files in one task.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        got = read_text_lines(spark, folder).orderBy("seq").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [r.value for r in got] == [*values, *more, "last"] and [r.seq for r in got] == list(range(1, len(got) + 1))


def test_streamed_text_has_the_same_numbers(spark):
    folder = text_folder({"host=a/1.log": "x\r\n\ny\rz\n", "host=b/1.log": "x\nx\n", "host=b/2.log": ""})
    columns = ["host", "line_number", "value"]
    whole = numbered_lines(text_lines(spark, folder), work_area(spark, "text")).select(*columns)
    want = [("a", 1, "x"), ("a", 2, ""), ("a", 3, "y"), ("a", 4, "z"), ("b", 1, "x"), ("b", 2, "x")]
    assert sorted(map(tuple, whole.collect())) == want
    store = work_area(spark, "text-stream")
    assert sorted(map(tuple, import_text_stream(spark, folder, store, files_per_batch=1).select(*columns).collect())) == want
    with open(os.path.join(folder, "host=a", "2.log"), "w") as f:
        f.write("later")
    assert sorted(map(tuple, import_text_stream(spark, folder, store).select(*columns).collect())) == sorted([*want, ("a", 1, "later")])


def test_topic_records_round_trip(spark, sample_dir):
    records = jobs.publish_records(spark, sample_dir, topic="weblogs")
    assert records.where(F.col("key").isNotNull()).count() == 0
    assert {r.topic for r in records.select("topic").distinct().collect()} == {"weblogs"}
    # Kafka hands values back as bytes with an offset and a timestamp; decode them again.
    kafka_shaped = records.select(F.col("value").cast("binary").alias("value"),
                                  F.monotonically_increasing_id().alias("offset"),
                                  F.lit(dt.datetime(2024, 3, 1)).alias("timestamp"))
    decoded = decode_topic_records(kafka_shaped)
    assert sorted(r.value for r in decoded.collect()) == sorted(r.value for r in records.collect())
    lines = spark.read.parquet(os.path.join(sample_dir, "log_lines.parquet")).where(F.col("value").isNotNull())
    assert records.count() == lines.count()


def test_topic_records_skip_null_values(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "seq BIGINT, value STRING")
    assert [r.value for r in topic_records(df, "t").collect()] == ["a"]
