"""A first-write-wins store of keyed rows, written per micro-batch.

``add(rows, batch_id)`` keeps the rows whose key no earlier batch stored and
replaces this batch's partitions with them. Rows of a batch that is replayed
after a failure are compared only with earlier batches, so the replay stores
the same rows again instead of losing them.

Stores of events are laid out by (day, batch_id): the key check of a batch then
reads only the days the batch touches, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktier.operators.keys import absent_rows
from clicktier.sources.tables import read_if_present


class KeyedBatchStore:
    def __init__(self, spark: SparkSession, path: str, key: list[str], schema: T.StructType,
                 day_of: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.schema = schema
        self.day_of = day_of
        self.partitions = (["day"] if day_of else []) + ["batch_id"]

    def _full_schema(self) -> T.StructType:
        extra = [T.StructField("day", T.DateType())] if self.day_of else []
        return T.StructType(list(self.schema.fields) + extra + [T.StructField("batch_id", T.LongType())])

    def read(self) -> DataFrame:
        stored = read_if_present(self.spark, self.path, self._full_schema())
        return stored if stored is not None else self.spark.createDataFrame([], self._full_schema())

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the rows whose key no earlier batch stored.

        ``rows`` holds one row per key and is stored once for the key check. For event
        stores, only the days of the batch are compared, which its calendar span bounds.
        """
        rows = rows.select(*self.schema.names).checkpoint(eager=True)
        earlier = self.read().where(F.col("batch_id") < batch_id)
        if self.day_of:
            days = rows.agg(F.collect_set(F.to_date(self.day_of))).first()[0]
            earlier = earlier.where(F.col("day").isin(days) if days else F.lit(False))
        new = absent_rows(rows, earlier, self.key).checkpoint(eager=True)
        self.put(new, batch_id)
        return new

    def put(self, rows: DataFrame, batch_id: int) -> None:
        """Replace this batch's partitions with ``rows`` (no key check)."""
        out = rows.select(*self.schema.names)
        if self.day_of:
            out = out.withColumn("day", F.to_date(self.day_of))
        out = out.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        (out.hint("rebalance", *self.partitions).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*self.partitions).parquet(self.path))
