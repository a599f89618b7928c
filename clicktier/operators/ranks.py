"""Ranks within large groups, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked(rows: DataFrame, group: str, order: list[Column], name: str = "rank") -> DataFrame:
    """Add each row's place (from 1) within its ``group`` by ``order``, which must leave no ties.

    The rows are range-partitioned by group and order and stored, then numbered
    within each partition; the number of a group's rows in earlier partitions is
    added. Only these counts, one per group and partition, meet in one task.
    """
    parts = rows.repartitionByRange(F.col(group), *order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    counts = parts.groupBy(group, "_part").agg(F.count("*").alias("_rows"))
    earlier = counts.select(
        F.col(group).alias("_group"), F.col("_part").alias("_of"),
        (F.sum("_rows").over(Window.partitionBy(group).orderBy("_part")) - F.col("_rows")).alias("_earlier"))
    inside = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order))
    return parts.withColumn(name, inside).join(
        earlier, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of"))).withColumn(
        name, (F.col(name) + F.col("_earlier")).cast("int")).select(*rows.columns, name)
