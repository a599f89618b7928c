"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktier.session import work_area


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Each round gives a node the smallest name among its neighbours, then follows
    that name to its own name, which halves chains. Each round is written to shared
    storage, and rounds go on until no name changes.
    """
    spark, base = links.sparkSession, work_area(links.sparkSession, "components")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = stored(both.distinct(), "edges")
    names = stored(edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("name")).withColumnRenamed("a", "node"), "0")
    step = 0
    while True:
        step += 1
        near = edges.join(names, edges.b == names.node).groupBy("a").agg(F.min("name").alias("near"))
        lower = names.join(near, names.node == near.a).select("node", "name", F.least("name", "near").alias("lower"))
        onward = names.select(F.col("node").alias("at"), F.col("name").alias("onward"))
        jumped = lower.join(onward, lower.lower == onward.at, "left").select(
            "node", F.least("lower", "onward").alias("name"), (F.least("lower", "onward") < F.col("name")).alias("changed"))
        jumped = stored(jumped, str(step))
        names = jumped.select("node", "name")
        if not jumped.where("changed").limit(1).count():
            return names.select("node", F.col("name").alias("component"))
