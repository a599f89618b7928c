"""Spark session settings and the shared work area jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution (coalescing, skew-join splitting,
# runtime broadcast), and ANSI mode, under which every parse of log text goes
# through try_* functions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "clicktier", extra: dict | None = None) -> SparkSession:
    """A session for local runs and tests; cluster runs bring their own."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    This is the folder named by ``spark.checkpoint.dir`` or set on the
    SparkContext. When nothing is set, a session with a ``local`` master gets a
    fresh local folder; on a cluster, whose executors could not share one, this
    raises an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = sc.getConf().get("spark.checkpoint.dir", None)
        if not current:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            current = tempfile.mkdtemp(prefix="clicktier-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current


def work_area(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job run."""
    root = checkpoint_dir(spark).rstrip("/")
    path = f"{root}/runs/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        local = path[len("file:"):] if path.startswith("file:") else path
        os.makedirs(local, exist_ok=True)
    return path
