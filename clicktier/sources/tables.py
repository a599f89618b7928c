"""Fixed-schema readers for the input and warehouse tables.

Every read names its schema, so a file written by another engine cannot change
a column's type (partition columns would otherwise be inferred as INT, and
foreign BINARY columns are read as strings).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktier import schemas

TABLE_SCHEMAS = {
    "log_lines": schemas.LOG_LINE,
    "ip_ranges": schemas.IP_RANGE,
    "hot_events": schemas.HOT_EVENT,
    "cold_events": schemas.STORED_EVENT,
    "profiles": schemas.PROFILE,
}


def read_parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def is_missing_path(error: Exception) -> bool:
    """True when a read failed only because nothing was written there yet."""
    text = str(error)
    return "PATH_NOT_FOUND" in text or "does not exist" in text or "Path does not exist" in text


def read_if_present(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame | None:
    """Read a table that a previous run may have written; None when the path is missing.

    Any other failure is raised: treating it as "nothing stored" would let
    first-write checks pass rows that are already stored.
    """
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except Exception as error:
        if is_missing_path(error):
            return None
        raise


class InputTables:
    """The tables of one data folder, each stored as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_parquet(self.spark, self.path(name), TABLE_SCHEMAS[name])

    def log_lines(self) -> DataFrame:
        return self.read("log_lines")

    def ip_ranges(self) -> DataFrame:
        return self.read("ip_ranges")

    def hot_events(self) -> DataFrame:
        return self.read("hot_events")

    def cold_events(self) -> DataFrame:
        return self.read("cold_events")

    def profiles(self) -> DataFrame:
        return self.read("profiles")
