"""How well the site and its log delivery work: errors, slow responses and arrival lags, with exact percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktier.config import DEFAULT_RULES, SiteRules
from clicktier.functions.calendar import epoch_seconds_of_wall_clock, utc_date
from clicktier.operators.parse import checked_lines

# The request in the first pair of double quotes (method, path, protocol), then a three-digit status.
REQUEST = r'(?s)^[^"]*"([^" ]+) ([^" ]+) [^" ]+" ([0-9]{3})(?: .*)?\z'
SECONDS = r"^[0-9]+\.[0-9]+\z"


def percentiles(counts: DataFrame, group: list[str], value: str, shares: dict[str, int]) -> DataFrame:
    """Per group, the smallest value that at least so many percent of its entries don't exceed.

    ``counts`` holds one row per group and value with its number ``n``, so a group
    is as large as its number of different values. Null values don't count. Sums
    are whole numbers, so the result is exact.
    """
    known = counts.where(F.col(value).isNotNull())
    up_to = F.sum("n").over(Window.partitionBy(*group).orderBy(value))
    total = F.sum("n").over(Window.partitionBy(*group))
    reached = known.withColumns({"up_to": up_to, "total": total})
    return reached.groupBy(*group).agg(*(
        F.min(F.when(100 * F.col("up_to") >= percent * F.col("total"), F.col(value))).alias(name) for name, percent in shares.items()))


def uploader_lateness(lines: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Median and 95th percentile of the seconds between a valid event and its arrival, per edge host and arrival day."""
    group = ["uploader", "received_day"]
    valid = checked_lines(lines, rules, keep=("uploader", "received_at")).where("reason IS NULL")
    lag = F.floor(F.unix_micros("received_at") / 1_000_000) - epoch_seconds_of_wall_clock("time")
    events = valid.select("seq", "uploader", utc_date("received_at").alias("received_day"), lag.alias("lag")).dropDuplicates(["seq"])
    counts = events.groupBy(*group, "lag").agg(F.count("*").alias("n"))
    return counts.groupBy(*group).agg(F.sum("n").alias("events")).join(
        percentiles(counts, group, "lag", {"median_lag": 50, "p95_lag": 95}), group)


def endpoint_health(lines: DataFrame) -> DataFrame:
    """Requests, errors and the 95th percentile of response times per arrival day, method and path.

    A line without a well-formed request and status is left out; a path ends at its
    first question mark. The response time is the line's last token, if it is a decimal.
    """
    group = ["received_day", "method", "path"]
    text = F.regexp_replace("value", r"\r\z", "")
    part = lambda k: F.regexp_extract("text", REQUEST, k)
    seconds = F.substring_index("text", " ", -1)
    requests = lines.select("seq", utc_date("received_at").alias("received_day"), text.alias("text")).where(F.col("text").rlike(REQUEST)).select(
        "seq", "received_day", part(1).alias("method"), F.substring_index(part(2), "?", 1).alias("path"), part(3).cast("int").alias("status"),
        F.when(seconds.rlike(SECONDS), seconds.try_cast("double")).alias("seconds")).dropDuplicates(["seq"])
    errors = lambda first: F.count_if(F.col("status").between(first, first + 99))
    counts = requests.groupBy(*group, "seconds").agg(
        F.count("*").alias("n"), errors(400).alias("client_errors"), errors(500).alias("server_errors"))
    totals = counts.groupBy(*group).agg(
        F.sum("n").alias("requests"), F.sum("client_errors").alias("client_errors"), F.sum("server_errors").alias("server_errors"))
    return totals.join(percentiles(counts, group, "seconds", {"p95_seconds": 95}), group, "left")
