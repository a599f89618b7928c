"""Who the visitors are: growth of the audience, robots, and addresses that stand for a crowd."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktier.functions import logline
from clicktier.functions.calendar import epoch_seconds_of_wall_clock, month_of
from clicktier.operators.parse import log_extract

BURST_SECONDS = 60
# Bursts are sought in pieces of this many seconds, so that a busy address spreads over many tasks.
PIECE_SECONDS = 3600

# The request's parameters, and the one that names the user account.
PARAMETERS_TOKEN = 12
ACCOUNT_PARAMETER = "uid="


def monthly_visitor_flow(events: DataFrame) -> DataFrame:
    """Per calendar month, the active visitors: new, retained from the month before or returned; and those lost since it.

    Months without events between the first and the last have a row too.
    """
    month = F.col("month_start")
    by_month = Window.partitionBy("ip").orderBy("month_start")
    stays = events.select("ip", month_of("time").alias("month_start")).distinct().withColumns(
        {"before": F.lag("month_start").over(by_month), "after": F.lead("month_start").over(by_month)})
    arrival = F.when(F.col("before").isNull(), "new_visitors").when(
        F.add_months("before", 1) == month, "retained").otherwise("returned")
    leaves = F.col("after").isNull() | (F.col("after") > F.add_months(month, 1))
    steps = stays.select(F.explode(F.array_compact(F.array(
        F.struct("month_start", arrival.alias("step")),
        F.when(leaves, F.struct(F.add_months(month, 1).alias("month_start"), F.lit("lost").alias("step")))))).alias("s")).select("s.*")
    number = lambda step: F.count_if(F.col("step") == step).alias(step)
    counts = steps.groupBy("month_start").agg(
        F.count_if(F.col("step") != "lost").alias("active"), *map(number, ("new_visitors", "retained", "returned", "lost")))
    calendar = counts.where("active > 0").agg(F.min("month_start").alias("first"), F.max("month_start").alias("last")).where(
        "first IS NOT NULL").select(F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)")).alias("month_start"))
    return calendar.join(counts, "month_start", "left").na.fill(0)


def request_bursts(lines: DataFrame, seconds: int = BURST_SECONDS) -> DataFrame:
    """Per address, the most log lines within ``seconds`` seconds and when the first such span starts.

    Lines count at their own clock, once each, whatever they requested. A span that
    starts in one piece of time may end in the next, so the first seconds of a piece
    are also copied to the one before it.
    """
    timed = log_extract(lines).select("seq", "ip", logline.parse_clock("time").alias("time")).where("time IS NOT NULL")
    counts = timed.dropDuplicates(["seq"]).groupBy("ip", "time").agg(F.count("*").alias("n")).withColumn(
        "second", epoch_seconds_of_wall_clock("time"))
    piece = lambda second: F.floor(second / PIECE_SECONDS)
    own = piece(F.col("second"))
    pieces = counts.withColumn("piece", F.explode(F.array_distinct(F.array(own, piece(F.col("second") - (seconds - 1))))))
    span = Window.partitionBy("ip", "piece").orderBy("second").rangeBetween(0, seconds - 1)
    starts = pieces.withColumn("lines", F.sum("n").over(span)).where(own == F.col("piece"))
    return starts.groupBy("ip").agg(F.min(F.struct((-F.col("lines")).alias("fewest"), "time")).alias("peak")).select(
        "ip", (-F.col("peak.fewest")).alias("peak_lines"), F.col("peak.time").alias("peak_start"))


def shared_addresses(lines: DataFrame) -> DataFrame:
    """Addresses that at least two user accounts use, with their lines and those of the most frequent account.

    A line's account is the number in the first parameter that names one; lines without such a number don't count.
    """
    parts = logline.tokens("value")
    named = F.get(F.filter(F.split(F.get(parts, PARAMETERS_TOKEN), "&"), lambda p: p.startswith(ACCOUNT_PARAMETER)), 0)
    account = F.regexp_extract(named, rf"^{ACCOUNT_PARAMETER}([0-9]+)\z", 1)
    used = lines.select("seq", F.get(parts, 0).alias("ip"), account.alias("account")).where("account <> ''").dropDuplicates(["seq"])
    return used.groupBy("ip", "account").agg(F.count("*").alias("n")).groupBy("ip").agg(
        F.count("*").alias("accounts"), F.sum("n").alias("lines"), F.max("n").alias("main_account_lines")).where("accounts >= 2")
