"""Address-to-region lookup over a directory of non-overlapping IPv4 ranges.

A range condition alone plans as a nested-loop join. Each range is split into
the /16 address buckets it covers, so the lookup becomes an equi-join on the
bucket plus a range check. The directory's bucket count is bounded by the
address space (65,536 buckets plus one per range for non-overlapping ranges);
Spark broadcasts the directory if it measures small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktier.functions.address import (ADDRESS_SPACE_END, address_bucket, ip_number,
                                         province)


def usable_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges that can match an address: ordered ends inside the IPv4 space."""
    return ranges.where((F.col("start_ip") <= F.col("end_ip")) & (F.col("start_ip") >= 0)
                        & (F.col("end_ip") <= ADDRESS_SPACE_END))


def bucketed_directory(ranges: DataFrame) -> DataFrame:
    return (usable_ranges(ranges)
            .select("start_ip", "end_ip", province("region").alias("city"),
                    F.explode(F.sequence(address_bucket("start_ip"), address_bucket("end_ip")))
                    .alias("bucket")))


def lookup_province(rows: DataFrame, ranges: DataFrame, ip_col: str = "ip") -> DataFrame:
    """Add ``ip_number`` and ``city`` (the province, '' when unknown) to ``rows``.

    Call it on distinct addresses: the lookup then runs once per visitor, not per event.
    """
    d = bucketed_directory(ranges).alias("_d")
    probe = rows.withColumn("ip_number", ip_number(ip_col)).withColumn(
        "_bucket", address_bucket("ip_number"))
    cond = ((F.col("_bucket") == F.col("_d.bucket"))
            & (F.col("ip_number") >= F.col("_d.start_ip"))
            & (F.col("ip_number") <= F.col("_d.end_ip")))
    joined = probe.join(d, cond, "left")
    return joined.select(*[probe[c] for c in rows.columns], probe["ip_number"],
                         F.coalesce(F.col("_d.city"), F.lit("")).alias("city"))


def ip_region_join(addresses: DataFrame, ranges: DataFrame) -> DataFrame:
    """One row per distinct address: ``ip, ip_number, city``."""
    distinct_ips = addresses.select("ip").distinct()
    return lookup_province(distinct_ips, ranges).select("ip", "ip_number", "city")


def validate_ranges(ranges: DataFrame) -> DataFrame:
    """Rows of the directory that fail a check, one row per (range, reason).

    reversed: start after end; out_of_space: an end outside 0..2^32-1;
    overlap: shares an address with another row (both rows are reported);
    bad_region: the region does not have exactly five '|'-separated fields.

    Overlaps are found without comparing all pairs: sorted by start, a range
    overlaps an earlier one exactly when its start is at or below the largest
    end seen before it, and a later one when the next start is at or below its
    end. The ordering window runs over start-address buckets so no single task
    holds the whole directory; each bucket also sees the ranges that reach into
    it from below.
    """
    base = ranges.select("start_ip", "end_ip", "region")
    fields = F.size(F.split(F.col("region"), r"\|"))
    simple = base.select(
        "start_ip", "end_ip", "region",
        F.array_compact(F.array(
            F.when(F.col("start_ip") > F.col("end_ip"), F.lit("reversed")),
            F.when((F.col("start_ip") < 0) | (F.col("end_ip") < 0)
                   | (F.col("start_ip") > ADDRESS_SPACE_END)
                   | (F.col("end_ip") > ADDRESS_SPACE_END), F.lit("out_of_space")),
            F.when(F.col("region").isNull() | (fields != 5), F.lit("bad_region")),
        )).alias("reasons"))
    simple_rows = simple.select("start_ip", "end_ip", "region",
                                F.explode("reasons").alias("reason"))
    return simple_rows.unionByName(overlapping_ranges(base))


def overlapping_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges that share an address with another range, tagged 'overlap'.

    Each range is copied into every /16 bucket it covers, so two overlapping
    ranges meet in the bucket of an address they share. Within a bucket, sorted
    by start, a range overlaps an earlier one when the largest end seen before
    it reaches its start, and a later one when the next start lies within it.
    """
    ordered = ranges.where((F.col("start_ip") <= F.col("end_ip")) & (F.col("end_ip") >= 0)
                           & (F.col("start_ip") <= ADDRESS_SPACE_END))
    covered = ordered.select(
        "start_ip", "end_ip", "region",
        F.explode(F.sequence(address_bucket(F.greatest(F.col("start_ip"), F.lit(0))),
                             address_bucket(F.least(F.col("end_ip"), F.lit(ADDRESS_SPACE_END)))))
        .alias("bucket"))
    w = Window.partitionBy("bucket").orderBy("start_ip", "end_ip", "region")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    marked = covered.select(
        "start_ip", "end_ip", "region",
        F.max("end_ip").over(before).alias("_prev_end"),
        F.lead("start_ip").over(w).alias("_next_start"),
    )
    hit = (F.coalesce(F.col("_prev_end") >= F.col("start_ip"), F.lit(False))
           | F.coalesce(F.col("_next_start") <= F.col("end_ip"), F.lit(False)))
    return (marked.where(hit).select("start_ip", "end_ip", "region")
            .distinct().withColumn("reason", F.lit("overlap")))
