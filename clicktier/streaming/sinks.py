"""Stream-side jobs: first-seen profiles, enrichment, running counts and alerts.

Each sink is a ``foreachBatch`` function. Deduplication by (ip, second) uses the
lowest seq within a micro-batch and a keyed store across micro-batches, so the
final rows do not depend on where the batch boundaries fall (records arrive in
seq order).
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktier import schemas
from clicktier.config import DEFAULT_RULES, FREQUENT_VIDEO_THRESHOLD, VIDEO_TYPE, SiteRules
from clicktier.functions.calendar import ntz
from clicktier.operators.keys import absent_rows, first_by_seq, stored_keys_like
from clicktier.operators.parse import valid_events
from clicktier.operators.regions import lookup_province
from clicktier.plans.ingest import first_seen_days
from clicktier.schemas import ENRICHED_COLUMNS, PROFILE_COLUMNS
from clicktier.sources.tables import read_if_present
from clicktier.streaming.store import KeyedBatchStore

EVENT_WITH_SEQ = T.StructType([T.StructField("seq", T.LongType())] + list(schemas.EVENT.fields))
FIRST_DAY = T.StructType([T.StructField("ip", T.StringType()), T.StructField("register_day", T.DateType())])
DAY_COUNT = T.StructType([T.StructField("day", T.DateType()), T.StructField("cms_type", T.StringType()),
                          T.StructField("events", T.LongType())])
IP_COUNT = T.StructType([T.StructField("ip", T.StringType()), T.StructField("n", T.LongType())])
ALERT = T.StructType([T.StructField("ip", T.StringType()), T.StructField("reached_seq", T.LongType())])


def _batch_events(batch: DataFrame, rules: SiteRules) -> DataFrame:
    return first_by_seq(valid_events(batch, rules), ["ip", "time"])


class FirstSeenSink:
    """One profile per address, from its lowest-seq event, emitted once."""

    def __init__(self, spark: SparkSession, path: str, ranges: DataFrame, rules: SiteRules = DEFAULT_RULES):
        self.store = KeyedBatchStore(spark, f"{path}/first_days", ["ip"], FIRST_DAY)
        self.profiles = KeyedBatchStore(spark, f"{path}/profiles", ["ip"], schemas.PROFILE)
        self.ranges = ranges
        self.rules = rules

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        new = self.store.add(first_seen_days(valid_events(batch, self.rules)), batch_id)
        self.profiles.put(lookup_province(new, self.ranges).select(*PROFILE_COLUMNS), batch_id)

    def result(self) -> DataFrame:
        return self.profiles.read().select(*PROFILE_COLUMNS)


class EventStoreSink:
    """Keeps the stream's first-write events; subclasses derive outputs from each batch's new ones."""

    def __init__(self, spark: SparkSession, path: str, rules: SiteRules = DEFAULT_RULES):
        self.spark = spark
        self.path = path.rstrip("/")
        self.events = KeyedBatchStore(spark, f"{self.path}/events", ["ip", "time"], EVENT_WITH_SEQ,
                                      day_of="time")
        self.rules = rules

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        new = self.events.add(_batch_events(batch, self.rules), batch_id)
        self.derive(new, batch_id)

    def derive(self, new: DataFrame, batch_id: int) -> None:
        raise NotImplementedError


class EnrichSink(EventStoreSink):
    """New events joined with the stored profile of their address (inner join)."""

    def __init__(self, spark: SparkSession, path: str, profiles: DataFrame, rules: SiteRules = DEFAULT_RULES):
        super().__init__(spark, path, rules)
        self.profiles = profiles.select("ip", "city", "register_day")
        self.out = KeyedBatchStore(spark, f"{self.path}/enriched", ["ip", "time"],
                                   T.StructType([schemas.EVENT[c] if c in schemas.EVENT.names
                                                 else schemas.PROFILE[c] for c in ENRICHED_COLUMNS]),
                                   day_of="time")

    def derive(self, new: DataFrame, batch_id: int) -> None:
        self.out.put(new.join(self.profiles, "ip").select(*ENRICHED_COLUMNS), batch_id)

    def result(self) -> DataFrame:
        return self.out.read().select(*ENRICHED_COLUMNS)


class DailyCountSink(EventStoreSink):
    """Per-batch increments of events per (day, content type); the result sums them."""

    def __init__(self, spark: SparkSession, path: str, rules: SiteRules = DEFAULT_RULES):
        super().__init__(spark, path, rules)
        self.counts = KeyedBatchStore(spark, f"{self.path}/counts", ["day", "cms_type"], DAY_COUNT)

    def derive(self, new: DataFrame, batch_id: int) -> None:
        self.counts.put(new.groupBy(F.to_date("time").alias("day"), "cms_type")
                        .agg(F.count(F.lit(1)).alias("events")), batch_id)

    def result(self) -> DataFrame:
        return self.counts.read().groupBy("day", "cms_type").agg(F.sum("events").cast("bigint").alias("events"))


class FrequentVideoSink(EventStoreSink):
    """Alert once per address when its video events of the year reach the threshold.

    Each batch adds per-address increments; an address whose earlier total is
    below the threshold and whose new events carry it over gets the seq of the
    event that reached it. The window runs only over this batch's new video
    events of addresses that cross, limited to the first ``threshold`` per address.
    """

    def __init__(self, spark: SparkSession, path: str, year: int,
                 threshold: int = FREQUENT_VIDEO_THRESHOLD, rules: SiteRules = DEFAULT_RULES):
        super().__init__(spark, path, rules)
        self.year = year
        self.threshold = threshold
        self.increments = KeyedBatchStore(spark, f"{self.path}/increments", ["ip"], IP_COUNT)
        self.alerts = KeyedBatchStore(spark, f"{self.path}/alerts", ["ip"], ALERT)

    def _videos(self, events: DataFrame) -> DataFrame:
        t = F.col("time")
        return events.where((F.col("cms_type") == VIDEO_TYPE) & (t >= ntz(dt.date(self.year, 1, 1)))
                            & (t < ntz(dt.date(self.year + 1, 1, 1))))

    def derive(self, new: DataFrame, batch_id: int) -> None:
        new = self._videos(new)
        added = new.groupBy("ip").agg(F.count(F.lit(1)).alias("n"))
        earlier = self.increments.read().where(F.col("batch_id") < batch_id)
        before = (earlier.join(stored_keys_like(earlier, added, ["ip"]), "ip", "left_semi")
                  .groupBy("ip").agg(F.sum("n").alias("before")))
        crossing = (added.join(before, "ip", "left").fillna(0, ["before"])
                    .where((F.col("before") < self.threshold)
                           & (F.col("before") + F.col("n") >= self.threshold))
                    .select("ip", (F.lit(self.threshold) - F.col("before")).alias("needed")))
        w = Window.partitionBy("ip").orderBy("seq")
        # The literal bound lets Spark keep at most ``threshold`` rows per address on
        # each side of the shuffle, however many events a hot address brings.
        reached = (new.select("ip", "seq").join(crossing, "ip").withColumn("k", F.row_number().over(w))
                   .where(F.col("k") <= self.threshold)
                   .where(F.col("k") == F.col("needed")).select("ip", F.col("seq").alias("reached_seq")))
        self.alerts.put(reached, batch_id)
        self.increments.put(added, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read().select("ip", "reached_seq")


# ---- profiles with expiring state ------------------------------------------

class ExpiringProfilesSink:
    """Emits a profile when an address was not seen for ``ttl_ms``, from its lowest-seq event of the batch.

    Each batch stores its addresses under the time it ran, which renews them. Only
    batches within the lifetime are looked up, so what is read stays bounded. An
    address's rows are aggregated before they are compared, however many there are.
    """

    def __init__(self, spark: SparkSession, path: str, ranges: DataFrame, ttl_ms: int = 3_600_000,
                 rules: SiteRules = DEFAULT_RULES):
        self.spark, self.seen, self.ttl_ms, self.rules = spark, f"{path}/seen", ttl_ms, rules
        self.ranges = ranges
        self.out = KeyedBatchStore(spark, f"{path}/profiles", ["ip"], schemas.PROFILE)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        now = int(time.time() * 1000)
        first = first_seen_days(valid_events(batch, self.rules)).checkpoint(eager=True)
        seen = read_if_present(self.spark, self.seen, "ip STRING, touched LONG, batch_id LONG")
        new = first
        if seen is not None:
            # A replayed batch must not see what its first attempt stored.
            alive = seen.where((F.col("touched") >= now - self.ttl_ms) & (F.col("batch_id") < batch_id))
            new = absent_rows(first, alive, ["ip"])
        self.out.put(lookup_province(new, self.ranges).select(*PROFILE_COLUMNS), batch_id)
        first.select("ip").write.mode("overwrite").parquet(f"{self.seen}/touched={now}/batch_id={batch_id}")

    def result(self) -> DataFrame:
        return self.out.read().select(*PROFILE_COLUMNS)
