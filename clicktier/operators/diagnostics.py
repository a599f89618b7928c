"""What happened to each log record: dropped with a reason, kept with warnings,
or refused by the hot tier's time window.

Dropped records get their first failing check, in the order the parser applies
them. Valid events may carry warnings (a short path, an unknown content type,
an id that is not an integer) and, when the hot window does not admit their
time, ``refused_range``. Re-delivered copies of a record count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktier.config import DEFAULT_RULES, SiteRules, TierWindow
from clicktier.functions.calendar import utc_date
from clicktier.functions.url import url_path
from clicktier.operators.keys import in_window
from clicktier.operators.parse import BAD_ID, DROP_REASONS, REFUSED, SHORT_PATH, UNKNOWN_TYPE, checked_lines
from clicktier.operators.ranks import ranked


def _entry(name: str, dropped: bool, cond):
    return F.when(cond, F.struct(F.lit(name).alias("reason"), F.lit(dropped).alias("dropped")))


def ingest_diagnostics(lines: DataFrame, window: TierWindow | None,
                       rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """One row per (record, reason): ``seq, value, reason, dropped``.

    Without a ``window`` no event is refused (batch backfills admit any time).
    """
    return diagnostics_of(checked_lines(lines, rules), window, rules)


def _entries(window: TierWindow | None, rules: SiteRules) -> Column:
    """What there is to report of a checked record."""
    valid = F.col("reason").isNull()
    two_parts = F.col("path_parts") >= 2
    candidates = [
        F.when(~valid, F.struct(F.col("reason").alias("reason"), F.lit(True).alias("dropped"))),
        _entry(SHORT_PATH, False, valid & ~two_parts),
        _entry(UNKNOWN_TYPE, False, valid & two_parts & ~F.col("cms_type").isin(list(rules.known_types))),
        _entry(BAD_ID, False, valid & two_parts & (F.col("cms_id") == -1)),
    ]
    if window is not None:
        candidates.append(_entry(REFUSED, True, valid & ~in_window(window)))
    return F.array_compact(F.array(*candidates))


def reported_text(checked: DataFrame, window: TierWindow | None, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Checked records with the text of those alone that ``diagnostics_of`` reports, so that less is held."""
    return checked.withColumn("value", F.when(F.size(_entries(window, rules)) > 0, F.col("value")))


def diagnostics_of(checked: DataFrame, window: TierWindow | None,
                   rules: SiteRules = DEFAULT_RULES, keep: tuple[str, ...] = ()) -> DataFrame:
    """``ingest_diagnostics`` from already checked records (see ``checked_lines``), with the columns to ``keep``."""
    return (checked.select("seq", "value", *keep, F.explode(_entries(window, rules)).alias("e"))
            .select("seq", "value", F.col("e.reason").alias("reason"), F.col("e.dropped").alias("dropped"), *keep)
            .distinct())


def ingest_daily_quality_report(lines: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Per UTC arrival day: records, copies, drops per reason, events and new keys."""
    checked = checked_lines(lines, rules, keep=("received_at",))
    per_record = (checked.groupBy("seq").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(F.struct(utc_date("received_at").alias("received_day"), "reason", "ip", "time"))
        .alias("r"))
        .select("seq", "rows", "r.received_day", "r.reason", "r.ip", "r.time"))
    daily = per_record.groupBy("received_day").agg(
        F.count(F.lit(1)).alias("records"),
        (F.sum("rows") - F.count(F.lit(1))).cast("bigint").alias("copies"),
        *[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in DROP_REASONS],
        F.count(F.when(F.col("reason").isNull(), 1)).alias("events"))
    kept = (per_record.where(F.col("reason").isNull())
            .groupBy("ip", "time").agg(F.min(F.struct("seq", "received_day")).alias("k"))
            .groupBy(F.col("k.received_day").alias("received_day"))
            .agg(F.count(F.lit(1)).alias("new_keys")))
    return (daily.join(kept, "received_day", "left")
            .select("received_day", "records", "copies", *DROP_REASONS, "events",
                    F.coalesce("new_keys", F.lit(0)).cast("bigint").alias("new_keys")))


def uploader_quality_report(lines: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Per edge host (uploader) and UTC arrival day: records, re-delivered copies,
    dropped records and valid events, to find a host that misbehaves."""
    checked = checked_lines(lines, rules, keep=("uploader", "received_at"))
    per_record = (checked.groupBy("uploader", "seq").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(F.struct(utc_date("received_at").alias("received_day"), "reason")).alias("r"))
        .select("uploader", "seq", "rows", "r.received_day", "r.reason"))
    return per_record.groupBy("uploader", "received_day").agg(
        F.count(F.lit(1)).alias("records"),
        (F.sum("rows") - F.count(F.lit(1))).cast("bigint").alias("copies"),
        F.count(F.col("reason")).alias("dropped"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("events"))


def referer_path_errors(lines: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Referer paths of valid events that the content rules cannot classify, per warning,
    with the number of distinct records, ranked within each warning (most first)."""
    flagged = diagnostics_of(checked_lines(lines, rules), None, rules, keep=("url",)).where(~F.col("dropped"))
    paths = flagged.groupBy("reason", url_path("url").alias("path")).agg(F.count_distinct("seq").alias("lines"))
    return ranked(paths, "reason", [F.desc("lines"), F.col("path")]).select("reason", "rank", "path", "lines")
