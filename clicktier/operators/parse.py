"""From raw log records to typed events, and the reason a record was dropped.

The steps, in order: extract the raw fields, keep on-site referers, drop blocked
addresses, type the fields and classify the content. ``checked_lines`` runs all
checks in one projection so that events and diagnostics come from one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktier.config import DEFAULT_RULES, SiteRules
from clicktier.functions import logline, url

VALID_EVENT_COLUMNS = ["seq", "url", "cms_type", "cms_id", "traffic", "ip", "time"]

# Reasons for dropping a record, in the order they are checked.
DROP_REASONS = ["null_value", "short_line", "off_site_referer", "blocked_address",
                "bad_size", "bad_time"]
# Warnings on valid events, which are kept: fewer than two path parts, a content
# type outside the known ones, an id that is not a 32-bit integer.
SHORT_PATH, UNKNOWN_TYPE, BAD_ID = "short_path", "unknown_type", "bad_id"
# A valid event outside the hot tier's admission window.
REFUSED = "refused_range"


def log_extract(lines: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Raw (time, ip, url, traffic) text of each line that has enough tokens."""
    parts = logline.tokens("value")
    return (lines.where(F.col("value").isNotNull())
            .select("seq", parts.alias("_tokens"))
            .where(F.size("_tokens") >= rules.min_tokens)
            .select("seq",
                    logline.clock_text(F.col("_tokens")).alias("time"),
                    F.get("_tokens", 0).alias("ip"),
                    logline.referer_text(F.col("_tokens")).alias("url"),
                    F.get("_tokens", 9).alias("traffic")))


def on_site(url_col: Column | str, rules: SiteRules = DEFAULT_RULES) -> Column:
    return F.coalesce(url.url_host(url_col) == F.lit(rules.host), F.lit(False))


def referer_host_filter(extracted: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Rows whose referer parses as an absolute URL on the site host (exact case, any port)."""
    return extracted.where(on_site("url", rules))


def blocked(ip_col: Column | str, rules: SiteRules = DEFAULT_RULES) -> Column:
    c = F.col(ip_col) if isinstance(ip_col, str) else ip_col
    return F.coalesce(c.isin(list(rules.blocked)), F.lit(False))


def blocked_ip_filter(rows: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Drop rows whose address equals a blocked address as text (not a subnet)."""
    return rows.where(~blocked("ip", rules))


def typed_columns(time_text: Column, traffic_text: Column, url_col: Column) -> dict[str, Column]:
    parts = url.url_path_parts(url_col)
    return {
        "traffic": logline.parse_int(traffic_text),
        "time": logline.parse_clock(time_text),
        "cms_type": url.content_type(parts),
        "cms_id": url.content_id(parts),
        "_parts": F.size(parts),
    }


def event_format(filtered: DataFrame) -> DataFrame:
    """Typed events; rows with a bad size or an unreadable or impossible clock are dropped."""
    typed = typed_columns(F.col("time"), F.col("traffic"), F.col("url"))
    return (filtered
            .select("seq", "url", "ip",
                    typed["cms_type"].alias("cms_type"), typed["cms_id"].alias("cms_id"),
                    typed["traffic"].alias("traffic"), typed["time"].alias("time"))
            .where(F.col("traffic").isNotNull() & F.col("time").isNotNull())
            .select(*VALID_EVENT_COLUMNS))


def valid_events(lines: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """All four steps in one projection: the valid events of raw records, with their ``seq``.

    Same rows as ``event_format(blocked_ip_filter(referer_host_filter(log_extract(lines))))``.
    """
    return valid_of(checked_lines(lines, rules))


def valid_of(checked: DataFrame) -> DataFrame:
    """The valid events among ``checked_lines`` output (records without a drop reason)."""
    return checked.where(F.col("reason").isNull()).select(*VALID_EVENT_COLUMNS)


def checked_lines(lines: DataFrame, rules: SiteRules = DEFAULT_RULES,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Every record with its first failing check (``reason``, null when valid) and,
    for valid records, the typed event columns and path-part count.

    ``keep`` names extra input columns to carry along (such as ``received_at``).
    """
    parts = logline.tokens("value")
    t = F.col("_tokens")
    enough = F.size(t) >= rules.min_tokens
    ip = F.when(enough, F.get(t, 0))
    url_col = F.when(enough, logline.referer_text(t))
    typed = typed_columns(F.when(enough, logline.clock_text(t)), F.when(enough, F.get(t, 9)), url_col)
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(~enough, F.lit("short_line"))
              .when(~on_site(url_col, rules), F.lit("off_site_referer"))
              .when(blocked(ip, rules), F.lit("blocked_address"))
              .when(typed["traffic"].isNull(), F.lit("bad_size"))
              .when(typed["time"].isNull(), F.lit("bad_time")))
    return (lines.select("seq", "value", *keep, parts.alias("_tokens"))
            .select("seq", "value", *keep, reason.alias("reason"),
                    url_col.alias("url"), typed["cms_type"].alias("cms_type"),
                    typed["cms_id"].alias("cms_id"), typed["traffic"].alias("traffic"),
                    ip.alias("ip"), typed["time"].alias("time"),
                    typed["_parts"].alias("path_parts")))
