"""Site-specific rules the jobs take as parameters, with their defaults."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Host name that a referer must carry for a log line to count as on-site traffic.
SITE_HOST = "www.example.com"

# Client addresses whose lines are dropped (an internal health checker), compared as exact text.
BLOCKED_ADDRESSES = ("10.100.0.1",)

# Content types the site serves; other first path segments are kept but flagged.
KNOWN_CONTENT_TYPES = ("video", "code", "learn", "article")

VIDEO_TYPE = "video"

# Frequent-video tag: at least this many video events in the calendar year before the run date.
FREQUENT_VIDEO_THRESHOLD = 100

# New-visitor tag: registered within this many days before the run date.
NEW_VISITOR_DAYS = 7

# The hot tier admits events in [start, start + HOT_WINDOW_MONTHS months).
HOT_WINDOW_MONTHS = 2

# Log lines with fewer blank-separated tokens than this cannot be parsed.
MIN_LINE_TOKENS = 12

# A visitor's session ends after more than this many seconds of silence.
SESSION_GAP_SECONDS = 30 * 60


@dataclass(frozen=True)
class SiteRules:
    """Parsing and filtering rules for one site's access log."""

    host: str = SITE_HOST
    blocked: tuple[str, ...] = BLOCKED_ADDRESSES
    known_types: tuple[str, ...] = KNOWN_CONTENT_TYPES
    min_tokens: int = MIN_LINE_TOKENS


@dataclass(frozen=True)
class TierWindow:
    """The hot tier's admission window, starting at the first day of a month."""

    start: dt.date
    months: int = HOT_WINDOW_MONTHS

    @property
    def end(self) -> dt.date:
        return add_months(self.start, self.months)


DEFAULT_RULES = SiteRules()


def add_months(day: dt.date, months: int) -> dt.date:
    """First-of-month arithmetic on the driver for job parameters (never on rows)."""
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
