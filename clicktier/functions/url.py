"""Referer URLs: host check and content classification.

URLs are parsed as RFC 2396 URIs (``try_parse_url``): the host keeps its case,
a port is not part of it, the path stays percent-encoded, and a raw ``|`` or a
bad percent escape makes the whole URL unparsable (null).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktier.functions.logline import parse_int


def url_host(url: Column | str = "url") -> Column:
    """The host of a URL; null for one without a scheme."""
    u = F.col(url) if isinstance(url, str) else url
    return F.when(F.try_parse_url(u, F.lit("PROTOCOL")).isNotNull(), F.try_parse_url(u, F.lit("HOST")))


def url_path(url: Column | str = "url") -> Column:
    """The raw (percent-encoded) path, without query or fragment."""
    u = F.col(url) if isinstance(url, str) else url
    return F.try_parse_url(u, F.lit("PATH"))


def url_path_parts(url: Column | str = "url") -> Column:
    """The path without query or fragment, less one leading '/', split on '/'."""
    u = F.col(url) if isinstance(url, str) else url
    path = F.try_parse_url(u, F.lit("PATH"))
    return F.split(F.regexp_replace(path, "^/", ""), "/")


def content_type(parts: Column) -> Column:
    """First path part when the path has at least two parts, else ''."""
    return F.when(F.size(parts) >= 2, F.get(parts, 0)).otherwise(F.lit(""))


def content_id(parts: Column) -> Column:
    """Second path part as a 32-bit integer when there are two parts, else -1."""
    return F.coalesce(F.when(F.size(parts) >= 2, parse_int(F.get(parts, 1))), F.lit(-1))
