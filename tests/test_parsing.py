"""Log lines to events, on small hand-built lines (addresses from documentation ranges)."""

import datetime as dt

from clicktier.operators import parse
from clicktier.operators.diagnostics import diagnostics_of, ingest_diagnostics, reported_text
from clicktier.operators.parse import checked_lines
from clicktier.config import TierWindow
from clicktier.schemas import LOG_LINE


def line(addr, referer, size="512", clock="[2024-03-05 08:15:00]", extra=""):
    return (f'{addr} - - {clock} "GET /api HTTP/1.1" 200 {size} "www.example.com" "{referer}" - '
            f'"UA/1.0 (x; y)" "-" 10.0.0.2:80 200 0.010 0.010{extra}')


def lines_df(spark, values):
    rows = [(i, v, "edge-a", dt.datetime(2024, 3, 6)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LOG_LINE)


def test_extract_keeps_only_on_site_referer(spark):
    df = lines_df(spark, [
        line("192.0.2.10", "-"),
        line("10.100.0.1", "-"),
        line("192.0.2.11", "http://www.example.com/video/42"),
        line("192.0.2.12", "/video/42"),
    ])
    kept = parse.referer_host_filter(parse.log_extract(df)).collect()
    assert [r.ip for r in kept] == ["192.0.2.11"]
    assert kept[0].time == "2024-03-05 08:15:00"
    assert kept[0].url == "http://www.example.com/video/42"
    assert kept[0].traffic == "512"


def test_format_uses_referer_path_segments(spark):
    df = lines_df(spark, [
        line("192.0.2.1", "http://www.example.com/video/42/0"),
        line("192.0.2.2", "http://www.example.com/code/7"),
        line("192.0.2.3", "http://www.example.com/learn/8"),
        line("192.0.2.4", "http://www.example.com/article/9"),
    ])
    got = {(r.ip, r.cms_type, r.cms_id) for r in parse.valid_events(df).collect()}
    assert got == {("192.0.2.1", "video", 42), ("192.0.2.2", "code", 7),
                   ("192.0.2.3", "learn", 8), ("192.0.2.4", "article", 9)}


def test_edge_referers(spark):
    df = lines_df(spark, [
        line("192.0.2.1", "https://www.example.com:8080/video/1?x=1#f"),
        line("192.0.2.2", "http://www.example.com/"),
        line("192.0.2.3", "http://www.example.com/video"),
        line("192.0.2.4", "http://www.example.com/course/list"),
        line("192.0.2.5", "http://www.example.com/video/abc"),
        line("192.0.2.6", "http://www.example.com/video/2147483648"),
        line("192.0.2.7", "http://m.example.com/video/1"),
        line("192.0.2.8", "www.example.com/video/1"),
        line("192.0.2.9", "http://WWW.EXAMPLE.COM/video/1"),
        line("192.0.2.20", "http://www.example.com/a|b/1"),
        line("192.0.2.21", "http://www.example.com/%zz/1"),
        line("192.0.2.22", "http://www.example.com/Video/%E4%B8%AD"),
        line("192.0.2.23", "http://www.example.com/video/1/"),
    ])
    got = {r.ip: (r.cms_type, r.cms_id) for r in parse.valid_events(df).collect()}
    assert got == {
        "192.0.2.1": ("video", 1),
        "192.0.2.2": ("", -1),
        "192.0.2.3": ("", -1),
        "192.0.2.4": ("course", -1),
        "192.0.2.5": ("video", -1),
        "192.0.2.6": ("video", -1),
        "192.0.2.22": ("Video", -1),
        "192.0.2.23": ("video", 1),
    }


def test_blocked_address_is_exact_text(spark):
    df = lines_df(spark, [line("10.100.0.1", "http://www.example.com/video/1"),
                          line("10.100.0.2", "http://www.example.com/video/1")])
    assert [r.ip for r in parse.valid_events(df).collect()] == ["10.100.0.2"]


def test_bad_fields_are_dropped_with_reasons(spark):
    df = lines_df(spark, [
        "192.0.2.1 - -",
        line("192.0.2.2", "http://www.example.com/video/1", size="-"),
        line("192.0.2.3", "http://www.example.com/video/1", clock="[2024-02-31 00:00:00]"),
        line("192.0.2.4", "http://www.example.com/video/1", clock="[05/Mar/2024:00:10:00 +0800]"),
        line("192.0.2.5", "http://www.example.com/video/1", extra="\r"),
        None,
    ])
    events = {r.ip: r.time for r in parse.valid_events(df).collect()}
    assert events == {"192.0.2.4": dt.datetime(2024, 3, 5, 0, 10), "192.0.2.5": dt.datetime(2024, 3, 5, 8, 15)}
    reasons = {(r.seq, r.reason) for r in ingest_diagnostics(df, TierWindow(dt.date(2024, 2, 1))).collect()}
    assert (0, "short_line") in reasons
    assert (1, "bad_size") in reasons
    assert (2, "bad_time") in reasons
    assert (5, "null_value") in reasons
    assert not any(seq in (3, 4) for seq, _ in reasons)


def test_server_clock_keeps_wall_clock_in_any_session_zone(spark):
    df = lines_df(spark, [line("192.0.2.4", "http://www.example.com/video/1",
                               clock="[05/Mar/2024:00:10:00 +0800]")])
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert parse.valid_events(df).collect()[0].time == dt.datetime(2024, 3, 5, 0, 10)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_refused_and_warned_records(spark):
    df = lines_df(spark, [
        line("192.0.2.1", "http://www.example.com/video/1", clock="[2024-01-31 23:59:59]"),
        line("192.0.2.2", "http://www.example.com/video/1", clock="[2024-02-01 00:00:00]"),
        line("192.0.2.3", "http://www.example.com/video/1", clock="[2024-04-01 00:00:00]"),
        line("192.0.2.4", "http://www.example.com/"),
        line("192.0.2.5", "http://www.example.com/wenda/x"),
    ])
    got = {(r.seq, r.reason, r.dropped) for r in ingest_diagnostics(df, TierWindow(dt.date(2024, 2, 1))).collect()}
    assert got == {(0, "refused_range", True), (2, "refused_range", True), (3, "short_path", False),
                   (4, "unknown_type", False), (4, "bad_id", False)}


def test_only_reported_records_keep_their_text(spark):
    lines = lines_df(spark, [
        line("203.0.113.1", "http://www.example.com/video/7"),
        line("203.0.113.2", "http://www.example.com/video"),
        line("203.0.113.3", "http://www.example.com/video/7", clock="[2023-03-05 08:15:00]"),
        "too short", None])
    window = TierWindow(dt.date(2024, 2, 1), 2)
    held = reported_text(checked_lines(lines), window)
    texts = {r.seq: r.value for r in lines.collect()}
    got = {r.seq: r.value for r in held.collect()}
    first = min(texts)
    assert got == texts | {first: None}
    assert sorted(map(str, diagnostics_of(held, window).collect())) == sorted(map(str, ingest_diagnostics(lines, window).collect()))
