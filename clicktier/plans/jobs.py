"""Entry points: each job reads the tables of one data folder and returns its result.

Every function takes ``(spark, data_dir)`` where ``data_dir`` holds the input
tables as ``<name>.parquet`` (log_lines, ip_ranges, hot_events, cold_events,
profiles). Jobs that write (ingest, tags, tiering) build a fresh warehouse in
the shared work area, load the folder's tables into it, run, and return what
they wrote, read back. Default parameters are those of the sample data: the
view boundary 2024-02-01, the run date 2024-03-15 and the move to 2024-03-01.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktier.config import DEFAULT_RULES, TierWindow, add_months
from clicktier.operators import (audience, behaviour, diagnostics, next_steps, parse, recommendations, regions, reports, reshape,
                                 service, tags, views)
from clicktier.operators.keys import hot_range_admission
from clicktier.plans import ingest, rebuild, recovery, tiering
from clicktier.plans.warehouse import Warehouse
from clicktier.schemas import HOT_COLUMNS, PROFILE_COLUMNS
from clicktier.session import work_area
from clicktier.sources.lines import read_lines
from clicktier.sources.tables import InputTables
from clicktier.sources.topic import publish, topic_records

VIEW_BOUNDARY = dt.date(2024, 2, 1)
RUN_DATE = dt.date(2024, 3, 15)
MOVE_TO = dt.date(2024, 3, 1)


def _tables(spark: SparkSession, data_dir: str) -> InputTables:
    return InputTables(spark, data_dir)


def _view(spark: SparkSession, data_dir: str, boundary: dt.date = VIEW_BOUNDARY,
          start: dt.datetime | dt.date | None = None, end: dt.datetime | dt.date | None = None) -> DataFrame:
    t = _tables(spark, data_dir)
    return views.event_view(t.hot_events(), t.cold_events(), boundary, start, end)


def _warehouse(spark: SparkSession, data_dir: str, label: str, boundary: dt.date = VIEW_BOUNDARY,
               hot: bool = True, cold: bool = True, profiles: bool = True) -> Warehouse:
    t = _tables(spark, data_dir)
    wh = Warehouse.create(spark, work_area(spark, label), boundary)
    return wh.load(hot=t.hot_events() if hot else None, cold=t.cold_events() if cold else None,
                   profiles=t.profiles() if profiles else None)


def _tag_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A warehouse that receives tag snapshots only; events and profiles are read where they lie."""
    return Warehouse.create(spark, work_area(spark, label), VIEW_BOUNDARY)


# ---- reading and parsing the log ----------------------------------------

def log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log records (seq, value, received_at) with a fixed schema; text unchanged, nulls kept."""
    return read_lines(spark, _tables(spark, data_dir).path("log_lines"))


def extracted_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw time, address, referer and size text of every line with at least 12 tokens."""
    return parse.log_extract(_tables(spark, data_dir).log_lines())


def on_site_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted rows whose referer is an absolute URL on the site host."""
    return parse.referer_host_filter(extracted_fields(spark, data_dir))


def unblocked_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-site rows without the blocked client addresses."""
    return parse.blocked_ip_filter(on_site_fields(spark, data_dir))


def typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid typed events with content type and id; bad sizes and clocks dropped."""
    return parse.event_format(unblocked_fields(spark, data_dir))


def ingest_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dropped, refused or doubtful record with its reason."""
    return diagnostics.ingest_diagnostics(_tables(spark, data_dir).log_lines(), TierWindow(VIEW_BOUNDARY))


def hot_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-write events with whether the hot tier's window admits them."""
    firsts = ingest.first_events(_tables(spark, data_dir).log_lines())
    return hot_range_admission(firsts, TierWindow(VIEW_BOUNDARY))


def publish_records(spark: SparkSession, data_dir: str, topic: str = "weblogs",
                    bootstrap_servers: str | None = None) -> DataFrame:
    """The records a replay publishes to ``topic``; written to Kafka when servers are given."""
    records = topic_records(_tables(spark, data_dir).log_lines(), topic)
    if bootstrap_servers:
        publish(records, bootstrap_servers)
    return records


def batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill: deduplicated events of the whole log written as day-partitioned Parquet."""
    out = work_area(spark, "batch-ingest")
    return ingest.batch_ingest(_tables(spark, data_dir).log_lines(), out)


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address-and-second keys reached by several records, and the record kept."""
    return reports.duplicate_event_report(parse.valid_events(_tables(spark, data_dir).log_lines()))


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 addresses with the most records, to spot proxies and robots."""
    return reports.heavy_hitter_visitors(_tables(spark, data_dir).log_lines())


def referer_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referer hosts of the log lines and whether the site filter keeps them."""
    return reports.referer_host_breakdown(extracted_fields(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late valid events arrive compared with their clock, per arrival day."""
    checked = parse.checked_lines(_tables(spark, data_dir).log_lines(), DEFAULT_RULES, keep=("received_at",))
    return reports.late_arrival_report(checked.where(F.col("reason").isNull()))


def ingest_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: records, copies, drops per reason, events and new keys."""
    return diagnostics.ingest_daily_quality_report(_tables(spark, data_dir).log_lines())


def referer_path_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referer paths the content rules flag, ranked per warning."""
    return diagnostics.referer_path_errors(_tables(spark, data_dir).log_lines())


def uploader_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per edge host and arrival day: records, copies, drops and events."""
    return diagnostics.uploader_quality_report(_tables(spark, data_dir).log_lines())


def shard_and_retime(spark: SparkSession, data_dir: str, shards: int = 3,
                     start: dt.datetime = dt.datetime(2024, 3, 1)) -> DataFrame:
    """Cut the archive into shards and write one folder per shard; returns the rows written."""
    lines = _tables(spark, data_dir).log_lines().where(F.col("value").isNotNull()).select("seq", "value")
    positioned = reshape.positions(lines)
    n = lines.count()
    out = work_area(spark, "replay-shards")
    reshape.shard_and_retime(positioned, shards, start, n).write.partitionBy("shard").parquet(f"{out}/shards")
    return spark.read.schema("pos BIGINT, value STRING, shard INT").parquet(f"{out}/shards").select("shard", "pos", "value")


# ---- addresses and profiles -----------------------------------------------

def ip_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province of every distinct hot-tier address from the range directory."""
    t = _tables(spark, data_dir)
    return regions.ip_region_join(t.hot_events(), t.ip_ranges())


def ip_ranges_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing directory rows; they are written to a quarantine folder beside the clean rows."""
    ranges = _tables(spark, data_dir).ip_ranges()
    failing = regions.validate_ranges(ranges).checkpoint(eager=True)
    out = work_area(spark, "ip-ranges")
    failing.write.parquet(f"{out}/quarantine")
    ranges.join(failing.select("start_ip", "end_ip", "region"), ["start_ip", "end_ip", "region"],
                "left_anti").write.parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/quarantine")


def profiles_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor profiles rebuilt from stored events: first day and province."""
    t = _tables(spark, data_dir)
    view = _view(spark, data_dir)
    firsts = view.groupBy("ip").agg(F.to_date(F.min("time")).alias("register_day"))
    return regions.lookup_province(firsts, t.ip_ranges()).select(*PROFILE_COLUMNS)


def insert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append admitted new events to the hot tier, first write wins; returns the appended rows."""
    wh = _warehouse(spark, data_dir, "insert-events", cold=False, profiles=False)
    firsts = ingest.first_events(_tables(spark, data_dir).log_lines())
    return ingest.insert_events_if_absent(wh, firsts)


def insert_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add profiles of addresses first seen in the log; stored profiles never change."""
    t = _tables(spark, data_dir)
    wh = _warehouse(spark, data_dir, "insert-profiles", hot=False, cold=False)
    days = ingest.first_seen_days(parse.valid_events(t.log_lines()))
    ingest.insert_profiles_if_absent(wh, days, t.ip_ranges())
    return wh.table("profiles")


def recover_refused_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save valid events outside the hot tier's window: late ones in the cold tier, early ones until their month opens."""
    wh = _warehouse(spark, data_dir, "recovery", hot=False, profiles=False)
    return recovery.recover_refused(wh, ingest.first_events(_tables(spark, data_dir).log_lines()))


def repair_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lost profiles, correct first days that are too late, and refresh provinces; returns the profile table."""
    wh = _warehouse(spark, data_dir, "profile-repair")
    recovery.repair_profiles(wh, _tables(spark, data_dir).ip_ranges())
    return wh.table("profiles")


def rebuild_warehouse(spark: SparkSession, data_dir: str, run_date: dt.date = dt.date(2024, 3, 22)) -> DataFrame:
    """Rebuild events, profiles and tags from the log archive alone; returns what each visitor has in the new warehouse."""
    t = _tables(spark, data_dir)
    wh = rebuild.rebuild_warehouse(spark, work_area(spark, "rebuild"), t.log_lines(), t.ip_ranges(), VIEW_BOUNDARY, run_date)
    return rebuild.visitor_places(wh, run_date)


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the warehouse tables and views; returns their columns."""
    return _warehouse(spark, data_dir, "warehouse").describe()


# ---- views ------------------------------------------------------------------

def event_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """All events: hot rows from the boundary month on, placed cold rows before it."""
    return _view(spark, data_dir)


def year_to_date_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of the run date's year before the run date."""
    return _ytd(spark, data_dir)


def time_range_events(spark: SparkSession, data_dir: str,
                      start: dt.datetime | None = dt.datetime(2024, 1, 15),
                      end: dt.datetime | None = dt.datetime(2024, 2, 15)) -> DataFrame:
    """Events in a half-open time range, reading only partitions that can hold them."""
    return _view(spark, data_dir, start=start, end=end)


def enriched_events(spark: SparkSession, data_dir: str, view_name: str = "event_external_view") -> DataFrame:
    """Events with their visitor's profile, also registered as a temporary SQL view."""
    enriched = views.enrich(_view(spark, data_dir), _tables(spark, data_dir).profiles())
    enriched.createOrReplaceTempView(view_name)
    return spark.table(view_name)


# ---- tags -------------------------------------------------------------------

def _ytd(spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    return _view(spark, data_dir, start=dt.date(run_date.year, 1, 1), end=run_date)


def frequent_video_tag(spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Visitors with at least 100 video events this year, stored as the run date's snapshot."""
    wh = _tag_warehouse(spark, "tag-video")
    members = tags.frequent_video(_ytd(spark, data_dir, run_date), run_date)
    wh.replace_day("tag_frequent_video", run_date, members, ["ip"])
    return _tag_day(wh, "tag_frequent_video", run_date)


def frequent_video_tag_unbounded(spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """The video tag over all cold rows of the year plus hot rows before the run date."""
    wh, t = _tag_warehouse(spark, "tag-video-unbounded"), _tables(spark, data_dir)
    rows = views.unbounded_year_reads(t.hot_events(), t.cold_events(), run_date)
    members = tags.frequent_video(rows, run_date)
    wh.replace_day("tag_frequent_video", run_date, members, ["ip"])
    return _tag_day(wh, "tag_frequent_video", run_date)


def new_visitor_tag(spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Visitors first seen in the seven days before the run date, stored as its snapshot."""
    wh = _tag_warehouse(spark, "tag-new")
    members = tags.new_visitors(_tables(spark, data_dir).profiles(), run_date)
    wh.replace_day("tag_new_visitors", run_date, members, ["ip"])
    return _tag_day(wh, "tag_new_visitors", run_date)


def _tag_day(wh: Warehouse, table: str, day: dt.date) -> DataFrame:
    return wh.table(table).where((F.col("year") == day.year) & (F.col("month") == day.month)
                                 & (F.col("day") == day.day))


def _days(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def frequent_video_backfill(spark: SparkSession, data_dir: str, first: dt.date = dt.date(2024, 3, 1),
                            last: dt.date = RUN_DATE) -> DataFrame:
    """The video tag recomputed for every day of a range in one pass."""
    wh = _tag_warehouse(spark, "tag-video-backfill")
    year = _view(spark, data_dir, start=dt.date(first.year, 1, 1), end=last)
    members = tags.stamped(tags.frequent_video_over_range(year, first, last))
    wh.replace_days("tag_frequent_video", members.checkpoint(eager=True), _days(first, last), ["ip"])
    return _tag_range(wh, "tag_frequent_video", first, last)


def new_visitor_backfill(spark: SparkSession, data_dir: str, first: dt.date = dt.date(2024, 2, 1),
                         last: dt.date = RUN_DATE) -> DataFrame:
    """The new-visitor tag recomputed for every day of a range in one pass."""
    wh = _tag_warehouse(spark, "tag-new-backfill")
    members = tags.stamped(tags.new_visitors_over_range(_tables(spark, data_dir).profiles(), first, last))
    wh.replace_days("tag_new_visitors", members.checkpoint(eager=True), _days(first, last), ["ip"])
    return _tag_range(wh, "tag_new_visitors", first, last)


def _tag_range(wh: Warehouse, table: str, first: dt.date, last: dt.date) -> DataFrame:
    d = F.make_date("year", "month", "day")
    return wh.table(table).where((d >= F.lit(first)) & (d <= F.lit(last)))


def _members_around(spark: SparkSession, data_dir: str, run_date: dt.date) -> DataFrame:
    prev = run_date - dt.timedelta(days=1)
    view = _view(spark, data_dir, start=dt.date(prev.year, 1, 1), end=run_date)
    profiles = _tables(spark, data_dir).profiles()
    video = tags.frequent_video_over_range(view, prev, run_date).withColumn("tag", F.lit("frequent_video"))
    new = tags.new_visitors_over_range(profiles, prev, run_date).withColumn("tag", F.lit("new_visitors"))
    return video.unionByName(new)


def tag_changes(spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Who joined or left each tag between the day before and the run date."""
    return tags.membership_changes(_members_around(spark, data_dir, run_date), run_date)


def tag_matrix(spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Per tagged visitor, which tags hold at the run date."""
    video = tags.visit_threshold(_ytd(spark, data_dir, run_date))
    new = tags.new_visitor_ips(_tables(spark, data_dir).profiles(), run_date)
    return tags.tag_matrix(video, new)


def visit_counts(spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Per visitor, events and video events this year before the run date."""
    return tags.visit_counts(_ytd(spark, data_dir, run_date))


# ---- tiering ----------------------------------------------------------------

def archive_month(spark: SparkSession, data_dir: str, month_end: dt.date = MOVE_TO) -> DataFrame:
    """Append last month's hot events to the cold tier without duplicating keys."""
    t, first = _tables(spark, data_dir), add_months(month_end, -1)
    wh = Warehouse.create(spark, work_area(spark, "archive"), VIEW_BOUNDARY)
    wh.load(hot=views.time_range(t.hot_events(), first, month_end), cold=views.time_range(t.cold_events(), first, month_end))
    return tiering.archive_month(wh, month_end)


def shift_hot_window(spark: SparkSession, data_dir: str, new_start: dt.date = MOVE_TO) -> DataFrame:
    """Drop the archived month from the hot tier and admit the next month."""
    wh = _warehouse(spark, data_dir, "shift", cold=False, profiles=False)
    tiering.shift_hot_window(wh, new_start)
    return wh.table("events_hot").select(*HOT_COLUMNS)


def advance_boundary(spark: SparkSession, data_dir: str, boundary: dt.date = MOVE_TO) -> DataFrame:
    """Store a new boundary month and redefine the event view at it."""
    wh = _warehouse(spark, data_dir, "boundary", profiles=False)
    wh.set_boundary(boundary)
    return wh.table("event_view")


def roll_month(spark: SparkSession, data_dir: str, boundary: dt.date = MOVE_TO) -> DataFrame:
    """The whole monthly move; returns the cold rows of the moved month."""
    wh = _warehouse(spark, data_dir, "roll", profiles=False)
    return tiering.roll_month(wh, boundary)


def roll_month_catch_up(spark: SparkSession, data_dir: str, target: dt.date = dt.date(2024, 4, 1)) -> DataFrame:
    """Move missed months one at a time up to a target boundary."""
    wh = _warehouse(spark, data_dir, "catch-up", profiles=False)
    return tiering.roll_month_catch_up(wh, target)


def partition_stats(spark: SparkSession, data_dir: str, month: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Row statistics of the cold partitions of one month, kept in the catalog."""
    wh = Warehouse.create(spark, work_area(spark, "stats"), VIEW_BOUNDARY)
    wh.load(cold=_tables(spark, data_dir).cold_events().where((F.col("year") == month.year) & (F.col("month") == month.month)))
    return tiering.partition_stats(wh, month)


def hot_cold_reconciliation(spark: SparkSession, data_dir: str, month_end: dt.date = MOVE_TO) -> DataFrame:
    """Hot events of a month the cold tier lacks; empty means safe to drop."""
    t = _tables(spark, data_dir)
    start = add_months(month_end, -1)
    hot = views.time_range(t.hot_events(), start, month_end).select("ip", "time")
    cold = views.time_range(t.cold_events(), start, month_end).select("ip", "time")
    return hot.join(cold, ["ip", "time"], "left_anti").distinct()


def partition_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cold rows whose partition values disagree with their time."""
    return reports.partition_consistency_check(_tables(spark, data_dir).cold_events())


def cold_tier_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite affected cold partitions so each event appears once, in its own day."""
    wh = _warehouse(spark, data_dir, "repair", hot=False, profiles=False)
    tiering.repair_cold_tier(wh)
    return wh.table("events_cold")


# ---- service reports -----------------------------------------------------------

def uploader_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th percentile of arrival lag per edge host and arrival day."""
    return service.uploader_lateness(_tables(spark, data_dir).log_lines())


def endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily requests, errors and slow responses per requested path."""
    return service.endpoint_health(_tables(spark, data_dir).log_lines())


def request_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest sixty seconds of each address, to find robots."""
    return audience.request_bursts(_tables(spark, data_dir).log_lines())


def shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses that several user accounts share, so that their profile describes a crowd."""
    return audience.shared_addresses(_tables(spark, data_dir).log_lines())


# ---- reports over the event view ---------------------------------------------

def daily_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct visitors per day."""
    return reports.daily_active_visitors(_view(spark, data_dir))


def approx_daily_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-estimated distinct visitors per day (exact for small days)."""
    return reports.approx_daily_active_visitors(_view(spark, data_dir))


def visitor_sketch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-estimated distinct visitors per week and per month."""
    return reports.visitor_sketch_rollup(_view(spark, data_dir))


def daily_traffic_by_content_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and content type: events, visitors and traffic."""
    return reports.daily_traffic_by_content_type(_view(spark, data_dir))


def content_next_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each content item, the ten items visitors most often open next."""
    return next_steps.content_next_steps(_view(spark, data_dir))


def content_recommendations(spark: SparkSession, data_dir: str, until: dt.date = MOVE_TO) -> DataFrame:
    """For each visitor, ten unopened items they most likely open next."""
    return recommendations.content_recommendations(_view(spark, data_dir, end=until), until)


def monthly_visitor_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, how many visitors are new, stayed, came back or were lost."""
    return audience.monthly_visitor_flow(_view(spark, data_dir))


def monthly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct visitors per month."""
    return reports.monthly_event_counts(_view(spark, data_dir))


def top_content_by_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most visited items per month and known content type."""
    return reports.top_content_by_visits(_view(spark, data_dir))


def province_visitor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors and events per province of the visitor profile."""
    return reports.province_visitor_counts(_view(spark, data_dir), _tables(spark, data_dir).profiles())


def province_content_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and traffic by province and type, with subtotals and a total."""
    return reports.province_content_rollup(_view(spark, data_dir), _tables(spark, data_dir).profiles())


def hourly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and mean response size per hour of the day."""
    return reports.hourly_traffic_profile(_view(spark, data_dir))


def new_visitor_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """New profiles per registration day and the running total."""
    return reports.new_visitor_daily_counts(_tables(spark, data_dir).profiles())


def visitor_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor: first and last time, events, active days, video events, traffic."""
    return reports.visitor_activity_summary(_view(spark, data_dir))


def traffic_percentiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of response size per type."""
    return reports.traffic_percentiles_by_type(_view(spark, data_dir))


def unknown_content_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content types outside the known ones, with events and visitors."""
    return reports.unknown_content_types(_view(spark, data_dir))


def profile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, events and addresses without a profile."""
    return reports.profile_coverage_report(_view(spark, data_dir), _tables(spark, data_dir).profiles())


def weekly_cohort_retention(spark: SparkSession, data_dir: str, until: dt.date = RUN_DATE) -> DataFrame:
    """Weekly retention of visitors by the week they were first seen."""
    return reports.weekly_cohort_retention(_view(spark, data_dir), _tables(spark, data_dir).profiles(), until)


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits cut into sessions at more than 30 minutes of silence."""
    return behaviour.sessionize(_view(spark, data_dir))


def visit_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's longest run of consecutive active days."""
    return behaviour.visit_streaks(_view(spark, data_dir))


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors grouped by the mix of content types they view."""
    return behaviour.visitor_segments(_view(spark, data_dir))


def daily_traffic_forecast(spark: SparkSession, data_dir: str, last_day: dt.date = dt.date(2024, 3, 14)) -> DataFrame:
    """Forecast of daily events per content type for the next week."""
    history = _view(spark, data_dir, start=last_day - dt.timedelta(days=27), end=last_day + dt.timedelta(days=1))
    return behaviour.daily_traffic_forecast(history, last_day, history_days=28)


def frequent_video_propensity(spark: SparkSession, data_dir: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Likelihood that each visitor reaches the video threshold by year end."""
    return behaviour.frequent_video_propensity(_ytd(spark, data_dir, as_of), as_of)


