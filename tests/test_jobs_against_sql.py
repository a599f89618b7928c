"""Every job with a plain-SQL statement returns exactly the statement's rows."""

import os

import pytest

from clicktier.plans import jobs
from clicktier.plans import sql_equivalents as sql
from clicktier.streaming import jobs as stream_jobs
from tests.helpers import assert_same_rows, duck

CASES = [
    (jobs.log_records, sql.LOG_RECORDS_SQL),
    (jobs.extracted_fields, sql.EXTRACTED_FIELDS_SQL),
    (jobs.on_site_fields, sql.ON_SITE_FIELDS_SQL),
    (jobs.unblocked_fields, sql.UNBLOCKED_FIELDS_SQL),
    (jobs.typed_events, sql.TYPED_EVENTS_SQL),
    (jobs.hot_admission, sql.HOT_ADMISSION_SQL),
    (jobs.batch_ingest, sql.BATCH_INGEST_EVENTS_SQL),
    (jobs.ingest_diagnostics, sql.INGEST_DIAGNOSTICS_SQL),
    (jobs.duplicate_events, sql.DUPLICATE_EVENTS_SQL),
    (jobs.heavy_hitters, sql.HEAVY_HITTERS_SQL),
    (jobs.referer_hosts, sql.REFERER_HOSTS_SQL),
    (jobs.late_arrivals, sql.LATE_ARRIVALS_SQL),
    (jobs.ingest_quality, sql.INGEST_QUALITY_SQL),
    (jobs.publish_records, sql.PUBLISH_RECORDS_SQL),
    (jobs.shard_and_retime, sql.SHARD_AND_RETIME_SQL),
    (jobs.ip_regions, sql.IP_REGIONS_SQL),
    (jobs.ip_ranges_check, sql.IP_RANGES_CHECK_SQL),
    (jobs.profiles_from_events, sql.PROFILES_FROM_EVENTS_SQL),
    (jobs.insert_profiles, sql.INSERT_PROFILES_SQL),
    (jobs.insert_events, sql.INSERT_EVENTS_SQL),
    (jobs.event_view, sql.EVENT_VIEW_SQL),
    (jobs.year_to_date_events, sql.YEAR_TO_DATE_SQL),
    (jobs.time_range_events, sql.TIME_RANGE_SQL),
    (jobs.enriched_events, sql.ENRICHED_SQL),
    (jobs.advance_boundary, sql.ADVANCED_VIEW_SQL),
    (jobs.archive_month, sql.ARCHIVE_MONTH_SQL),
    (jobs.roll_month, sql.ROLL_MONTH_SQL),
    (jobs.shift_hot_window, sql.SHIFT_HOT_WINDOW_SQL),
    (jobs.roll_month_catch_up, sql.CATCH_UP_SQL),
    (jobs.partition_stats, sql.PARTITION_STATS_SQL),
    (jobs.hot_cold_reconciliation, sql.RECONCILIATION_SQL),
    (jobs.partition_consistency, sql.PARTITION_CONSISTENCY_SQL),
    (jobs.daily_active_visitors, sql.DAILY_ACTIVE_VISITORS_SQL),
    (jobs.daily_traffic_by_content_type, sql.DAILY_TRAFFIC_SQL),
    (jobs.monthly_event_counts, sql.MONTHLY_COUNTS_SQL),
    (jobs.top_content_by_visits, sql.TOP_CONTENT_SQL),
    (jobs.province_visitor_counts, sql.PROVINCE_VISITORS_SQL),
    (jobs.province_content_rollup, sql.PROVINCE_ROLLUP_SQL),
    (jobs.hourly_traffic_profile, sql.HOURLY_PROFILE_SQL),
    (jobs.new_visitor_daily_counts, sql.NEW_VISITOR_DAILY_SQL),
    (jobs.visitor_activity_summary, sql.ACTIVITY_SUMMARY_SQL),
    (jobs.unknown_content_types, sql.UNKNOWN_TYPES_SQL),
    (jobs.profile_coverage, sql.PROFILE_COVERAGE_SQL),
    (jobs.visit_counts, sql.VISIT_COUNTS_SQL),
    (jobs.frequent_video_tag, sql.FREQUENT_VIDEO_TAG_SQL),
    (jobs.frequent_video_tag_unbounded, sql.FREQUENT_VIDEO_UNBOUNDED_SQL),
    (jobs.new_visitor_tag, sql.NEW_VISITOR_TAG_SQL),
    (jobs.frequent_video_backfill, sql.FREQUENT_VIDEO_BACKFILL_SQL),
    (jobs.new_visitor_backfill, sql.NEW_VISITOR_BACKFILL_SQL),
    (jobs.tag_changes, sql.TAG_CHANGES_SQL),
    (jobs.tag_matrix, sql.TAG_MATRIX_SQL),
    (jobs.sessions, sql.SESSIONS_SQL),
    (jobs.visit_streaks, sql.STREAKS_SQL),
    (jobs.weekly_cohort_retention, sql.COHORT_RETENTION_SQL),
    (jobs.recover_refused_events, sql.RECOVER_REFUSED_SQL),
    (jobs.repair_profiles, sql.REPAIR_PROFILES_SQL),
    (jobs.content_next_steps, sql.NEXT_STEPS_SQL),
    (jobs.uploader_lateness, sql.UPLOADER_LATENESS_SQL),
    (jobs.endpoint_health, sql.ENDPOINT_HEALTH_SQL),
    (jobs.monthly_visitor_flow, sql.VISITOR_FLOW_SQL),
    (jobs.request_bursts, sql.REQUEST_BURSTS_SQL),
    (jobs.shared_addresses, sql.SHARED_ADDRESSES_SQL),
    (jobs.rebuild_warehouse, sql.REBUILD_WAREHOUSE_SQL),
    (stream_jobs.stream_log_records, sql.LOG_RECORDS_SQL),
    (stream_jobs.stream_ingest, sql.STREAM_INGEST_SQL),
    (stream_jobs.stream_first_seen, sql.FIRST_SEEN_SQL),
    (stream_jobs.stream_enriched_events, sql.STREAM_ENRICHED_SQL),
    (stream_jobs.stream_daily_event_counts, sql.STREAM_DAILY_COUNTS_SQL),
    (stream_jobs.stream_frequent_video, sql.STREAM_FREQUENT_VIDEO_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, statement):
    path = os.path.join(data_root, folder)
    assert_same_rows(job(spark, path), duck(path), statement)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_uploader_quality_matches_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    assert_same_rows(jobs.uploader_quality(spark, path), duck(path), sql.UPLOADER_QUALITY_SQL)


ZONE_SENSITIVE = [(jobs.late_arrivals, sql.LATE_ARRIVALS_SQL), (jobs.ingest_quality, sql.INGEST_QUALITY_SQL),
                  (jobs.hourly_traffic_profile, sql.HOURLY_PROFILE_SQL),
                  (jobs.weekly_cohort_retention, sql.COHORT_RETENTION_SQL),
                  (jobs.shard_and_retime, sql.SHARD_AND_RETIME_SQL)]


@pytest.mark.parametrize("job,statement", ZONE_SENSITIVE, ids=[c[0].__name__ for c in ZONE_SENSITIVE])
def test_results_do_not_depend_on_session_zone(spark, data_root, job, statement):
    path = os.path.join(data_root, "sf0.001")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert_same_rows(job(spark, path), duck(path), statement)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_referer_path_errors_match_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    assert_same_rows(jobs.referer_path_errors(spark, path), duck(path), sql.REFERER_PATH_ERRORS_SQL)
