"""Physical plans: scans are pruned and filtered, joins are hash joins, no Python in batch jobs."""

import datetime as dt

from clicktier.operators import regions, views
from clicktier.plans import jobs
from clicktier.plans.warehouse import Warehouse
from clicktier.session import work_area
from clicktier.sources.tables import InputTables


def plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_region_lookup_is_an_equi_join(spark, sample_dir):
    t = InputTables(spark, sample_dir)
    p = plan(regions.ip_region_join(t.hot_events(), t.ip_ranges()))
    assert "BroadcastHashJoin" in p or "SortMergeJoin" in p
    assert "NestedLoopJoin" not in p


def test_view_pushes_time_filters_into_both_scans(spark, sample_dir):
    df = jobs.time_range_events(spark, sample_dir)
    p = plan(df)
    scans = [line for line in p.split("\n") if "PushedFilters" in line]
    assert len(scans) == 2
    for line in scans:
        assert "GreaterThanOrEqual(time,2024-01-15T00:00)" in line
        assert "LessThan(time,2024-02-15T00:00)" in line


def test_scans_read_only_needed_columns(spark, sample_dir):
    p = plan(jobs.daily_active_visitors(spark, sample_dir))
    assert "ReadSchema: struct<ip:string,time:timestamp_ntz>" in p
    assert "url" not in p.split("ReadSchema")[1].split("\n")[0]


def test_warehouse_view_prunes_partitions(spark, sample_dir):
    t = InputTables(spark, sample_dir)
    wh = Warehouse.create(spark, work_area(spark, "plan"), dt.date(2024, 2, 1))
    wh.load(hot=t.hot_events(), cold=t.cold_events())
    ytd = views.year_to_date(wh.table("event_view"), dt.date(2024, 3, 15))
    p = plan(ytd)
    assert "PartitionFilters: [" in p
    assert p.count("PartitionFilters: []") == 0


def test_batch_jobs_run_no_python(spark, sample_dir):
    for job in [jobs.typed_events, jobs.sessions, jobs.visit_streaks, jobs.ingest_quality,
                jobs.top_content_by_visits, jobs.weekly_cohort_retention, jobs.profiles_from_events]:
        p = plan(job(spark, sample_dir))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p, job.__name__
