"""The command-line runner lists every job with a purpose and writes results."""

import os
import tempfile

from clicktier.__main__ import available_jobs, main


def test_every_job_is_listed_with_a_purpose():
    jobs = available_jobs()
    assert {"stream_ingest", "roll_month", "sessions", "frequent_video_tag"} <= set(jobs)
    assert all((fn.__doc__ or "").strip() for fn in jobs.values())


def test_run_writes_parquet(spark, sample_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir="/tmp"), "hourly")
    assert main(["run", "hourly_traffic_profile", sample_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
