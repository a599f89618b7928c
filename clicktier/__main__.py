"""Run one job from the command line.

    python -m clicktier list
    python -m clicktier run daily_active_visitors /data/tables [--out /data/reports/dau] [--show 20]

Every job reads the input tables of ``data_dir`` (``<name>.parquet``). Without
``--out`` the first rows are printed; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from clicktier.plans import jobs as batch_jobs
from clicktier.session import build_session
from clicktier.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    found = {}
    for module in (batch_jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m clicktier", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name}  {doc}".rstrip())
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see 'python -m clicktier list'", file=sys.stderr)
        return 2
    spark = build_session(args.master) if args.master else build_session()
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
