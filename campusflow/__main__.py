"""Run one report or job from the command line.

    python -m campusflow unit_scorecard --source /data/backoffice --output /reports/scorecard
    spark-submit -m campusflow graduation_sync_run --source ... --run-date 2020-07-31 \\
        --state hdfs:///state/graduation

A report is written to ``--output`` (Parquet, or CSV with ``--format csv``)
or shown when no output is given; a job writes its own tables and prints
what it wrote.
"""

from __future__ import annotations

import argparse

from campusflow.plans import analytics, audits, jobs, reconciliation, segments
from campusflow.session import build_session
from campusflow.sinks.files import write_report

REPORT_MODULES = (analytics, reconciliation, audits, segments)
JOBS = {
    "student_analytics_run": lambda spark, a: jobs.student_analytics_run(spark, a.source, a.output),
    "graduation_sync_run": lambda spark, a: jobs.graduation_sync_run(
        spark, a.source, a.run_date, state_dir=a.state, run_id=a.run_id,
        max_delete_share=a.max_delete_share),
    "dated_snapshots": lambda spark, a: jobs.dated_snapshots(spark, a.source, a.run_date,
                                                             root=a.output),
}


def find_report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and fn.__code__.co_varnames[:2] == ("spark", "source_dir"):
            return fn
    raise SystemExit(f"unknown report {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="campusflow")
    parser.add_argument("name", help="report or job name")
    parser.add_argument("--source", required=True, help="folder with <table>.parquet files")
    parser.add_argument("--output", help="where to write the report")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--order-by", nargs="*", default=None)
    parser.add_argument("--run-date")
    parser.add_argument("--state", help="state folder of the graduation sync")
    parser.add_argument("--run-id")
    parser.add_argument("--max-delete-share", type=float,
                        help="refuse to delete more than this share of the remote table")
    parser.add_argument("--master")
    args = parser.parse_args(argv)

    spark = build_session(f"campusflow-{args.name}", master=args.master)
    if args.name in JOBS:
        JOBS[args.name](spark, args).show(truncate=False)
        return
    df = find_report(args.name)(spark, args.source)
    if args.output:
        write_report(df, args.output, fmt=args.format, order_by=args.order_by)
        print(f"wrote {args.output}")
    else:
        df.show(50, truncate=False)
        print("at most the first 50 rows are shown; --output writes all")


if __name__ == "__main__":
    main()
