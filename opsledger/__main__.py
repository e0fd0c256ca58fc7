"""Run one job over stored tables or exported files and write its result.

    spark-submit --py-files opsledger.zip opsledger/__main__.py JOB TABLES_DIR OUTPUT_DIR
    python -m opsledger JOB TABLES_DIR OUTPUT_DIR
    python -m opsledger FILE_JOB FILES OUTPUT_DIR
    python -m opsledger --list

JOB is a job name such as ``sales_by_product`` or ``stream_fraud_store``: any
``<name>_job(spark, tables_dir)`` function of the plan and stream modules. Its
result is written as Parquet. FILE_JOB is one of ``FILE_JOBS``; these read a file,
folder or glob of exports and write their own reports below OUTPUT_DIR.
The master, resources and ``spark.checkpoint.dir`` come from spark-submit.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from opsledger.plans import alerts, fraud, hospital, incidents, messages, sales, weather
from opsledger.session import ensure_utc
from opsledger.streaming import incidents as live_incidents
from opsledger.streaming import jobs as stream_jobs

MODULES = (sales, incidents, hospital, weather, messages, fraud, alerts, stream_jobs)
SUFFIX = "_job"
FILE_JOBS = {
    "sales_files": sales.run_sales_report,
    "incident_files": incidents.run_incident_report,
    "live_incident_files": live_incidents.run_incident_reports,
}


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    found = {}
    for module in MODULES:
        for name, obj in vars(module).items():
            if name.endswith(SUFFIX) and callable(obj) and getattr(obj, "__module__", None) == module.__name__:
                found[name[: -len(SUFFIX)]] = obj
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="opsledger", description="Run one opsledger job over stored tables or exported files.")
    parser.add_argument("job", nargs="?", help="job name, e.g. sales_by_product")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet, or the exports of a file job")
    parser.add_argument("output_dir", nargs="?", help="where the result is written")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        print("\n".join([*jobs, *FILE_JOBS]))
        return 0
    if not (args.job and args.tables_dir and args.output_dir) or args.job not in jobs | FILE_JOBS:
        parser.error(f"give JOB TABLES_DIR OUTPUT_DIR; JOB is one of: {', '.join([*jobs, *FILE_JOBS])}")
    spark = SparkSession.builder.appName(f"opsledger-{args.job}").getOrCreate()
    ensure_utc(spark)
    if args.job in FILE_JOBS:
        FILE_JOBS[args.job](spark, args.tables_dir, args.output_dir)
        return 0
    jobs[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
