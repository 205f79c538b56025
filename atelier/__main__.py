"""Run one job from the command line.

    python -m atelier platform_monthly_revenue /data/marketplace --master "local[8]"
    spark-submit --py-files atelier.zip atelier/__main__.py craftsman_report /data/marketplace --output /data/out/mart

The job name is any ``(spark, folder)`` function of :mod:`atelier.plans.jobs`.
With ``--output`` the result is written as Parquet; otherwise rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from atelier.plans import jobs
from atelier.session import build_session


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "folder"]
        and inspect.signature(fn).return_annotation in ("DataFrame", DataFrame)
    }


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="atelier", description="Run a marketplace warehouse job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("folder", help="folder holding one <table>.parquet per table")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", default=None, help="Spark master (default: the submit's)")
    args = parser.parse_args(argv)
    spark = build_session(args.master) if args.master else build_session()
    result = known[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
