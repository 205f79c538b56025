"""Keep a standing warehouse: every command works on the tables that the last one left.

    python -m atelier.manage load /data/sites --warehouse /data/dwh --master "local[8]"
    python -m atelier.manage extracts /data/landing --warehouse /data/dwh
    spark-submit --py-files atelier.zip atelier/manage.py update /data/sites --warehouse s3://bucket/dwh

The sites' tables are read from a folder of ``<table>.parquet``, exports from a folder of CSV
files.  On a cluster the session's metastore knows the tables; under a local master a small
catalog is kept beside them.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from atelier import model
from atelier.plans import consolidation, loading, staging
from atelier.plans.jobs import site_sources
from atelier.session import build_session, checkpoint_root
from atelier.sources import csv_exports
from atelier.sources.warehouse import DEFAULT_TABLES, Warehouse

DATABASE = "atelier"
#: What each command does, and what its argument is.
COMMANDS = {
    "load": ("add new rows of the sites' tables and rebuild the mart", "folder of tables"),
    "update": ("apply new and changed rows and refresh the months they touch", "folder of tables"),
    "extracts": ("stage CSV exports and load them, one run per extract date", "folder of exports"),
    "reset": ("drop all tables and stage the newest CSV exports", "folder of exports"),
    "roll-back": ("remove the rows of all runs after a time", "time to keep"),
    "erase": ("empty the warehouse and keep the staging tables", None),
    "show": ("show the mart", None),
}


def standing_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """The warehouse and staging tables at ``location``, created where they are missing."""
    return Warehouse.create(spark, location, {**staging.STAGING_TABLES, **DEFAULT_TABLES}, DATABASE)


def run(wh: Warehouse, command: str, argument: str | None, time: str) -> DataFrame:
    """Carry out one command and return its result."""
    files = lambda: csv_exports.landed_files(wh.spark, argument)
    if command == "load":
        return loading.load_warehouse(wh, site_sources(wh.spark, argument), time)
    if command == "update":
        return loading.upsert_warehouse(wh, site_sources(wh.spark, argument), time)
    if command == "extracts":
        return consolidation.load_by_extract(wh, files())
    if command == "reset":
        return staging.reset_and_stage(files(), wh)
    if command == "roll-back":
        return loading.roll_back(wh, argument)
    if command == "erase":
        return loading.erase_warehouse(wh)
    return wh.table(model.MART_TABLE)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="atelier.manage", description="Run a standing marketplace warehouse.")
    commands = parser.add_subparsers(dest="command", required=True)
    for name, (purpose, argument) in COMMANDS.items():
        command = commands.add_parser(name, help=purpose, description=purpose)
        if argument:
            command.add_argument("argument", help=argument)
        command.add_argument("--warehouse", required=True, help="folder of the warehouse's tables")
        command.add_argument("--at", help="load time of the run; give a stopped run's time to finish it (default: now)")
        command.add_argument("--show", type=int, default=20, help="rows of the result to show")
        command.add_argument("--master", help="Spark master (default: the submit's)")
    args = parser.parse_args(argv)
    local = (args.master or "").startswith("local")
    spark = build_session(args.master, catalog=f"{args.warehouse}/catalog" if local else None)
    checkpoint_root(spark)
    time = args.at or dt.datetime.now(dt.UTC).replace(tzinfo=None).isoformat(sep=" ")
    print(f"{args.command} at {time}")
    run(standing_warehouse(spark, args.warehouse), args.command, getattr(args, "argument", None), time).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
