"""Staging site exports into typed staging tables with a quarantine and a load report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier import model
from atelier.sources import csv_exports
from atelier.sources.warehouse import DEFAULT_TABLES, Warehouse

QUARANTINE_TABLE = "staging_rejects"
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("source_path", T.StringType()),
    T.StructField("record_no", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("field", T.StringType()),
])
STAGING_TABLES = {
    **{name: (schema, None) for name, schema in model.SITE_SCHEMAS.items()},
    QUARANTINE_TABLE: (QUARANTINE_SCHEMA, None),
}
ALL_SITES = list(model.SITE_SCHEMAS)
#: What identifies the records of each site table; an order has several.
SITE_KEYS = {
    "craft_market_craftsmans": "craftsman_id", "craft_market_customers": "customer_id", "craft_market_masters_products": "product_id",
    "craft_market_orders_customers": "order_id", model.WIDE_TABLE: "order_id",
}


def create_staging(spark, location: str) -> Warehouse:
    """A catalog database with a staging table for each site table, and the quarantine table."""
    return Warehouse.create(spark, location, STAGING_TABLES)


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stage_sources(files: DataFrame, staging: Warehouse, tables: list[str] = csv_exports.STAGING_TABLES) -> DataFrame:
    """Replace each staging table with the accepted records of its newest exports.

    Fails before any write when a table has no export file.  Rejected records
    go to the quarantine table with file, record number and reason.  Returns
    per table: files used, records read, accepted and rejected.
    """
    routes = csv_exports.route_files(files, tables).checkpoint()
    csv_exports.require_routes(routes, tables)
    parsed = csv_exports.parse_exports(files, tables, routes=routes)
    for t in tables:
        staging.replace(t, csv_exports.accepted(parsed[t], model.SITE_SCHEMAS[t]))
    staging.replace(QUARANTINE_TABLE, union_all([csv_exports.rejected(parsed[t]) for t in tables]))
    counts = union_all([csv_exports.file_counts(parsed[t], routes.where(F.col("table_name") == t)) for t in tables])
    return counts.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("rows_read").alias("rows_read"),
        F.sum("rows_accepted").alias("rows_accepted"),
        F.sum("rows_rejected").alias("rows_rejected"),
    )


def stage_table(files: DataFrame, staging: Warehouse, table: str) -> DataFrame:
    """Replace one staging table with the accepted records of its newest exports, in one step."""
    routes = csv_exports.route_files(files, [table])
    csv_exports.require_routes(routes, [table])
    parsed = csv_exports.parse_exports(files, [table])[table]
    staging.replace(table, csv_exports.accepted(parsed, model.SITE_SCHEMAS[table]))
    return staging.table(table)


def reset_and_stage(files: DataFrame, wh: Warehouse, tables: list[str] = ALL_SITES) -> DataFrame:
    """Start afresh: recreate all source and warehouse tables from their declared columns, then stage the newest exports.

    The exports are found and parsed before the first table is dropped, so a missing or
    unreadable one fails while everything still stands.  Returns one row per recreated table:
    ``layer, table_name, row_count, rows_rejected``.
    """
    routes = csv_exports.route_files(files, tables).checkpoint()
    csv_exports.require_routes(routes, tables)
    parsed = csv_exports.parse_exports(files, tables, routes=routes)
    for name, (schema, partition_by) in {**STAGING_TABLES, **DEFAULT_TABLES}.items():
        wh.recreate(name, schema, partition_by)
    for t in tables:
        wh.append(t, csv_exports.accepted(parsed[t], model.SITE_SCHEMAS[t]))
    wh.append(QUARANTINE_TABLE, union_all([csv_exports.rejected(parsed[t]) for t in tables]))
    rejected = wh.table(QUARANTINE_TABLE).groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_rejected"))
    counts = union_all([
        wh.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
        for layer, names in (("source", tables), ("warehouse", DEFAULT_TABLES)) for name in names
    ])
    return counts.join(rejected, "table_name", "left").select(
        "layer", "table_name", "row_count", F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected")
    )


def stage_extract(files: DataFrame, wh: Warehouse, extract_date: str, tables: list[str] = ALL_SITES) -> None:
    """Replace the staging tables that have exports of one date by their accepted records; the others keep their rows.

    The quarantine keeps the rejected records of earlier extracts.  Repeating an extract changes no row.
    """
    routes = csv_exports.matching_files(files, tables).where(F.col("extract_date") == extract_date).checkpoint()
    staged = [r[0] for r in routes.select("table_name").distinct().collect()]
    parsed = csv_exports.parse_exports(files, staged, routes=routes)
    for t in staged:
        wh.replace(t, csv_exports.accepted(parsed[t], model.SITE_SCHEMAS[t]))
    earlier = wh.table(QUARANTINE_TABLE).join(routes.select(F.col("path").alias("source_path")), "source_path", "left_anti")
    wh.replace(QUARANTINE_TABLE, union_all([earlier, *[csv_exports.rejected(parsed[t]) for t in staged]]))


def extract_changes(files: DataFrame, wh: Warehouse, tables: dict[str, str] = SITE_KEYS) -> DataFrame:
    """Keys whose records each extract added, changed or removed, compared with the table's extract before.

    A key's content is its set of distinct accepted records.  The records of added and changed keys are written to
    ``changes_<table>`` with their extract date, ready for a load, and rejected ones to the quarantine.
    Returns ``table_name, extract_date, key_id, change, old_records, new_records``.
    """
    routes = csv_exports.matching_files(files, list(tables)).checkpoint()
    dates: dict[str, list[str]] = {}
    for t, date in sorted(tuple(r) for r in routes.select("table_name", "extract_date").distinct().collect()):
        dates.setdefault(t, []).append(date)
    parsed = csv_exports.parse_exports(files, list(tables), routes=routes)
    wh.replace(QUARANTINE_TABLE, union_all([csv_exports.rejected(records) for records in parsed.values()]))
    of_file = routes.select(F.col("path").alias("source_path"), "extract_date")
    logs = []
    for t, key in tables.items():
        columns = model.SITE_SCHEMAS[t].fieldNames()
        records = csv_exports.accepted(parsed[t], model.SITE_SCHEMAS[t]).where(F.col(key).isNotNull()).join(of_file, "source_path")
        # Each distinct record once, with the extracts that hold it.
        held = records.groupBy(*columns).agg(F.collect_set("extract_date").alias("_in")).checkpoint()
        if t not in dates:
            continue
        steps = F.array(*[F.struct(F.lit(new).alias("date"), F.lit(old).alias("before")) for old, new in zip([None, *dates[t]], dates[t])])
        moves = held.select(F.col(key).alias("key_id"), "_in", F.explode(steps).alias("step")).select(
            "key_id", F.col("step.date").alias("extract_date"),
            F.coalesce(F.array_contains("_in", F.col("step.before")), F.lit(False)).cast("int").alias("old"),
            F.array_contains("_in", F.col("step.date")).cast("int").alias("new"),
        ).where("old + new > 0")
        sums = moves.groupBy("extract_date", "key_id").agg(
            F.sum("old").alias("old_records"), F.sum("new").alias("new_records"), F.max(F.col("old") != F.col("new")).alias("differs")
        )
        change = F.when(F.col("old_records") == 0, "added").when(F.col("new_records") == 0, "removed").otherwise("changed")
        log = sums.where("differs").select(F.lit(t).alias("table_name"), "extract_date", "key_id", change.alias("change"), "old_records", "new_records").checkpoint()
        logs.append(log)
        fresh = held.withColumn("extract_date", F.explode("_in")).join(
            log.where("new_records > 0").select(F.col("key_id").alias(key), "extract_date"), [key, "extract_date"], "left_semi"
        )
        wh.define(changes_table(t), T.StructType([*model.SITE_SCHEMAS[t].fields, T.StructField("extract_date", T.StringType())]))
        wh.replace(changes_table(t), fresh)
    return union_all(logs)


def changes_table(table: str) -> str:
    return f"changes_{table}"
