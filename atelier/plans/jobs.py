"""Runnable jobs over a folder of Parquet tables (site extracts and a warehouse snapshot).

Each job takes ``(spark, folder)``, where ``folder`` holds one
``<table>.parquet`` per table, and returns a DataFrame.  Jobs that write
restore the warehouse snapshot into a fresh catalog database under the
session's checkpoint folder first, so the input folder is only read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from atelier import model
from atelier.functions import timestamp_literal
from atelier.operators import identity
from atelier.plans import consolidation, estimates, history, loading, mart, models, reports, staging
from atelier.session import new_workspace
from atelier.sources import csv_exports
from atelier.sources.snapshot import Snapshot
from atelier.sources.warehouse import DEFAULT_TABLES, Warehouse

#: The moment the folders' extracts were taken: the load time of a run on them, and the day buyer ages refer to.
SNAPSHOT_TIME, SNAPSHOT_DAY = "2025-01-01 00:00:00", "2025-01-01"
#: The last run that a rollback keeps.
KEEP_UNTIL = "2024-04-01 00:00:00"

WAREHOUSE_TABLES = [
    model.CRAFTSMEN.table, model.CUSTOMERS.table, model.PRODUCTS.table, model.ORDERS.table, model.LOAD_LOG_TABLE,
]
SITE_TABLES = [
    "craft_market_craftsmans", "craft_market_customers", "craft_market_masters_products", "craft_market_orders_customers",
]


def restored_warehouse(spark: SparkSession, folder: str, label: str, names: list[str] | None = None) -> Warehouse:
    """A writable warehouse filled from the snapshot tables of ``folder``."""
    wh = Warehouse.create(spark, new_workspace(spark, label))
    return wh.restore(folder, names if names is not None else WAREHOUSE_TABLES)


def site_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four site tables the warehouse loads read, by name."""
    snap = Snapshot(spark, folder)
    return {name: snap[name] for name in SITE_TABLES}


def craftsman_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mart from the warehouse tables and store it, partitioned by period."""
    snap = Snapshot(spark, folder)
    report = mart.craftsman_report(snap["f_orders"], snap["d_products"], snap["d_customers"], snap["d_craftsmans"], SNAPSHOT_DAY)
    wh = Warehouse.create(spark, new_workspace(spark, "mart"), {model.MART_TABLE: (model.MART_SCHEMA, "report_period")})
    wh.overwrite(model.MART_TABLE, report)
    return wh.table(model.MART_TABLE)


def craftsman_report_compat(spark: SparkSession, folder: str) -> DataFrame:
    """The mart in its legacy form, for reconciling older reports (repeats and ties included)."""
    snap = Snapshot(spark, folder)
    return mart.craftsman_report_compat(snap["f_orders"], snap["d_products"], snap["d_customers"], snap["d_craftsmans"], SNAPSHOT_DAY)


def craftsman_report_filled_months(spark: SparkSession, folder: str) -> DataFrame:
    """The mart with a zero row for every month a craftsman had no orders, between first and last."""
    snap = Snapshot(spark, folder)
    report = mart.craftsman_report(snap["f_orders"], snap["d_products"], snap["d_customers"], snap["d_craftsmans"], SNAPSHOT_DAY)
    return mart.fill_empty_months(report)


def read_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the mart, then return it as stored."""
    return craftsman_report(spark, folder)


def _load_one(spark: SparkSession, folder: str, spec: model.EntitySpec) -> DataFrame:
    wh = restored_warehouse(spark, folder, f"load-{spec.table}", [spec.table])
    source = Snapshot(spark, folder)[spec.source]
    if spec is model.ORDERS:
        loading.load_facts(wh, source, SNAPSHOT_TIME)
    else:
        loading.load_dimension(wh, source, spec, SNAPSHOT_TIME)
    return wh.table(spec.table)


def load_dim_craftsmen(spark: SparkSession, folder: str) -> DataFrame:
    """Add craftsmen the warehouse lacks; returns d_craftsmans after the run."""
    return _load_one(spark, folder, model.CRAFTSMEN)


def load_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Add customers the warehouse lacks; returns d_customers after the run."""
    return _load_one(spark, folder, model.CUSTOMERS)


def load_dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Add products the warehouse lacks; returns d_products after the run."""
    return _load_one(spark, folder, model.PRODUCTS)


def load_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Add every distinct line of orders the warehouse lacks; returns f_orders after the run."""
    return _load_one(spark, folder, model.ORDERS)


def incremental_load_compat(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy new-key load of the craftsman dimension; returns d_craftsmans after one run."""
    wh = restored_warehouse(spark, folder, "load-compat", [model.CRAFTSMEN.table])
    loading.load_dimension_compat(wh, Snapshot(spark, folder)[model.CRAFTSMEN.source], model.CRAFTSMEN, SNAPSHOT_TIME)
    return wh.table(model.CRAFTSMEN.table)


def load_audit_append(spark: SparkSession, folder: str) -> DataFrame:
    """Record a run in the load log; returns the log after the run."""
    wh = restored_warehouse(spark, folder, "load-log", [model.LOAD_LOG_TABLE])
    loading.record_run(wh, SNAPSHOT_TIME)
    return wh.table(model.LOAD_LOG_TABLE)


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """A whole warehouse run; returns the rebuilt mart."""
    wh = restored_warehouse(spark, folder, "load-warehouse")
    return loading.load_warehouse(wh, site_sources(spark, folder), SNAPSHOT_TIME, SNAPSHOT_DAY)


def erase_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Empty the warehouse tables the folder holds (a mart too, when there is one); returns the emptied tables."""
    snap = Snapshot(spark, folder)
    names = [n for n in WAREHOUSE_TABLES + [model.MART_TABLE] if snap.has(n)]
    tables = {n: spec for n, spec in DEFAULT_TABLES.items() if n in names}
    wh = Warehouse.create(spark, new_workspace(spark, "erase"), tables)
    wh.restore(folder, names)
    return loading.erase_warehouse(wh)


def refresh_mart_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mart, load the sites, recompute only the touched periods; returns the mart."""
    wh = restored_warehouse(spark, folder, "refresh")
    loading.rebuild_mart(wh, SNAPSHOT_DAY)
    return loading.refresh_mart(wh, site_sources(spark, folder), SNAPSHOT_TIME, SNAPSHOT_DAY)


def _upsert_dim(spark: SparkSession, folder: str, spec: model.EntitySpec) -> DataFrame:
    wh = restored_warehouse(spark, folder, f"upsert-{spec.table}", [spec.table])
    return loading.upsert_dimension(wh, Snapshot(spark, folder)[spec.source], spec, SNAPSHOT_TIME)


def upsert_dim_craftsmen(spark: SparkSession, folder: str) -> DataFrame:
    """Apply new and changed craftsmen; one current row per key."""
    return _upsert_dim(spark, folder, model.CRAFTSMEN)


def upsert_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Apply new and changed customers; one current row per key."""
    return _upsert_dim(spark, folder, model.CUSTOMERS)


def upsert_dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Apply new and changed products; one current row per key."""
    return _upsert_dim(spark, folder, model.PRODUCTS)


def upsert_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the lines of changed and new orders; returns f_orders after the run."""
    wh = restored_warehouse(spark, folder, "upsert-orders", [model.ORDERS.table])
    loading.upsert_facts(wh, Snapshot(spark, folder)[model.ORDERS.source], SNAPSHOT_TIME)
    return wh.table(model.ORDERS.table)


def upsert_fact_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """What each month of the fact loses and gains when changed and new orders are applied."""
    wh = restored_warehouse(spark, folder, "upsert-months", [model.ORDERS.table])
    return loading.upsert_facts(wh, Snapshot(spark, folder)[model.ORDERS.source], SNAPSHOT_TIME)


def upsert_load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mart, apply the sites' changed and new rows, refresh only the touched periods; returns the mart."""
    wh = restored_warehouse(spark, folder, "upsert-warehouse")
    loading.rebuild_mart(wh, SNAPSHOT_DAY)
    return loading.upsert_warehouse(wh, site_sources(spark, folder), SNAPSHOT_TIME, SNAPSHOT_DAY)


def roll_back_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mart, take back every run after the first quarter of 2024, and return the mart as it is then."""
    wh = restored_warehouse(spark, folder, "roll-back")
    loading.rebuild_mart(wh, SNAPSHOT_DAY)
    return loading.roll_back(wh, KEEP_UNTIL, SNAPSHOT_DAY)


def load_product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each product with the time it was valid."""
    wh = restored_warehouse(spark, folder, "product-history", [model.PRODUCTS.table])
    return history.load_product_history(wh, Snapshot(spark, folder)[model.PRODUCTS.source], SNAPSHOT_TIME)


# -- reports ------------------------------------------------------------------

def revenue_at_order_price(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales per craftsman at the prices of the order days and at today's."""
    snap = Snapshot(spark, folder)
    versions = history.product_versions(snap[model.PRODUCTS.table], snap[model.PRODUCTS.source], SNAPSHOT_TIME)
    return history.revenue_at_order_price(snap[model.ORDERS.table], versions)


def warehouse_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """What each warehouse run loaded into every table."""
    snap = Snapshot(spark, folder)
    return history.run_history(snap[model.LOAD_LOG_TABLE], {name: snap[name] for name in history.RUN_COUNTS.values()})


def _warehouse_inputs(spark: SparkSession, folder: str):
    snap = Snapshot(spark, folder)
    return snap["f_orders"], snap["d_products"], snap["d_customers"], snap["d_craftsmans"]


def platform_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Marketplace gross sales, fee, payout, orders and active craftsmen per month."""
    snap = Snapshot(spark, folder)
    return reports.platform_monthly_revenue(snap["f_orders"], snap["d_products"])


def craftsman_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each craftsman's whole history in one row."""
    return reports.craftsman_lifetime_summary(*_warehouse_inputs(spark, folder))


def customer_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each buyer's whole history in one row."""
    snap = Snapshot(spark, folder)
    return reports.customer_lifetime_summary(snap["f_orders"], snap["d_products"], snap["d_customers"])


def craftsman_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each first-order-month cohort of craftsmen still selling k months later."""
    return reports.craftsman_cohort_retention(Snapshot(spark, folder)["f_orders"])


def category_monthly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales per product category."""
    snap = Snapshot(spark, folder)
    return reports.category_monthly_report(snap["f_orders"], snap["d_products"])


def customer_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly report per buyer."""
    snap = Snapshot(spark, folder)
    return reports.customer_report(snap["f_orders"], snap["d_products"], snap["d_customers"])


def top_craftsmen_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best-selling craftsmen per month."""
    snap = Snapshot(spark, folder)
    return reports.top_craftsmen_by_month(snap["f_orders"], snap["d_products"])


def repeat_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Returning buyers per craftsman."""
    return reports.repeat_customers(Snapshot(spark, folder)["f_orders"])


def status_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order-status spellings per table and whether the mart counts them."""
    snap = Snapshot(spark, folder)
    names = ["craft_market_orders_customers", "craft_market_wide", "f_orders"]
    return reports.status_quality_report({n: snap[n] for n in names})


def late_orders_affected_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Past periods that late new orders of the extract will change."""
    snap = Snapshot(spark, folder)
    return reports.late_orders_affected_periods(snap["craft_market_orders_customers"], snap["f_orders"])


def mart_reconcile_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Check per period that mart money adds up to fact sales; raises on a mismatch."""
    check = reports.mart_reconcile_fact(*_warehouse_inputs(spark, folder)).checkpoint()
    return reports.assert_reconciled(check)


def dim_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension keys that earlier loads stored more than once."""
    snap = Snapshot(spark, folder)
    return reports.dim_duplicate_keys({s.table: (snap[s.table], s.key) for s in loading.DIMENSIONS})


def completion_time_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Completion-time distribution of done lines per category."""
    snap = Snapshot(spark, folder)
    return reports.completion_time_distribution(snap["f_orders"], snap["d_products"])


def cross_site_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, orders and buyers per craftsman on sites 2 and 1."""
    snap = Snapshot(spark, folder)
    return reports.cross_site_sales({2: snap["craft_market_orders_customers"], 1: snap["craft_market_wide"]})


def fact_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys without a dimension row."""
    return reports.fact_orphan_keys(*_warehouse_inputs(spark, folder))


def source_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids listed with differing values inside one site table."""
    snap = Snapshot(spark, folder)
    return reports.source_key_conflicts({
        "craft_market_craftsmans": (snap["craft_market_craftsmans"], "craftsman_id"),
        "craft_market_customers": (snap["craft_market_customers"], "customer_id"),
        "craft_market_masters_products": (snap["craft_market_masters_products"], "product_id"),
    })


def product_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose catalogue price differs from the warehouse price."""
    snap = Snapshot(spark, folder)
    return reports.product_price_changes(snap["craft_market_masters_products"], snap["d_products"])


def order_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose statuses in the extract differ from the warehouse's."""
    snap = Snapshot(spark, folder)
    return reports.order_status_changes(snap["craft_market_orders_customers"], snap["f_orders"])


def filter_like_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files named as complete exports."""
    return reports.filter_like_prefix(Snapshot(spark, folder)["source_files"])


def join_left_on_expr(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse craftsmen with the catalogue products they make."""
    snap = Snapshot(spark, folder)
    return reports.craftsman_products(snap["d_craftsmans"], snap["craft_market_masters_products"])


def sort_multi_key(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension listed by category then id, numbered."""
    return reports.numbered_listing(
        Snapshot(spark, folder)["d_products"], ["product_type", "product_id"], ["product_type", "product_id"]
    )


# -- staging of landed exports --------------------------------------------------

def _files(spark: SparkSession, folder: str) -> DataFrame:
    return Snapshot(spark, folder)["source_files"]


def route_source_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export files of each staging table's newest extract; raises if a table has none."""
    routes = csv_exports.route_files(_files(spark, folder)).checkpoint()
    csv_exports.require_routes(routes)
    return routes


def scan_csv_header(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, well-formed order-line records of the newest order exports."""
    table = "craft_market_orders_customers"
    parsed = csv_exports.parse_exports(_files(spark, folder), [table])[table]
    return csv_exports.accepted(parsed, model.SOURCE_SCHEMAS[table])


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected record of the newest exports with its reason."""
    parsed = csv_exports.parse_exports(_files(spark, folder))
    return staging.union_all([csv_exports.rejected(df) for df in parsed.values()])


def stage_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the customer staging table with its newest exports' accepted records."""
    table = "craft_market_customers"
    wh = staging.create_staging(spark, new_workspace(spark, "staging"))
    wh.restore(folder, [table])
    return staging.stage_table(_files(spark, folder), wh, table)


def insert_with_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Customer records where empty or absent fields take the column default (address: 'unknown')."""
    table = "craft_market_customers"
    parsed = csv_exports.parse_exports(
        _files(spark, folder), [table], defaults={table: {"customer_address": "unknown"}}
    )[table]
    return csv_exports.accepted(parsed, model.SOURCE_SCHEMAS[table])


def agg_load_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records read, accepted and rejected per staged export file."""
    files = _files(spark, folder)
    routes = csv_exports.route_files(files).checkpoint()
    parsed = csv_exports.parse_exports(files, routes=routes)
    return staging.union_all([
        csv_exports.file_counts(df, routes.where(routes.table_name == t)) for t, df in parsed.items()
    ])


def stage_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the four site tables from their newest exports; returns counts per table."""
    wh = staging.create_staging(spark, new_workspace(spark, "staging"))
    return staging.stage_sources(_files(spark, folder), wh)


def _all_files(spark: SparkSession, folder: str) -> DataFrame:
    snap = Snapshot(spark, folder)
    return snap["source_files"].unionByName(snap["source1_files"])


def reset_and_stage_all_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Recreate all source and warehouse tables, stage the newest exports of the three sites; returns rows per table."""
    return staging.reset_and_stage(_all_files(spark, folder), restored_warehouse(spark, folder, "reset"))


def extract_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that each export of the three sites added, changed or removed."""
    return staging.extract_changes(_all_files(spark, folder), staging.create_staging(spark, new_workspace(spark, "changes")))


def load_warehouse_by_extract(spark: SparkSession, folder: str) -> DataFrame:
    """From the landed exports of the three sites to the mart, one run per extract date; returns the mart."""
    wh = Warehouse.create(spark, new_workspace(spark, "by-extract"), {**staging.STAGING_TABLES, **DEFAULT_TABLES})
    return consolidation.load_by_extract(wh, _all_files(spark, folder), dt.datetime.fromisoformat(SNAPSHOT_TIME), SNAPSHOT_DAY)


# -- consolidation of the three sites ---------------------------------------------

def _sites(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    snap = Snapshot(spark, folder)
    return {name: snap[name] for name in [*SITE_TABLES, "craft_market_wide"]}


def consolidate_craftsmen(spark: SparkSession, folder: str) -> DataFrame:
    """One craftsman record per id from the three sites."""
    s = _sites(spark, folder)
    return consolidation.consolidate_craftsmen(s["craft_market_craftsmans"], s["craft_market_masters_products"], s["craft_market_wide"])


def consolidate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """One customer record per id from the three sites."""
    s = _sites(spark, folder)
    return consolidation.consolidate_customers(s["craft_market_customers"], s["craft_market_orders_customers"], s["craft_market_wide"])


def consolidate_products(spark: SparkSession, folder: str) -> DataFrame:
    """One product record per id from sites 2 and 1."""
    s = _sites(spark, folder)
    return consolidation.consolidate_products(s["craft_market_masters_products"], s["craft_market_wide"])


def consolidate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines of sites 2 and 1, each order from one site."""
    s = _sites(spark, folder)
    return consolidation.consolidate_orders(s["craft_market_orders_customers"], s["craft_market_wide"])


def load_warehouse_consolidated(spark: SparkSession, folder: str) -> DataFrame:
    """A warehouse run loading the merged entities of all three sites; returns the mart."""
    wh = restored_warehouse(spark, folder, "load-consolidated")
    return consolidation.load_warehouse_consolidated(wh, _sites(spark, folder), SNAPSHOT_TIME, SNAPSHOT_DAY)


# -- estimates and identities -------------------------------------------------------

def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers per craftsman and month."""
    return estimates.approx_distinct_customers(Snapshot(spark, folder)["f_orders"])


def buyers_by_month_span(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buyers over every span of months, from summaries stored once per month."""
    wh = Warehouse.create(spark, new_workspace(spark, "buyers"), {})
    estimates.store_monthly_buyers(Snapshot(spark, folder)["f_orders"], wh)
    return estimates.buyers_by_month_span(wh)


def approx_median_completion_days(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median completion days per craftsman."""
    return estimates.approx_median_completion_days(Snapshot(spark, folder)["f_orders"])


def approx_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Categories with a large share of each month's lines."""
    snap = Snapshot(spark, folder)
    return estimates.approx_top_categories(snap["f_orders"], snap["d_products"])


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of order value per month."""
    snap = Snapshot(spark, folder)
    return estimates.approx_order_value_quantiles(snap["f_orders"], snap["d_products"])


def _identities(spark: SparkSession, folder: str, tables: list[str], prefix: str) -> DataFrame:
    snap = Snapshot(spark, folder)
    cols = [f"{prefix}_id", f"{prefix}_name", f"{prefix}_birthday", f"{prefix}_email"]
    records = staging.union_all([snap[t].select(*cols) for t in tables])
    return identity.resolve_identities(records, *cols)


def resolve_customer_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids of the three sites linked into identities."""
    return _identities(spark, folder, ["craft_market_customers", "craft_market_orders_customers", "craft_market_wide"], "customer")


def resolve_craftsman_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Craftsman ids of the three sites linked into identities."""
    return _identities(spark, folder, ["craft_market_craftsmans", "craft_market_masters_products", "craft_market_wide"], "craftsman")


# -- table sinks ----------------------------------------------------------------------

def sink_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append every site craftsman row, stamped with the run time, to d_craftsmans."""
    wh = restored_warehouse(spark, folder, "sink-append", [model.CRAFTSMEN.table])
    batch = Snapshot(spark, folder)[model.CRAFTSMEN.source].withColumn("load_dttm", timestamp_literal(SNAPSHOT_TIME))
    wh.append(model.CRAFTSMEN.table, batch)
    return wh.table(model.CRAFTSMEN.table)


def sink_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Replace d_products by the site catalogue's product rows in one step."""
    wh = restored_warehouse(spark, folder, "sink-overwrite", [model.PRODUCTS.table])
    batch = (
        Snapshot(spark, folder)[model.PRODUCTS.source]
        .select(*model.PRODUCT_COLUMNS)
        .withColumn("load_dttm", timestamp_literal(SNAPSHOT_TIME))
    )
    wh.replace(model.PRODUCTS.table, batch)
    return wh.table(model.PRODUCTS.table)


def truncate_keep_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Empty f_orders, keeping its definition; returns the table as read back."""
    wh = restored_warehouse(spark, folder, "truncate", [model.ORDERS.table])
    wh.truncate(model.ORDERS.table)
    return wh.table(model.ORDERS.table)


# -- predictions ------------------------------------------------------------------------

def predict_order_not_done(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each line of an open order ends not_done, learnt from finished orders."""
    snap = Snapshot(spark, folder)
    return models.predict_order_not_done(snap["f_orders"], snap["d_products"], snap["d_customers"], SNAPSHOT_DAY)


def forecast_craftsman_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Next month's payout per craftsman from the trend of their filled monthly mart history."""
    snap = Snapshot(spark, folder)
    report = mart.craftsman_report(snap["f_orders"], snap["d_products"], snap["d_customers"], snap["d_craftsmans"], SNAPSHOT_DAY)
    return models.forecast_next_month(models.monthly_payouts(mart.fill_empty_months(report)))
