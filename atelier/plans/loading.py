"""Warehouse pipelines: load new keys, log the run, rebuild or refresh the mart, erase.

A run has one load timestamp, which its caller names: a new time for a new run,
the same time to finish a stopped one.  Buyer ages are as of today unless
``as_of`` is given.  Each step is restart-safe on its own:

* dimension loads add only keys the table lacks, so a rerun adds what a
  stopped run did not;
* the fact load adds the lines of orders unseen before the run, minus lines
  this run already wrote, so a rerun after a stopped write adds exactly the
  missing lines;
* the load log is written after the loads and only if the run is not logged;
* the mart is rewritten in full (or by period) from the warehouse tables.

A second run with the same inputs and timestamp therefore changes nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier import model
from atelier.functions import report_period, timestamp_literal
from atelier.operators import incremental
from atelier.plans.mart import craftsman_report
from atelier.sources.monthly import MONTH
from atelier.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DIMENSIONS = (model.CRAFTSMEN, model.CUSTOMERS, model.PRODUCTS)
ERASE_ORDER = (
    model.MART_TABLE, model.ORDERS.table, model.CRAFTSMEN.table,
    model.CUSTOMERS.table, model.PRODUCTS.table, model.LOAD_LOG_TABLE,
)

#: Periods that changes have touched since the mart was last brought in line.
PENDING_PERIODS_TABLE = "pending_report_periods"
PENDING_PERIODS = T.StructType([T.StructField(MONTH, T.StringType())])


def _append_counted(wh: Warehouse, table: str, rows: DataFrame, load_ts) -> int:
    """Append ``rows``, which are stamped with ``load_ts``, and return how many were written.

    The count compares the run's stored rows before and after, which reads one
    column of the files that hold its load time.
    """
    stamped = lambda: wh.table(table).where(F.col("load_dttm") == timestamp_literal(load_ts)).count()
    before = stamped()
    wh.append(table, rows)
    added = stamped() - before
    log.info("%s: %d rows added", table, added)
    return added


def load_dimension(wh: Warehouse, source: DataFrame, spec: model.EntitySpec, load_ts) -> int:
    """Append the keys ``spec.table`` lacks (see :func:`incremental.new_key_rows`); returns the rows added."""
    return _append_counted(wh, spec.table, incremental.new_key_rows(source, wh.table(spec.table), spec, load_ts), load_ts)


def load_dimension_compat(wh: Warehouse, source: DataFrame, spec: model.EntitySpec, load_ts) -> None:
    """Append with the legacy rule (see :func:`incremental.new_key_rows_compat`)."""
    fresh = incremental.new_key_rows_compat(source, wh.table(spec.table), spec, load_ts)
    wh.append(spec.table, fresh.checkpoint())


def load_facts(wh: Warehouse, source: DataFrame, load_ts) -> int:
    """Append every distinct line of orders the fact lacks; returns the lines added."""
    fresh = incremental.new_order_lines(source, wh.table(model.ORDERS.table), load_ts)
    return _append_counted(wh, model.ORDERS.table, fresh, load_ts)


def record_run(wh: Warehouse, load_ts) -> None:
    """Add the run to the load log once (next id, the run's timestamp)."""
    entry = incremental.load_log_entry(wh.table(model.LOAD_LOG_TABLE), load_ts).checkpoint()
    wh.append(model.LOAD_LOG_TABLE, entry)


def report_from(wh: Warehouse, as_of=None, orders: DataFrame | None = None, dimensions_current: bool = False) -> DataFrame:
    """The mart computed from the warehouse tables (optionally from a subset of fact rows).

    With ``dimensions_current``, dimensions are known to hold one row per key.
    """
    return craftsman_report(
        orders if orders is not None else wh.table(model.ORDERS.table),
        wh.table(model.PRODUCTS.table),
        wh.table(model.CUSTOMERS.table),
        wh.table(model.CRAFTSMEN.table),
        as_of,
        dimensions_current,
    )


def rebuild_mart(wh: Warehouse, as_of=None) -> DataFrame:
    """Rewrite the whole mart table from the warehouse; returns the stored mart."""
    wh.overwrite(model.MART_TABLE, report_from(wh, as_of))
    return wh.table(model.MART_TABLE)


def load_sources(wh: Warehouse, sources: dict[str, DataFrame], load_ts) -> dict[str, int]:
    """The four loads: three dimensions, then the fact; returns rows added per table."""
    added = {spec.table: load_dimension(wh, sources[spec.source], spec, load_ts) for spec in DIMENSIONS}
    added[model.ORDERS.table] = load_facts(wh, sources[model.ORDERS.source], load_ts)
    return added


def load_warehouse(wh: Warehouse, sources: dict[str, DataFrame], load_ts, as_of=None) -> DataFrame:
    """One warehouse run: the four loads, the log entry, a full mart rebuild.

    ``sources`` maps site table names to DataFrames.  Restarting a stopped run
    with the same inputs and ``load_ts`` finishes it; the end state equals one
    uninterrupted run.
    """
    load_sources(wh, sources, load_ts)
    record_run(wh, load_ts)
    return rebuild_mart(wh, as_of)


def erase_warehouse(wh: Warehouse) -> DataFrame:
    """Empty the mart, fact, dimensions and load log, keeping their definitions.

    Returns one row per emptied table: its name, its row count afterwards and
    its column names in order.
    """
    done = []
    for name in ERASE_ORDER:
        if wh.exists(name):
            wh.truncate(name)
            done.append(name)
    parts = [
        wh.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(",".join(wh.columns(name))).alias("column_names")
        )
        for name in done
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _watermark(wh: Warehouse):
    return wh.table(model.LOAD_LOG_TABLE).agg(F.max("load_dttm")).collect()[0][0]


def periods_using(wh: Warehouse, spec: model.EntitySpec, keys: DataFrame) -> DataFrame:
    """Report periods with fact rows that use one of the dimension keys; reads the fact's key column only."""
    fact = wh.monthly(model.ORDERS.table).read().select(MONTH, spec.key)
    return fact.join(keys.select(spec.key), spec.key, "left_semi").select(MONTH).distinct()


def affected_periods(wh: Warehouse, since) -> DataFrame:
    """Report periods whose mart rows change because of rows loaded after ``since``.

    A new fact row changes its own period.  Files hold the rows of one run or
    of replaced months, so the scan for them skips most files by their load times.  A
    dimension row loaded later can change the current version of its key, so
    every period where the key occurs is recomputed.
    """
    after = (F.col("load_dttm") > since) if since is not None else F.lit(True)
    periods = wh.monthly(model.ORDERS.table).read().where(after).select(MONTH)
    for spec in DIMENSIONS:
        keys = wh.table(spec.table).where(after).select(spec.key).distinct()
        if not keys.isEmpty():
            periods = periods.unionByName(periods_using(wh, spec, keys))
    return periods.distinct()


def refresh_periods(wh: Warehouse, periods: list[str | None], as_of=None, dimensions_current: bool = False) -> DataFrame:
    """Recompute some periods of the mart from those months of the fact; returns the stored mart.

    Periods are replaced with a dynamic partition overwrite; one left without rows is dropped.
    """
    if periods:
        fresh = report_from(wh, as_of, wh.table(model.ORDERS.table, periods), dimensions_current).checkpoint()
        wh.overwrite(model.MART_TABLE, fresh, dynamic=True)
        kept = {r[0] for r in fresh.select(MONTH).distinct().collect()}
        wh.drop_partitions(model.MART_TABLE, MONTH, [p for p in periods if p not in kept])
    return wh.table(model.MART_TABLE)


def refresh_mart(wh: Warehouse, sources: dict[str, DataFrame], load_ts, as_of=None) -> DataFrame:
    """Load new rows, then recompute only the mart periods they touch; the result equals a full rebuild."""
    since = _watermark(wh)
    load_sources(wh, sources, load_ts)
    mart = refresh_periods(wh, [r[0] for r in affected_periods(wh, since).collect()], as_of)
    record_run(wh, load_ts)
    return mart


def upsert_dimension(wh: Warehouse, source: DataFrame, spec: model.EntitySpec, load_ts) -> DataFrame:
    """Apply new and changed rows, keeping one current row per key; one-step replace."""
    wh.replace(spec.table, incremental.upsert_dimension(source, wh.table(spec.table), spec, load_ts))
    return wh.table(spec.table)


def no_note(periods: list[str | None]) -> None:
    """Nothing to note about periods that are about to change."""


def upsert_facts(wh: Warehouse, source: DataFrame, load_ts, note: Callable[[list[str | None]], None] = no_note) -> DataFrame:
    """Replace every line of changed or new orders, rewriting only the months that lose or gain lines.

    All these months are switched in one step.  ``note`` is told about them just before.
    Returns per month: ``report_period, lines_before, lines_removed, lines_added, lines_after``.
    """
    fact = wh.monthly(model.ORDERS.table)
    changed = incremental.changed_orders(source, fact.read()).checkpoint()
    fresh = incremental.lines_of(changed, source, load_ts).checkpoint()
    lines = lambda rows, before, removed, added: rows.select(MONTH, before.alias("before"), removed.alias("removed"), added.alias("added"))
    zero, one = F.lit(0), F.lit(1)
    stored = fact.read().select(MONTH, model.ORDERS.key).join(changed.withColumn("_changed", one), model.ORDERS.key, "left")
    gone = lines(stored, one, F.coalesce("_changed", zero), zero)
    come = lines(fresh.withColumn(MONTH, report_period()), zero, zero, one)
    sums = gone.unionByName(come).groupBy(MONTH).agg(*[F.sum(c).alias(f"lines_{c}") for c in ("before", "removed", "added")]).checkpoint()
    months = [r[0] for r in sums.where("lines_removed + lines_added > 0").select(MONTH).collect()]
    if months:
        note(months)
        fact.replace(wh.table(model.ORDERS.table, months).join(changed, model.ORDERS.key, "left_anti").unionByName(fresh), months)
    return sums.withColumn("lines_after", F.expr("lines_before - lines_removed + lines_added"))


def note_periods(wh: Warehouse, periods: list[str | None]) -> None:
    """Write down periods whose mart rows are about to be out of date."""
    wh.define(PENDING_PERIODS_TABLE, PENDING_PERIODS)
    wh.append(PENDING_PERIODS_TABLE, wh.spark.createDataFrame([(p,) for p in periods], PENDING_PERIODS))


def refresh_noted_periods(wh: Warehouse, as_of=None, dimensions_current: bool = False) -> DataFrame:
    """Recompute the mart periods written down since the last refresh, also by runs that stopped; returns the stored mart."""
    wh.define(PENDING_PERIODS_TABLE, PENDING_PERIODS)
    mart = refresh_periods(wh, [r[0] for r in wh.table(PENDING_PERIODS_TABLE).distinct().collect()], as_of, dimensions_current)
    wh.truncate(PENDING_PERIODS_TABLE)
    return mart


def upsert_warehouse(wh: Warehouse, sources: dict[str, DataFrame], load_ts, as_of=None) -> DataFrame:
    """One run that applies changed source rows as well as new ones, then refreshes only the mart periods they touch.

    Every table is compared with its new version first.  The periods that use a changed
    row, in its old or new state, are written down before the table is switched.  So a run
    that stopped anywhere is finished by repeating it: what is already switched no
    longer differs, but its periods are still known.  The run is logged last; repeating
    a logged run changes nothing.  Returns the stored mart.
    """
    for spec in DIMENSIONS:
        after = incremental.marked_upsert(sources[spec.source], wh.table(spec.table), spec, load_ts).checkpoint()
        keys = after.where(incremental.CHANGED).select(spec.key)
        if not keys.isEmpty():
            note_periods(wh, [r[0] for r in periods_using(wh, spec, keys).collect()])
            wh.replace(spec.table, after)
    upsert_facts(wh, sources[model.ORDERS.source], load_ts, lambda periods: note_periods(wh, periods))
    # A dimension that was not switched has one row per key already.
    mart = refresh_noted_periods(wh, as_of, dimensions_current=True)
    record_run(wh, load_ts)
    return mart


def roll_back(wh: Warehouse, keep_until, as_of=None) -> DataFrame:
    """Remove every row loaded after ``keep_until`` from the warehouse and its load log; returns the mart without them.

    Only months of the fact with such rows are rewritten, and only periods that used a
    removed row are recomputed.  The log comes last, so a stopped rollback is finished by repeating it.
    """
    later = F.col("load_dttm") > timestamp_literal(keep_until)
    periods = [r[0] for r in affected_periods(wh, timestamp_literal(keep_until)).collect()]
    if periods:
        note_periods(wh, periods)
    fact = wh.monthly(model.ORDERS.table)
    months = [r[0] for r in fact.read().where(later).select(MONTH).distinct().collect()]
    if months:
        fact.replace(wh.table(model.ORDERS.table, months).where(~F.coalesce(later, F.lit(False))), months)
    # Dimension rows tell which periods are out of date, so they go after these are written down.
    for spec in DIMENSIONS:
        _keep_rows(wh, spec.table, later)
    mart = refresh_noted_periods(wh, as_of)
    _keep_rows(wh, model.LOAD_LOG_TABLE, later)
    return mart


def _keep_rows(wh: Warehouse, table: str, unwanted: Column) -> None:
    """Replace a table by its other rows, if it has unwanted ones."""
    if not wh.table(table).where(unwanted).isEmpty():
        wh.replace(table, wh.table(table).where(~F.coalesce(unwanted, F.lit(False))))


# ---------------------------------------------------------------------------
# DuckDB statements of the tables after a run, over tables registered under
# their names; the run timestamp is 2025-01-01 00:00:00.
# ---------------------------------------------------------------------------

_TS = "TIMESTAMP '2025-01-01 00:00:00'"


def _least_sql(relation: str, key: str, columns: list[str]) -> str:
    order = ", ".join(f"{c} ASC NULLS LAST" for c in columns if c != key)
    cols = ", ".join(columns)
    return (
        f"(SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn "
        f"FROM (SELECT DISTINCT {cols} FROM {relation} WHERE {key} IS NOT NULL) AS d) AS r WHERE rn = 1)"
    )


def new_keys_sql(spec: model.EntitySpec, source: str | None = None, target: str | None = None) -> str:
    """The dimension after a new-key load."""
    source = source or spec.source
    target = target or spec.table
    chosen = _least_sql(source, spec.key, list(spec.columns))
    return (
        f"SELECT * FROM {target} UNION ALL "
        f"SELECT s.*, {_TS} AS load_dttm FROM {chosen} AS s "
        f"WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE t.{spec.key} = s.{spec.key})"
    )


def new_orders_sql(source: str = "craft_market_orders_customers", target: str = "f_orders") -> str:
    """The fact after a new-order load."""
    cols = ", ".join(model.ORDER_COLUMNS)
    return (
        f"SELECT * FROM {target} UNION ALL "
        f"SELECT DISTINCT {cols}, {_TS} AS load_dttm FROM {source} s "
        f"WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {target} t WHERE t.order_id = s.order_id)"
    )


LOAD_DIM_CRAFTSMEN_SQL = new_keys_sql(model.CRAFTSMEN)
LOAD_DIM_CUSTOMERS_SQL = new_keys_sql(model.CUSTOMERS)
LOAD_DIM_PRODUCTS_SQL = new_keys_sql(model.PRODUCTS)
LOAD_FACT_ORDERS_SQL = new_orders_sql()

INCREMENTAL_LOAD_COMPAT_SQL = f"""
SELECT * FROM d_craftsmans UNION ALL
SELECT s.*, {_TS} AS load_dttm FROM (SELECT DISTINCT {", ".join(model.CRAFTSMAN_COLUMNS)} FROM craft_market_craftsmans) AS s
WHERE NOT EXISTS (SELECT 1 FROM d_craftsmans t WHERE t.craftsman_id = s.craftsman_id)
"""

LOAD_AUDIT_APPEND_SQL = f"""
SELECT * FROM load_dates_craftsman_report_datamart UNION ALL
SELECT CAST(coalesce(max(id), 0) + 1 AS BIGINT) AS id, {_TS} AS load_dttm FROM load_dates_craftsman_report_datamart
"""


def _upsert_dimension_sql(spec: model.EntitySpec) -> str:
    cols = list(spec.columns)
    chosen = _least_sql(spec.source, spec.key, cols)
    same = " AND ".join(f"s.{c} IS NOT DISTINCT FROM t.{c}" for c in cols)
    others = ", ".join(f"{c} ASC NULLS LAST" for c in cols if c != spec.key)
    latest = (
        lambda rel: f"(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {spec.key} "
        f"ORDER BY load_dttm DESC, {others}) AS rn FROM {rel}) AS x WHERE rn = 1)"
    )
    return f"""
WITH s AS {chosen},
same AS (SELECT t.* FROM s JOIN {spec.table} t ON {same}),
kept AS {latest("same")}
SELECT * FROM {latest(spec.table)} AS c WHERE {spec.key} NOT IN (SELECT {spec.key} FROM s)
UNION ALL SELECT * FROM kept
UNION ALL SELECT s.*, {_TS} AS load_dttm FROM s WHERE {spec.key} NOT IN (SELECT {spec.key} FROM kept)
"""


UPSERT_DIM_CRAFTSMEN_SQL = _upsert_dimension_sql(model.CRAFTSMEN)
UPSERT_DIM_CUSTOMERS_SQL = _upsert_dimension_sql(model.CUSTOMERS)
UPSERT_DIM_PRODUCTS_SQL = _upsert_dimension_sql(model.PRODUCTS)

_OCOLS = ", ".join(model.ORDER_COLUMNS)
_CHANGED_ORDERS = f"""
WITH s AS (SELECT DISTINCT {_OCOLS} FROM craft_market_orders_customers WHERE order_id IS NOT NULL),
t AS (SELECT DISTINCT {_OCOLS} FROM f_orders WHERE order_id IS NOT NULL),
chg AS (
  SELECT order_id FROM (SELECT * FROM s EXCEPT SELECT * FROM t) AS a
  UNION
  SELECT order_id FROM (SELECT * FROM t EXCEPT SELECT * FROM s) AS b WHERE order_id IN (SELECT order_id FROM s)
)
"""
UPSERT_FACT_ORDERS_SQL = f"""{_CHANGED_ORDERS}
SELECT * FROM f_orders WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM chg)
UNION ALL
SELECT s.*, {_TS} AS load_dttm FROM s WHERE order_id IN (SELECT order_id FROM chg)
"""

UPSERT_FACT_BY_MONTH_SQL = f"""{_CHANGED_ORDERS}
SELECT report_period, CAST(sum(b) AS BIGINT) AS lines_before, CAST(sum(r) AS BIGINT) AS lines_removed,
  CAST(sum(a) AS BIGINT) AS lines_added, CAST(sum(b - r + a) AS BIGINT) AS lines_after
FROM (
  SELECT strftime(order_created_date, '%Y-%m') AS report_period, 1 AS b,
    CASE WHEN order_id IN (SELECT order_id FROM chg) THEN 1 ELSE 0 END AS r, 0 AS a FROM f_orders
  UNION ALL
  SELECT strftime(order_created_date, '%Y-%m'), 0, 0, 1 FROM s WHERE order_id IN (SELECT order_id FROM chg)
) AS moves GROUP BY 1
"""


def load_warehouse_sql(craftsmen: str, customers: str, products: str, orders: str) -> str:
    """The mart after a warehouse run whose four loads read the given relations."""
    from atelier.plans.mart import craftsman_report_sql

    return craftsman_report_sql(
        orders=f"({new_orders_sql(orders)})",
        products=f"({new_keys_sql(model.PRODUCTS, products)})",
        customers=f"({new_keys_sql(model.CUSTOMERS, customers)})",
        craftsmen=f"({new_keys_sql(model.CRAFTSMEN, craftsmen)})",
    )


LOAD_WAREHOUSE_SQL = load_warehouse_sql(
    "craft_market_craftsmans", "craft_market_customers", "craft_market_masters_products", "craft_market_orders_customers"
)


def _upserted_mart_sql() -> str:
    from atelier.plans.mart import craftsman_report_sql

    tables = {"orders": UPSERT_FACT_ORDERS_SQL, "products": UPSERT_DIM_PRODUCTS_SQL, "customers": UPSERT_DIM_CUSTOMERS_SQL, "craftsmen": UPSERT_DIM_CRAFTSMEN_SQL}
    return craftsman_report_sql(**{name: f"({sql})" for name, sql in tables.items()})


UPSERT_LOAD_WAREHOUSE_SQL = _upserted_mart_sql()


def _rolled_back_mart_sql() -> str:
    from atelier.plans.mart import craftsman_report_sql

    kept = lambda table: f"(SELECT * FROM {table} WHERE load_dttm <= TIMESTAMP '2024-04-01 00:00:00')"
    return craftsman_report_sql(orders=kept("f_orders"), products=kept("d_products"), customers=kept("d_customers"), craftsmen=kept("d_craftsmans"))


ROLL_BACK_WAREHOUSE_SQL = _rolled_back_mart_sql()

SINK_APPEND_SQL = f"SELECT * FROM d_craftsmans UNION ALL SELECT *, {_TS} AS load_dttm FROM craft_market_craftsmans"
SINK_OVERWRITE_SQL = f"SELECT {', '.join(model.PRODUCT_COLUMNS)}, {_TS} AS load_dttm FROM craft_market_masters_products"
TRUNCATE_KEEP_SCHEMA_SQL = "SELECT * FROM f_orders WHERE false"

ERASE_WAREHOUSE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(0 AS BIGINT) AS row_count, '{cols}' AS column_names"
    for name, cols in [
        (model.ORDERS.table, ",".join([*model.ORDER_COLUMNS, "load_dttm"])),
        (model.CRAFTSMEN.table, ",".join([*model.CRAFTSMAN_COLUMNS, "load_dttm"])),
        (model.CUSTOMERS.table, ",".join([*model.CUSTOMER_COLUMNS, "load_dttm"])),
        (model.PRODUCTS.table, ",".join([*model.PRODUCT_COLUMNS, "load_dttm"])),
        (model.LOAD_LOG_TABLE, "id,load_dttm"),
    ]
)
