"""The three acquired sites merged into one record per entity, and a warehouse
run that loads from the merged entities."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier import model
from atelier.functions import timestamp_literal
from atelier.operators.consolidate import consolidate_entity, consolidate_lines
from atelier.plans import loading, staging
from atelier.sources import csv_exports
from atelier.sources.warehouse import Warehouse

#: When the run of each extract date began.
EXTRACT_RUNS_TABLE = "extract_runs"
EXTRACT_RUNS = T.StructType([T.StructField("extract_date", T.StringType()), model.LOAD_DTTM])


def consolidate_craftsmen(craftsmans: DataFrame, masters_products: DataFrame, wide: DataFrame) -> DataFrame:
    """Craftsmen from sites 3, 2 and 1, in that priority."""
    return consolidate_entity([(3, craftsmans), (2, masters_products), (1, wide)], "craftsman_id", model.CRAFTSMAN_COLUMNS)


def consolidate_customers(customers: DataFrame, orders_customers: DataFrame, wide: DataFrame) -> DataFrame:
    """Customers from sites 3, 2 and 1, in that priority."""
    return consolidate_entity([(3, customers), (2, orders_customers), (1, wide)], "customer_id", model.CUSTOMER_COLUMNS)


def consolidate_products(masters_products: DataFrame, wide: DataFrame) -> DataFrame:
    """Products with their maker from sites 2 and 1, in that priority."""
    return consolidate_entity([(2, masters_products), (1, wide)], "product_id", [*model.PRODUCT_COLUMNS, "craftsman_id"])


def consolidate_orders(orders_customers: DataFrame, wide: DataFrame) -> DataFrame:
    """Distinct order lines, each order whole from site 2 if it has it, else from site 1."""
    return consolidate_lines([(2, orders_customers), (1, wide)], "order_id", model.ORDER_COLUMNS)


def consolidated_sources(sites: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Merged entities shaped like the single-site tables the loads read."""
    c3, cu3 = sites["craft_market_craftsmans"], sites["craft_market_customers"]
    mp2, oc2, w1 = sites["craft_market_masters_products"], sites["craft_market_orders_customers"], sites["craft_market_wide"]
    return {
        model.CRAFTSMEN.source: consolidate_craftsmen(c3, mp2, w1).drop("source_site"),
        model.CUSTOMERS.source: consolidate_customers(cu3, oc2, w1).drop("source_site"),
        model.PRODUCTS.source: consolidate_products(mp2, w1).select(*model.PRODUCT_COLUMNS),
        model.ORDERS.source: consolidate_orders(oc2, w1).drop("source_site"),
    }


def load_warehouse_consolidated(wh: Warehouse, sites: dict[str, DataFrame], load_ts, as_of=None) -> DataFrame:
    """A warehouse run whose four loads read the merged entities of all three sites."""
    return loading.load_warehouse(wh, consolidated_sources(sites), load_ts, as_of)


def load_by_extract(wh: Warehouse, files: DataFrame, first_run: dt.datetime | None = None, as_of=None) -> DataFrame:
    """One warehouse run per extract date of the landed exports, each building on what the last one left; returns the mart.

    ``wh`` holds the staging tables too.  Each run's time is written down before it starts: the present, or
    ``first_run`` and a day more for every later run.  Started again, the series goes on with the last run
    begun, which changes nothing if it was finished, and then takes the extracts that are new.
    """
    wh.define(EXTRACT_RUNS_TABLE, EXTRACT_RUNS)
    begun = dict(tuple(r) for r in wh.table(EXTRACT_RUNS_TABLE).select("extract_date", F.col("load_dttm").cast("string")).collect())
    latest = max(begun.values(), default="")
    found = csv_exports.matching_files(files, staging.ALL_SITES).select("extract_date").distinct().orderBy("extract_date").collect()
    for (extract_date,) in found:
        if begun.get(extract_date, latest) < latest:
            continue
        if extract_date not in begun:
            time = first_run + dt.timedelta(days=len(begun)) if first_run else dt.datetime.now(dt.UTC).replace(tzinfo=None)
            begun[extract_date] = time.isoformat(sep=" ")
            row = wh.spark.range(1).select(F.lit(extract_date).alias("extract_date"), timestamp_literal(time).alias("load_dttm"))
            wh.append(EXTRACT_RUNS_TABLE, row)
        staging.stage_extract(files, wh, extract_date)
        load_warehouse_consolidated(wh, {name: wh.table(name) for name in staging.ALL_SITES}, begun[extract_date], as_of)
    return wh.table(model.MART_TABLE)


def _least(relation: str, key: str, columns: list[str], site: int, rank: int) -> str:
    cols = ", ".join(columns)
    return f"SELECT DISTINCT {cols}, {site} AS source_site, {rank} AS rnk FROM {relation} WHERE {key} IS NOT NULL"


def consolidate_sql(sites: list[tuple[int, str]], key: str, columns: list[str]) -> str:
    """DuckDB statement of :func:`consolidate_entity` over named relations."""
    union = " UNION ALL ".join(_least(rel, key, columns, site, rank) for rank, (site, rel) in enumerate(sites))
    order = ", ".join(f"{c} ASC NULLS LAST" for c in columns if c != key)
    cols = ", ".join(columns)
    return (
        f"SELECT {cols}, CAST(source_site AS INTEGER) AS source_site FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY {key} ORDER BY rnk, {order}) AS rn FROM ({union}) AS u) AS r WHERE rn = 1"
    )


CONSOLIDATE_CRAFTSMEN_SQL = consolidate_sql(
    [(3, "craft_market_craftsmans"), (2, "craft_market_masters_products"), (1, "craft_market_wide")],
    "craftsman_id", model.CRAFTSMAN_COLUMNS,
)
CONSOLIDATE_CUSTOMERS_SQL = consolidate_sql(
    [(3, "craft_market_customers"), (2, "craft_market_orders_customers"), (1, "craft_market_wide")],
    "customer_id", model.CUSTOMER_COLUMNS,
)
CONSOLIDATE_PRODUCTS_SQL = consolidate_sql(
    [(2, "craft_market_masters_products"), (1, "craft_market_wide")], "product_id", [*model.PRODUCT_COLUMNS, "craftsman_id"],
)
_OC = ", ".join(model.ORDER_COLUMNS)
CONSOLIDATE_ORDERS_SQL = f"""
SELECT DISTINCT {_OC}, CAST(2 AS INTEGER) AS source_site FROM craft_market_orders_customers WHERE order_id IS NOT NULL
UNION ALL
SELECT DISTINCT {_OC}, CAST(1 AS INTEGER) AS source_site FROM craft_market_wide w
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM craft_market_orders_customers s WHERE s.order_id = w.order_id)
"""


def _strip(sql: str, columns: list[str]) -> str:
    return f"(SELECT {', '.join(columns)} FROM ({sql}) AS c)"


LOAD_WAREHOUSE_CONSOLIDATED_SQL = loading.load_warehouse_sql(
    _strip(CONSOLIDATE_CRAFTSMEN_SQL, model.CRAFTSMAN_COLUMNS),
    _strip(CONSOLIDATE_CUSTOMERS_SQL, model.CUSTOMER_COLUMNS),
    _strip(CONSOLIDATE_PRODUCTS_SQL, model.PRODUCT_COLUMNS),
    _strip(CONSOLIDATE_ORDERS_SQL, model.ORDER_COLUMNS),
)
