"""What the warehouse held when: product versions, sales at the prices of their time, and its runs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier import model
from atelier.functions import nulls_last_key, report_period, timestamp_literal
from atelier.plans.loading import _TS
from atelier.sources.warehouse import Warehouse

PRODUCT_HISTORY_TABLE = "d_products_history"
PRODUCT_HISTORY = T.StructType([*model.PRODUCT.fields, T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType())])
GROSS = "decimal(25,2)"


def row_versions(observations: list[tuple[DataFrame, str]], spec: model.EntitySpec) -> DataFrame:
    """Every version of each key with the time it was valid, from observations with their time column.

    Of several observations of a key at one time, the first listed source wins, then the least by the
    other columns, nulls last.  An observation equal to the one before it is no new version.  A key's observations are
    reduced to one for each time before they are compared, so a key has as many as there were runs.
    """
    attributes = spec.attributes
    seen = reduce(DataFrame.unionByName, [
        rows.where(F.col(spec.key).isNotNull()).select(*spec.columns, F.col(time).alias("valid_from"), F.lit(rank).alias("_rank"))
        for rank, (rows, time) in enumerate(observations)
    ])
    chosen = seen.groupBy(spec.key, "valid_from").agg(F.min(F.struct("_rank", *nulls_last_key(attributes, prefix="_o"))).alias("_row"))
    by_time = Window.partitionBy(spec.key).orderBy("valid_from")
    values = chosen.select(spec.key, "valid_from", F.struct(*[F.col(f"_row.{c}").alias(c) for c in attributes]).alias("_row"))
    versions = values.withColumn("_before", F.lag("_row").over(by_time)).where(~F.col("_row").eqNullSafe(F.col("_before")))
    return versions.select(spec.key, *[f"_row.{c}" for c in attributes], "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"))


def product_versions(products: DataFrame, catalogue: DataFrame, load_ts, known: DataFrame | None = None) -> DataFrame:
    """Versions of all products: those ``known``, the warehouse's rows, and the site catalogue as of ``load_ts``."""
    at = catalogue.select(*model.PRODUCT_COLUMNS).withColumn("valid_from", timestamp_literal(load_ts))
    observations = [(at, "valid_from"), (products, "load_dttm")]
    return row_versions(observations if known is None else [(known, "valid_from"), *observations], model.PRODUCTS)


def load_product_history(wh: Warehouse, catalogue: DataFrame, load_ts) -> DataFrame:
    """Add the run's new product versions to the history table, in one step; repeating a run changes no row.

    Versions that the product dimension no longer holds stay in the history.
    """
    wh.define(PRODUCT_HISTORY_TABLE, PRODUCT_HISTORY)
    wh.replace(PRODUCT_HISTORY_TABLE, product_versions(wh.table(model.PRODUCTS.table), catalogue, load_ts, wh.table(PRODUCT_HISTORY_TABLE)))
    return wh.table(PRODUCT_HISTORY_TABLE)


def revenue_at_order_price(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Monthly sales per craftsman at the prices of the order days and at today's, and the difference.

    A line takes the latest version valid on its day, the first if it is older than all, and the last if it has no date.
    A product's versions travel as one row, so the fact is joined once; equal lines are counted before.
    """
    prices = versions.groupBy("product_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("valid_from").cast("date").alias("day"), "valid_from", "product_price"))).alias("prices")
    )
    lines = orders.groupBy("craftsman_id", "product_id", "order_created_date").agg(F.count(F.lit(1)).alias("lines"))
    started = F.filter("prices", lambda p: p["day"] <= F.col("order_created_date"))
    last = F.element_at("prices", -1)
    then = F.when(F.col("order_created_date").isNull(), last).when(F.size(started) > 0, F.try_element_at(started, F.lit(-1))).otherwise(F.element_at("prices", 1))
    total = lambda price: F.coalesce(F.sum((price * F.col("lines")).cast(GROSS)), F.lit(0)).cast(GROSS)
    sums = lines.join(prices, "product_id", "left").groupBy("craftsman_id", report_period().alias("report_period")).agg(
        total(then["product_price"]).alias("sales_at_order_price"), total(last["product_price"]).alias("sales_at_current_price")
    )
    return sums.withColumn("difference", (F.col("sales_at_current_price") - F.col("sales_at_order_price")).cast("decimal(26,2)"))


RUN_COUNTS = {"craftsmen": model.CRAFTSMEN.table, "customers": model.CUSTOMERS.table, "products": model.PRODUCTS.table, "order_lines": model.ORDERS.table}


def run_history(log: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per load time found in the log or in any of the tables (by their names), with what it loaded there."""
    counted = ["log_entries", *RUN_COUNTS, "orders"]

    def counts(rows: DataFrame, name: str, **more) -> DataFrame:
        found = {"run_id": F.lit(None).cast("bigint"), **dict.fromkeys(counted, F.lit(0)), name: F.count(F.lit(1)), **more}
        return rows.groupBy("load_dttm").agg(*[c.alias(n) for n, c in found.items()])

    parts = [counts(log, "log_entries", run_id=F.min("id"))]
    for name, table in RUN_COUNTS.items():
        parts.append(counts(tables[table], name, **({"orders": F.count_distinct("order_id")} if table == model.ORDERS.table else {})))
    sums = reduce(DataFrame.unionByName, parts).groupBy("load_dttm")
    return sums.agg(F.min("run_id").alias("run_id"), *[F.sum(c).cast("bigint").alias(c) for c in counted])


LOAD_PRODUCT_HISTORY_SQL = f"""
SELECT product_id, product_name, product_description, product_type, product_price, valid_from,
  lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to
FROM (
  SELECT *, lag(row(product_name, product_description, product_type, product_price)) OVER w AS before, row_number() OVER w AS n
  FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, valid_from ORDER BY side, product_name NULLS LAST,
      product_description NULLS LAST, product_type NULLS LAST, product_price NULLS LAST) AS rn
    FROM (
      SELECT 0 AS side, {", ".join(model.PRODUCT_COLUMNS)}, {_TS} AS valid_from FROM craft_market_masters_products
      UNION ALL SELECT 1, {", ".join(model.PRODUCT_COLUMNS)}, load_dttm FROM d_products
    ) AS observations WHERE product_id IS NOT NULL
  ) AS ranked WHERE rn = 1 WINDOW w AS (PARTITION BY product_id ORDER BY valid_from)
) AS chosen
WHERE n = 1 OR row(product_name, product_description, product_type, product_price) IS DISTINCT FROM before
"""

REVENUE_AT_ORDER_PRICE_SQL = f"""
WITH versions AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY valid_from) AS nth, valid_to IS NULL AS latest
  FROM ({LOAD_PRODUCT_HISTORY_SQL}) AS h
),
lines AS (SELECT row_number() OVER () AS line, * FROM f_orders),
priced AS (
  SELECT l.line, any_value(l.craftsman_id) AS craftsman_id, any_value(strftime(l.order_created_date, '%Y-%m')) AS report_period,
    arg_max(struct_pack(p := v.product_price), v.valid_from) FILTER (WHERE l.order_created_date IS NULL OR CAST(v.valid_from AS DATE) <= l.order_created_date) AS price,
    arg_min(struct_pack(p := v.product_price), v.valid_from) AS first_price,
    arg_max(struct_pack(p := v.product_price), v.valid_from) AS last_price
  FROM lines l LEFT JOIN versions v ON l.product_id = v.product_id GROUP BY l.line
)
SELECT *, CAST(sales_at_current_price - sales_at_order_price AS DECIMAL(26,2)) AS difference FROM (
  SELECT craftsman_id, report_period,
    CAST(coalesce(sum(CASE WHEN price IS NULL THEN first_price.p ELSE price.p END), 0) AS DECIMAL(25,2)) AS sales_at_order_price,
    CAST(coalesce(sum(last_price.p), 0) AS DECIMAL(25,2)) AS sales_at_current_price
  FROM priced GROUP BY 1, 2
) AS sums
"""

WAREHOUSE_RUN_HISTORY_SQL = """
WITH runs AS (
  SELECT load_dttm FROM load_dates_craftsman_report_datamart UNION SELECT load_dttm FROM d_craftsmans
  UNION SELECT load_dttm FROM d_customers UNION SELECT load_dttm FROM d_products UNION SELECT load_dttm FROM f_orders
)
SELECT load_dttm,
  (SELECT min(id) FROM load_dates_craftsman_report_datamart t WHERE t.load_dttm = r.load_dttm) AS run_id,
  (SELECT count(*) FROM load_dates_craftsman_report_datamart t WHERE t.load_dttm = r.load_dttm) AS log_entries,
  (SELECT count(*) FROM d_craftsmans t WHERE t.load_dttm = r.load_dttm) AS craftsmen,
  (SELECT count(*) FROM d_customers t WHERE t.load_dttm = r.load_dttm) AS customers,
  (SELECT count(*) FROM d_products t WHERE t.load_dttm = r.load_dttm) AS products,
  (SELECT count(*) FROM f_orders t WHERE t.load_dttm = r.load_dttm) AS order_lines,
  (SELECT count(DISTINCT order_id) FROM f_orders t WHERE t.load_dttm = r.load_dttm) AS orders
FROM runs r
"""
