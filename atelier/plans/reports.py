"""Analytic reports over the warehouse and the site extracts.

Each report is a function of DataFrames.  Dimension tables may hold several
rows per key; reports use each key's current row (latest load, then least by
the other columns).  Distinct counts are taken from pre-grouped rows where
possible so the fact is shuffled once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier import model
from atelier.functions import days_between, report_period, scale_amount
from atelier.operators.joins import join_null_safe
from atelier.operators.rows import current_dimension, least_row_per_key
from atelier.plans.mart import CRAFTSMAN_REPORT_SQL, craftsman_report, enrich_lines, group_metrics

GROSS = "decimal(25,2)"


def _with_period(orders: DataFrame) -> DataFrame:
    return orders.withColumn("report_period", report_period())


def _priced(orders: DataFrame, products: DataFrame, how: str = "left") -> DataFrame:
    prod = current_dimension(products, "product_id").select("product_id", "product_price", "product_type")
    return _with_period(orders).join(prod, "product_id", how)


def _lines(orders: DataFrame, products: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    cust = (
        current_dimension(customers, "customer_id")
        if customers is not None
        else orders.sparkSession.createDataFrame([], "customer_id bigint, customer_birthday date")
    )
    return enrich_lines(orders, current_dimension(products, "product_id"), cust)


def platform_monthly_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Marketplace totals per month: gross sales, fee, payout, orders, active craftsmen."""
    lines = _priced(orders, products)
    out = lines.groupBy("report_period").agg(
        F.coalesce(F.sum("product_price"), F.lit(0)).cast(GROSS).alias("gross_sales"),
        F.count_distinct("order_id").alias("count_order"),
        F.count_distinct("craftsman_id").alias("active_craftsmen"),
    )
    return platform_shares(out)


def platform_shares(totals: DataFrame) -> DataFrame:
    """Monthly totals with the platform's and the craftsmen's share of gross sales."""
    return totals.select(
        "report_period",
        F.col("gross_sales").cast(GROSS).alias("gross_sales"),
        scale_amount("gross_sales", model.PLATFORM_RATE).cast("double").alias("platform_money"),
        scale_amount("gross_sales", model.CRAFTSMAN_RATE).cast("double").alias("craftsman_money"),
        "count_order",
        "active_craftsmen",
    )


def craftsman_lifetime_summary(orders: DataFrame, products: DataFrame, customers: DataFrame, craftsmen: DataFrame) -> DataFrame:
    """Whole-history summary per known craftsman with orders."""
    metrics = group_metrics(_lines(orders, products), ["craftsman_id"], spans=["report_period"])
    known = craftsmen.select("craftsman_id").where(F.col("craftsman_id").isNotNull()).distinct()
    return metrics.join(known, "craftsman_id", "left_semi").select(
        "craftsman_id",
        F.col("first_report_period").alias("first_period"),
        F.col("last_report_period").alias("last_period"),
        F.col("distinct_report_period").alias("active_months"),
        "count_order", "craftsman_money",
        "avg_price_order", "count_order_done",
        F.col("median_time_order_completed").alias("median_completion_days"),
    )


def customer_lifetime_summary(orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Whole-history summary per known buyer: active span, orders, spend, order value,
    favourite category and favourite craftsman."""
    metrics = group_metrics(
        _lines(orders, products),
        ["customer_id"],
        top={"top_product_category": "product_type", "top_craftsman_id": "craftsman_id"},
        spans=["report_period"],
    )
    known = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return metrics.join(known, "customer_id", "left_semi").select(
        "customer_id",
        F.col("first_report_period").alias("first_period"),
        F.col("last_report_period").alias("last_period"),
        F.col("distinct_report_period").alias("active_months"),
        "count_order",
        F.col("gross_sales").cast("double").alias("spend"),
        "avg_price_order",
        "top_product_category",
        "top_craftsman_id",
    )


def craftsman_cohort_retention(orders: DataFrame) -> DataFrame:
    """Craftsmen grouped by the month of their first order: how many sell again k months later.

    One row per cohort month and k ≥ 0 with at least one active craftsman:
    ``craftsmen`` active in month cohort + k, ``cohort_size`` and their ratio.
    Orders without a creation date are left out.
    """
    month = F.trunc("order_created_date", "month")
    active = orders.where(F.col("order_created_date").isNotNull()).select("craftsman_id", month.alias("month")).distinct()
    first = active.groupBy("craftsman_id").agg(F.min("month").alias("cohort"))
    spans = active.join(first, "craftsman_id").select(
        "craftsman_id", "cohort", F.months_between("month", "cohort").cast("int").alias("months_since")
    )
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = spans.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("craftsmen"))
    return counts.join(sizes, "cohort").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_period"),
        "months_since",
        "craftsmen",
        "cohort_size",
        (F.col("craftsmen") / F.col("cohort_size")).alias("retention"),
    )


def category_monthly_report(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly lines, orders, gross sales and selling craftsmen per product category."""
    lines = _priced(orders, products, "inner")
    return lines.groupBy("report_period", "product_type").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("order_id").alias("count_order"),
        F.sum("product_price").cast(GROSS).alias("gross_sales"),
        F.count_distinct("craftsman_id").alias("craftsmen"),
    )


def customer_report(orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyer-side monthly report per known customer: spend, orders, order value,
    favourite category and favourite craftsman."""
    metrics = group_metrics(
        _lines(orders, products),
        ["customer_id", "report_period"],
        top={"top_product_category": "product_type", "top_craftsman_id": "craftsman_id"},
    )
    names = current_dimension(customers, "customer_id").select("customer_id", "customer_name")
    return metrics.join(names, "customer_id", "inner").select(
        "customer_id", "report_period", "customer_name",
        F.col("gross_sales").cast("double").alias("spend"),
        "count_order", "avg_price_order", "top_product_category", "top_craftsman_id", "count_order_done",
    )


def top_craftsmen_by_month(orders: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` craftsmen with the highest gross sales per month (ties by id).

    The rank filter is planned as a per-partition limit before the shuffle
    (window group limit), so each month ships at most ``n`` rows per task.
    """
    sales = (
        _priced(orders, products, "inner")
        .where(F.col("report_period").isNotNull() & F.col("product_price").isNotNull())
        .groupBy("report_period", "craftsman_id")
        .agg(F.sum("product_price").cast(GROSS).alias("gross_sales"))
    )
    w = Window.partitionBy("report_period").orderBy(F.col("gross_sales").desc(), F.col("craftsman_id").asc())
    return (
        sales.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("report_period", "rank", "craftsman_id", "gross_sales")
    )


def repeat_customers(orders: DataFrame) -> DataFrame:
    """Per craftsman: buyers, buyers seen in at least two months, and their share."""
    per_buyer = (
        _with_period(orders)
        .where(F.col("customer_id").isNotNull() & F.col("order_created_date").isNotNull())
        .groupBy("craftsman_id", "customer_id")
        .agg(F.count_distinct("report_period").alias("months"))
    )
    out = per_buyer.groupBy("craftsman_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("months") >= 2).alias("repeat_customers"),
    )
    return out.withColumn("repeat_share", F.col("repeat_customers") / F.col("customers"))


def status_quality_report(tables: dict[str, DataFrame], statuses: tuple[str, ...] = model.ORDER_STATUSES) -> DataFrame:
    """Every raw status spelling per table with its line count and whether the mart counts it."""
    parts = [df.select(F.lit(name).alias("table_name"), "order_status") for name, df in tables.items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("table_name", "order_status").agg(F.count(F.lit(1)).alias("line_count")).withColumn(
        "is_valid", F.coalesce(F.col("order_status").isin(*statuses), F.lit(False))
    )


def late_orders_affected_periods(source: DataFrame, orders: DataFrame) -> DataFrame:
    """Periods that new orders created before the warehouse's latest order date will change."""
    latest = orders.agg(F.max("order_created_date")).collect()[0][0]
    fresh = (
        source.where(F.col("order_id").isNotNull())
        .join(orders.select("order_id").where(F.col("order_id").isNotNull()).distinct(), "order_id", "left_anti")
    )
    late = fresh.where(F.col("order_created_date") < F.lit(latest)) if latest is not None else fresh.limit(0)
    return _with_period(late).groupBy("report_period").agg(
        F.count_distinct("order_id").alias("new_orders"),
        F.count(F.lit(1)).alias("new_lines"),
        F.count_distinct("craftsman_id").alias("craftsmen"),
    )


def mart_reconcile_fact(orders: DataFrame, products: DataFrame, customers: DataFrame, craftsmen: DataFrame, mart: DataFrame | None = None) -> DataFrame:
    """Per period: fact sales of known craftsmen and products against the mart's money."""
    known = craftsmen.select("craftsman_id").where(F.col("craftsman_id").isNotNull()).distinct()
    fact = (
        _priced(orders, products, "inner")
        .join(known, "craftsman_id", "left_semi")
        .groupBy("report_period")
        .agg(F.sum("product_price").cast(GROSS).alias("fact_gross"))
    )
    report = mart if mart is not None else craftsman_report(orders, products, customers, craftsmen)
    # Each row's money is whole cents again, so that months of any size add up exactly.
    mart_sum = report.groupBy("report_period").agg(
        F.sum((F.col("craftsman_money") + F.col("platform_money")).cast("decimal(18,2)")).cast(GROSS).alias("mart_gross")
    )
    both = join_null_safe(fact, mart_sum, ["report_period"], "full").fillna(0, ["fact_gross", "mart_gross"])
    return both.select(
        "report_period",
        *[F.col(c).cast("double").alias(c) for c in ("fact_gross", "mart_gross")],
        (F.col("fact_gross") == F.col("mart_gross")).alias("matches"),
    )


def assert_reconciled(check: DataFrame) -> DataFrame:
    """Raise if any period of :func:`mart_reconcile_fact` does not match."""
    bad = check.where(~F.col("matches")).limit(5).collect()
    if bad:
        raise AssertionError(f"mart does not reconcile with the fact in periods {[r.report_period for r in bad]}")
    return check


def dim_duplicate_keys(dimensions: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Dimension keys stored more than once: row count and distinct load times."""
    parts = [
        df.select(F.lit(name).alias("table_name"), F.col(key).alias("key_id"), "load_dttm")
        for name, (df, key) in dimensions.items()
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return (
        rows.groupBy("table_name", "key_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("load_dttm").alias("load_times"))
        .where(F.col("rows") >= 2)
    )


def completion_time_distribution(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: count, min, median, 90th percentile and max days to completion of done lines."""
    lines = (
        _priced(orders, products, "inner")
        .where(
            (F.col("order_status") == F.lit(model.DONE))
            & F.col("order_created_date").isNotNull()
            & F.col("order_completion_date").isNotNull()
        )
        .withColumn("days", days_between("order_completion_date", "order_created_date"))
    )
    return lines.groupBy("product_type").agg(
        F.count(F.lit(1)).alias("done_lines"),
        F.min("days").alias("min_days"),
        F.percentile("days", F.lit(0.5)).alias("median_days"),
        F.percentile("days", F.lit(0.9)).alias("p90_days"),
        F.max("days").alias("max_days"),
    )


def cross_site_sales(sites: dict[int, DataFrame]) -> DataFrame:
    """Per craftsman and site: lines, orders and buyers."""
    parts = [df.select("craftsman_id", F.lit(site).alias("source_site"), "order_id", "customer_id") for site, df in sites.items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("craftsman_id", "source_site").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("order_id").alias("count_order"),
        F.count_distinct("customer_id").alias("customers"),
    )


def fact_orphan_keys(orders: DataFrame, products: DataFrame, customers: DataFrame, craftsmen: DataFrame) -> DataFrame:
    """Fact keys without a dimension row, with the lines and orders that carry them.

    One scan counts the lines of all keys, combined map-side; only the keys then meet the dimensions.
    """
    dimensions = {"product": products, "customer": customers, "craftsman": craftsmen}
    keys = F.array(*[F.struct(F.lit(kind).alias("key_kind"), F.col(f"{kind}_id").alias("key_id")) for kind in dimensions])
    carried = orders.select("order_id", F.explode(keys).alias("key")).select("key.*", "order_id").where(F.col("key_id").isNotNull())
    counts = carried.groupBy("key_kind", "key_id").agg(F.count(F.lit(1)).alias("line_count"), F.count_distinct("order_id").alias("order_count"))
    known = reduce(DataFrame.unionByName, [rows.select(F.lit(kind).alias("key_kind"), F.col(f"{kind}_id").alias("key_id")) for kind, rows in dimensions.items()])
    return counts.join(known, ["key_kind", "key_id"], "left_anti")


def source_key_conflicts(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Ids a site table lists with differing values: distinct versions and rows."""
    parts = []
    for name, (df, key) in tables.items():
        versions = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            versions.groupBy(F.col(key).alias("key_id"))
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("n").alias("rows"))
            .where(F.col("versions") >= 2)
            .select(F.lit(name).alias("table_name"), "key_id", "versions", "rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def product_price_changes(catalogue: DataFrame, products: DataFrame) -> DataFrame:
    """Products whose catalogue price differs from the warehouse price (null counts as different)."""
    new = least_row_per_key(catalogue.select(*model.PRODUCT_COLUMNS), "product_id").select(
        "product_id", F.col("product_price").alias("new_price")
    )
    old = current_dimension(products, "product_id").select("product_id", F.col("product_price").alias("old_price"))
    return (
        old.join(new, "product_id", "inner")
        .where(~F.col("old_price").eqNullSafe(F.col("new_price")))
        .select("product_id", "old_price", "new_price", (F.col("new_price") - F.col("old_price")).cast("decimal(16,2)").alias("change"))
    )


def order_status_changes(source: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders whose set of statuses in the extract differs from the warehouse's."""

    def statuses(df: DataFrame, name: str) -> DataFrame:
        return (
            df.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.array_sort(F.collect_set("order_status")).alias(name))
        )

    both = statuses(orders, "warehouse_statuses").join(statuses(source, "source_statuses"), "order_id", "inner")
    return both.where(F.col("warehouse_statuses") != F.col("source_statuses"))


def file_name(path: str = "path"):
    """The part of a path after the last '/'."""
    return F.substring_index(F.col(path), "/", -1)


def filter_like_prefix(files: DataFrame, prefix: str = "complete_") -> DataFrame:
    """Landed files whose name starts with ``prefix`` (case-sensitive)."""
    return files.select("path", file_name().alias("file_name"), "modified_at").where(F.col("file_name").startswith(prefix))


def left_join_skew_safe(left: DataFrame, right: DataFrame, left_key: str, right_key: str | None = None) -> DataFrame:
    """``left LEFT JOIN right ON left.left_key = right.right_key`` as an inner join
    plus the unmatched left rows.

    A left outer join can only split skewed partitions of its left side; as an
    inner join either side of a hot key can be split by adaptive execution,
    and the unmatched rows come from a separate anti-join.  The right key is
    dropped from the output when it has the left key's name.
    """
    right_key = right_key or left_key
    cond = left[left_key] == right[right_key]
    matched = left.join(right, cond, "inner")
    if right_key == left_key:
        matched = matched.drop(right[right_key])
    keys = right.select(F.col(right_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    unmatched = left.join(keys, left[left_key] == keys["_k"], "left_anti")
    for c in matched.columns:
        if c not in unmatched.columns:
            unmatched = unmatched.withColumn(c, F.lit(None).cast(right.schema[c].dataType))
    return matched.unionByName(unmatched.select(*matched.columns))


def craftsman_products(craftsmen: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each warehouse craftsman row with every catalogue product they make; none gives nulls."""
    left = craftsmen.select("craftsman_id", "craftsman_name")
    right = catalogue.select("craftsman_id", "product_id", "product_name")
    return left_join_skew_safe(left, right, "craftsman_id").select("craftsman_id", "craftsman_name", "product_id", "product_name")


def numbered_listing(df: DataFrame, order_by: list[str], columns: list[str]) -> DataFrame:
    """Rows in ``order_by`` order (ascending, nulls last) numbered 1, 2, … without a single-task sort.

    Rows are range-partitioned and sorted within partitions; each row's
    number is its partition's offset plus its position inside the partition.
    Offsets come from one small per-partition count.
    """
    keys = [F.asc_nulls_last(c) for c in order_by]
    ranged = (
        df.select(*columns)
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
        .checkpoint()
    )
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_pid", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    return ranged.join(F.broadcast(offsets), "_pid").select(
        (F.col("_offset") + F.col("_pos") + 1).alias("row_no"), *columns
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the reports, over tables registered under their names.
# ---------------------------------------------------------------------------

def _current(table: str, key: str, columns: list[str]) -> str:
    order = ", ".join(f"{c} ASC NULLS LAST" for c in columns if c != key)
    return (
        f"(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
        f"ORDER BY load_dttm DESC, {order}) AS rn FROM {table}) WHERE rn = 1)"
    )


_P = _current("d_products", "product_id", model.PRODUCT_COLUMNS)
_C = _current("d_customers", "customer_id", model.CUSTOMER_COLUMNS)
_PERIOD = "strftime(f.order_created_date, '%Y-%m')"

PLATFORM_MONTHLY_REVENUE_SQL = f"""
SELECT report_period, CAST(gross AS DECIMAL(25,2)) AS gross_sales,
       CAST(gross * 0.1 AS DOUBLE) AS platform_money, CAST(gross * 0.9 AS DOUBLE) AS craftsman_money,
       count_order, active_craftsmen
FROM (SELECT {_PERIOD} AS report_period, coalesce(sum(p.product_price), 0) AS gross,
             count(DISTINCT f.order_id) AS count_order, count(DISTINCT f.craftsman_id) AS active_craftsmen
      FROM f_orders f LEFT JOIN {_P} p ON f.product_id = p.product_id GROUP BY 1) AS t
"""

CRAFTSMAN_LIFETIME_SUMMARY_SQL = f"""
WITH lines AS (
  SELECT f.*, {_PERIOD} AS report_period, p.product_price,
         CASE WHEN f.order_status = 'done' THEN date_diff('day', f.order_created_date, f.order_completion_date) END AS done_days
  FROM f_orders f LEFT JOIN {_P} p ON f.product_id = p.product_id
  WHERE f.craftsman_id IN (SELECT craftsman_id FROM d_craftsmans)
),
orders AS (
  SELECT craftsman_id, order_id, sum(product_price) AS total FROM lines WHERE order_id IS NOT NULL GROUP BY 1, 2
)
SELECT l.craftsman_id, min(report_period) AS first_period, max(report_period) AS last_period,
       count(DISTINCT report_period) AS active_months, count(DISTINCT order_id) AS count_order,
       CAST(sum(product_price) * 0.9 AS DOUBLE) AS craftsman_money,
       (SELECT CAST(avg(total) AS DOUBLE) FROM orders o WHERE o.craftsman_id = l.craftsman_id AND total IS NOT NULL) AS avg_price_order,
       count(DISTINCT CASE WHEN order_status = 'done' THEN order_id END) AS count_order_done,
       CAST(median(done_days) AS DOUBLE) AS median_completion_days
FROM lines l GROUP BY l.craftsman_id
"""

CATEGORY_MONTHLY_REPORT_SQL = f"""
SELECT {_PERIOD} AS report_period, p.product_type, count(*) AS line_count,
       count(DISTINCT f.order_id) AS count_order, CAST(sum(p.product_price) AS DECIMAL(25,2)) AS gross_sales,
       count(DISTINCT f.craftsman_id) AS craftsmen
FROM f_orders f JOIN {_P} p ON f.product_id = p.product_id GROUP BY 1, 2
"""

CUSTOMER_REPORT_SQL = f"""
WITH lines AS (
  SELECT f.*, {_PERIOD} AS report_period, p.product_price, p.product_type
  FROM f_orders f LEFT JOIN {_P} p ON f.product_id = p.product_id
  WHERE f.customer_id IN (SELECT customer_id FROM d_customers)
),
g AS (
  SELECT customer_id, report_period, CAST(sum(product_price) AS DOUBLE) AS spend,
         count(DISTINCT order_id) AS count_order,
         count(DISTINCT CASE WHEN order_status = 'done' THEN order_id END) AS count_order_done
  FROM lines GROUP BY 1, 2
),
ov AS (
  SELECT customer_id, report_period, CAST(avg(total) AS DOUBLE) AS avg_price_order FROM (
    SELECT customer_id, report_period, order_id, sum(product_price) AS total FROM lines
    WHERE order_id IS NOT NULL GROUP BY 1, 2, 3) AS o
  WHERE total IS NOT NULL GROUP BY 1, 2
),
tc AS (
  SELECT customer_id, report_period, product_type FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, report_period ORDER BY n DESC, product_type) AS rn FROM (
      SELECT customer_id, report_period, product_type, count(*) AS n FROM lines WHERE product_type IS NOT NULL GROUP BY 1, 2, 3) AS a) AS b
  WHERE rn = 1
),
tk AS (
  SELECT customer_id, report_period, craftsman_id FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, report_period ORDER BY n DESC, craftsman_id) AS rn FROM (
      SELECT customer_id, report_period, craftsman_id, count(*) AS n FROM lines WHERE craftsman_id IS NOT NULL GROUP BY 1, 2, 3) AS a) AS b
  WHERE rn = 1
)
SELECT g.customer_id, g.report_period, c.customer_name, g.spend, g.count_order, ov.avg_price_order,
       tc.product_type AS top_product_category, tk.craftsman_id AS top_craftsman_id, g.count_order_done
FROM g JOIN {_C} c ON g.customer_id = c.customer_id
LEFT JOIN ov ON ov.customer_id = g.customer_id AND ov.report_period IS NOT DISTINCT FROM g.report_period
LEFT JOIN tc ON tc.customer_id = g.customer_id AND tc.report_period IS NOT DISTINCT FROM g.report_period
LEFT JOIN tk ON tk.customer_id = g.customer_id AND tk.report_period IS NOT DISTINCT FROM g.report_period
"""

TOP_CRAFTSMEN_BY_MONTH_SQL = f"""
SELECT report_period, CAST(rank AS INTEGER) AS rank, craftsman_id, gross_sales FROM (
  SELECT report_period, craftsman_id, gross_sales,
         row_number() OVER (PARTITION BY report_period ORDER BY gross_sales DESC, craftsman_id ASC) AS rank
  FROM (SELECT {_PERIOD} AS report_period, f.craftsman_id, CAST(sum(p.product_price) AS DECIMAL(25,2)) AS gross_sales
        FROM f_orders f JOIN {_P} p ON f.product_id = p.product_id
        WHERE f.order_created_date IS NOT NULL AND p.product_price IS NOT NULL GROUP BY 1, 2) AS s
) AS r WHERE rank <= 10
"""

REPEAT_CUSTOMERS_SQL = """
SELECT craftsman_id, count(*) AS customers, count(*) FILTER (WHERE months >= 2) AS repeat_customers,
       CAST(count(*) FILTER (WHERE months >= 2) AS DOUBLE) / count(*) AS repeat_share
FROM (SELECT craftsman_id, customer_id, count(DISTINCT strftime(order_created_date, '%Y-%m')) AS months
      FROM f_orders WHERE customer_id IS NOT NULL AND order_created_date IS NOT NULL GROUP BY 1, 2) AS b
GROUP BY craftsman_id
"""

STATUS_QUALITY_REPORT_SQL = """
SELECT table_name, order_status, count(*) AS line_count,
       coalesce(order_status IN ('created', 'in_progress', 'delivery', 'done', 'not_done'), false) AS is_valid
FROM (SELECT 'craft_market_orders_customers' AS table_name, order_status FROM craft_market_orders_customers
      UNION ALL SELECT 'craft_market_wide', order_status FROM craft_market_wide
      UNION ALL SELECT 'f_orders', order_status FROM f_orders) AS s
GROUP BY 1, 2
"""

LATE_ORDERS_AFFECTED_PERIODS_SQL = """
SELECT strftime(order_created_date, '%Y-%m') AS report_period, count(DISTINCT order_id) AS new_orders,
       count(*) AS new_lines, count(DISTINCT craftsman_id) AS craftsmen
FROM craft_market_orders_customers s
WHERE order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM f_orders f WHERE f.order_id = s.order_id)
  AND order_created_date < (SELECT max(order_created_date) FROM f_orders)
GROUP BY 1
"""

DIM_DUPLICATE_KEYS_SQL = """
SELECT table_name, key_id, count(*) AS rows, count(DISTINCT load_dttm) AS load_times FROM (
  SELECT 'd_craftsmans' AS table_name, craftsman_id AS key_id, load_dttm FROM d_craftsmans
  UNION ALL SELECT 'd_customers', customer_id, load_dttm FROM d_customers
  UNION ALL SELECT 'd_products', product_id, load_dttm FROM d_products) AS d
GROUP BY 1, 2 HAVING count(*) >= 2
"""

COMPLETION_TIME_DISTRIBUTION_SQL = f"""
SELECT p.product_type, count(*) AS done_lines,
       CAST(min(date_diff('day', f.order_created_date, f.order_completion_date)) AS INTEGER) AS min_days,
       CAST(quantile_cont(date_diff('day', f.order_created_date, f.order_completion_date), 0.5) AS DOUBLE) AS median_days,
       CAST(quantile_cont(date_diff('day', f.order_created_date, f.order_completion_date), 0.9) AS DOUBLE) AS p90_days,
       CAST(max(date_diff('day', f.order_created_date, f.order_completion_date)) AS INTEGER) AS max_days
FROM f_orders f JOIN {_P} p ON f.product_id = p.product_id
WHERE f.order_status = 'done' AND f.order_created_date IS NOT NULL AND f.order_completion_date IS NOT NULL
GROUP BY 1
"""

CROSS_SITE_SALES_SQL = """
SELECT craftsman_id, source_site, count(*) AS line_count, count(DISTINCT order_id) AS count_order,
       count(DISTINCT customer_id) AS customers
FROM (SELECT craftsman_id, 2 AS source_site, order_id, customer_id FROM craft_market_orders_customers
      UNION ALL SELECT craftsman_id, 1, order_id, customer_id FROM craft_market_wide) AS s
GROUP BY 1, 2
"""

FACT_ORPHAN_KEYS_SQL = """
SELECT key_kind, key_id, count(*) AS line_count, count(DISTINCT order_id) AS order_count FROM (
  SELECT 'product' AS key_kind, product_id AS key_id, order_id FROM f_orders f
   WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d_products d WHERE d.product_id = f.product_id)
  UNION ALL
  SELECT 'customer', customer_id, order_id FROM f_orders f
   WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d_customers d WHERE d.customer_id = f.customer_id)
  UNION ALL
  SELECT 'craftsman', craftsman_id, order_id FROM f_orders f
   WHERE craftsman_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d_craftsmans d WHERE d.craftsman_id = f.craftsman_id)
) AS o GROUP BY 1, 2
"""

def _versions_sql(table: str, key: str, columns: list[str]) -> str:
    return (
        f"SELECT '{table}' AS table_name, {key} AS key_id, count(*) AS n FROM {table} "
        f"WHERE {key} IS NOT NULL GROUP BY {', '.join(columns)}"
    )


SOURCE_KEY_CONFLICTS_SQL = f"""
SELECT table_name, key_id, count(*) AS versions, sum(n) AS rows FROM (
  {_versions_sql("craft_market_craftsmans", "craftsman_id", model.CRAFTSMAN_COLUMNS)}
  UNION ALL
  {_versions_sql("craft_market_customers", "customer_id", model.CUSTOMER_COLUMNS)}
  UNION ALL
  {_versions_sql("craft_market_masters_products", "product_id", model.SOURCE_SCHEMAS["craft_market_masters_products"].fieldNames())}
) AS v GROUP BY 1, 2 HAVING count(*) >= 2
"""

PRODUCT_PRICE_CHANGES_SQL = f"""
WITH n AS (
  SELECT product_id, product_price AS new_price FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY product_name ASC NULLS LAST,
           product_description ASC NULLS LAST, product_type ASC NULLS LAST, product_price ASC NULLS LAST) AS rn
    FROM (SELECT DISTINCT product_id, product_name, product_description, product_type, product_price
          FROM craft_market_masters_products WHERE product_id IS NOT NULL) AS d) AS r
  WHERE rn = 1
)
SELECT o.product_id, o.product_price AS old_price, n.new_price,
       CAST(n.new_price - o.product_price AS DECIMAL(16,2)) AS change
FROM {_P} o JOIN n ON o.product_id = n.product_id
WHERE o.product_price IS DISTINCT FROM n.new_price
"""

ORDER_STATUS_CHANGES_SQL = """
WITH w AS (SELECT order_id, list_sort(list_distinct(list(order_status) FILTER (WHERE order_status IS NOT NULL))) AS s
           FROM f_orders WHERE order_id IS NOT NULL GROUP BY 1),
s AS (SELECT order_id, list_sort(list_distinct(list(order_status) FILTER (WHERE order_status IS NOT NULL))) AS s
      FROM craft_market_orders_customers WHERE order_id IS NOT NULL GROUP BY 1)
SELECT w.order_id, coalesce(w.s, []) AS warehouse_statuses, coalesce(s.s, []) AS source_statuses
FROM w JOIN s ON w.order_id = s.order_id WHERE coalesce(w.s, []) <> coalesce(s.s, [])
"""

FILTER_LIKE_PREFIX_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS file_name, modified_at FROM source_files
WHERE starts_with(regexp_extract(path, '[^/]*$'), 'complete_')
"""

JOIN_LEFT_ON_EXPR_SQL = """
SELECT d.craftsman_id, d.craftsman_name, m.product_id, m.product_name
FROM d_craftsmans d LEFT JOIN craft_market_masters_products m ON d.craftsman_id = m.craftsman_id
"""

SORT_MULTI_KEY_SQL = """
SELECT row_number() OVER (ORDER BY product_type ASC NULLS LAST, product_id ASC NULLS LAST) AS row_no, product_type, product_id
FROM d_products
"""

_MART_RECONCILE_TEMPLATE = f"""
WITH fact AS (
  SELECT {_PERIOD} AS report_period, CAST(sum(p.product_price) AS DOUBLE) AS fact_gross
  FROM f_orders f JOIN {_P} p ON f.product_id = p.product_id
  WHERE f.craftsman_id IN (SELECT craftsman_id FROM d_craftsmans) GROUP BY 1
),
mart AS (SELECT report_period, sum(craftsman_money + platform_money) AS mart_gross FROM ({{mart}}) AS m GROUP BY 1)
SELECT coalesce(fact.report_period, mart.report_period) AS report_period,
       coalesce(fact_gross, 0.0) AS fact_gross, coalesce(mart_gross, 0.0) AS mart_gross,
       abs(coalesce(fact_gross, 0.0) - coalesce(mart_gross, 0.0)) <= 0.005 AS matches
FROM fact FULL OUTER JOIN mart ON fact.report_period IS NOT DISTINCT FROM mart.report_period
"""

MART_RECONCILE_FACT_SQL = _MART_RECONCILE_TEMPLATE.replace("{mart}", CRAFTSMAN_REPORT_SQL)

CUSTOMER_LIFETIME_SUMMARY_SQL = f"""
WITH lines AS (
  SELECT f.*, {_PERIOD} AS report_period, p.product_price, p.product_type
  FROM f_orders f LEFT JOIN {_P} p ON f.product_id = p.product_id
  WHERE f.customer_id IN (SELECT customer_id FROM d_customers)
),
g AS (
  SELECT customer_id, min(report_period) AS first_period, max(report_period) AS last_period,
         count(DISTINCT report_period) AS active_months, count(DISTINCT order_id) AS count_order,
         CAST(sum(product_price) AS DOUBLE) AS spend
  FROM lines GROUP BY 1
),
ov AS (
  SELECT customer_id, CAST(avg(total) AS DOUBLE) AS avg_price_order FROM (
    SELECT customer_id, order_id, sum(product_price) AS total FROM lines WHERE order_id IS NOT NULL GROUP BY 1, 2) AS o
  WHERE total IS NOT NULL GROUP BY 1
),
tc AS (
  SELECT customer_id, product_type FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, product_type) AS rn FROM (
      SELECT customer_id, product_type, count(*) AS n FROM lines WHERE product_type IS NOT NULL GROUP BY 1, 2) AS a) AS b
  WHERE rn = 1
),
tk AS (
  SELECT customer_id, craftsman_id FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, craftsman_id) AS rn FROM (
      SELECT customer_id, craftsman_id, count(*) AS n FROM lines WHERE craftsman_id IS NOT NULL GROUP BY 1, 2) AS a) AS b
  WHERE rn = 1
)
SELECT g.customer_id, g.first_period, g.last_period, g.active_months, g.count_order, g.spend, ov.avg_price_order,
       tc.product_type AS top_product_category, tk.craftsman_id AS top_craftsman_id
FROM g LEFT JOIN ov ON ov.customer_id = g.customer_id
LEFT JOIN tc ON tc.customer_id = g.customer_id LEFT JOIN tk ON tk.customer_id = g.customer_id
"""

CRAFTSMAN_COHORT_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT craftsman_id, date_trunc('month', order_created_date) AS month FROM f_orders
  WHERE order_created_date IS NOT NULL
),
first AS (SELECT craftsman_id, min(month) AS cohort FROM active GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY 1),
counts AS (
  SELECT f.cohort, CAST(date_diff('month', f.cohort, a.month) AS INTEGER) AS months_since, count(*) AS craftsmen
  FROM active a JOIN first f ON a.craftsman_id = f.craftsman_id GROUP BY 1, 2
)
SELECT strftime(c.cohort, '%Y-%m') AS cohort_period, c.months_since, c.craftsmen, s.cohort_size,
       CAST(c.craftsmen AS DOUBLE) / s.cohort_size AS retention
FROM counts c JOIN sizes s ON c.cohort = s.cohort
"""
