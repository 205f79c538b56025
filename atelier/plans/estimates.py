"""Dashboard estimates: cheap approximate counts and quantiles over the fact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier import model
from atelier.functions import days_between, report_period
from atelier.operators import sketches
from atelier.operators.rows import current_dimension
from atelier.sources.warehouse import Warehouse


def approx_distinct_customers(orders: DataFrame) -> DataFrame:
    """Lines (exact) and estimated distinct buyers per craftsman and month."""
    return (
        orders.withColumn("report_period", report_period())
        .groupBy("craftsman_id", "report_period")
        .agg(F.count(F.lit(1)).alias("lines"), sketches.approx_distinct("customer_id").alias("approx_customers"))
    )


def approx_median_completion_days(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Done lines (exact) and an approximate median of days to completion per craftsman."""
    done = orders.where(
        (F.col("order_status") == F.lit(model.DONE))
        & F.col("order_created_date").isNotNull()
        & F.col("order_completion_date").isNotNull()
    ).withColumn("days", days_between("order_completion_date", "order_created_date"))
    return done.groupBy("craftsman_id").agg(
        F.count(F.lit(1)).alias("done_lines"),
        F.percentile_approx("days", 0.5, accuracy).cast("int").alias("approx_median_days"),
    )


def approx_top_categories(orders: DataFrame, products: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Categories with at least ``min_share`` of a month's lines of known, typed products."""
    prod = current_dimension(products, "product_id").select("product_id", "product_type")
    lines = (
        orders.withColumn("report_period", report_period())
        .where(F.col("report_period").isNotNull())
        .join(prod, "product_id", "inner")
        .where(F.col("product_type").isNotNull())
    )
    return sketches.heavy_categories(lines, "report_period", "product_type", min_share)


def approx_order_value_quantiles(orders: DataFrame, products: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Orders (exact) and approximate quartiles of order value per month."""
    prod = current_dimension(products, "product_id").select("product_id", "product_price")
    values = (
        orders.where(F.col("order_id").isNotNull())
        .withColumn("report_period", report_period())
        .join(prod, "product_id", "inner")
        .where(F.col("product_price").isNotNull())
        .groupBy("report_period", "order_id")
        .agg(F.sum("product_price").alias("value"))
    )
    q = values.groupBy("report_period").agg(
        F.count(F.lit(1)).alias("orders"),
        sketches.approx_quantiles("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return q.select(
        "report_period", "orders",
        *[F.col("_q")[i].cast("decimal(25,2)").alias(name) for i, name in enumerate(["q25", "q50", "q75"])],
    )


BUYERS_TABLE = "buyers_by_month"
BUYERS = T.StructType([T.StructField("report_period", T.StringType()), T.StructField("lines", T.LongType()), T.StructField("buyers", T.BinaryType())])


def store_monthly_buyers(orders: DataFrame, wh: Warehouse, periods: list[str] | None = None) -> None:
    """Store one summary of the buyers of each month, or renew those of some months (given only these months' orders).

    A summary is a sketch of bounded size that can be merged with others, so a buyer of several months counts once.
    """
    wh.define(BUYERS_TABLE, BUYERS)
    bought = orders.withColumn("report_period", report_period()).where("customer_id is not null and report_period is not null")
    fresh = bought.groupBy("report_period").agg(F.count(F.lit(1)).alias("lines"), sketches.distinct_sketch("customer_id").alias("buyers"))
    kept = [] if periods is None else [wh.table(BUYERS_TABLE).where(~F.col("report_period").isin(periods))]
    wh.replace(BUYERS_TABLE, reduce(DataFrame.unionByName, kept, fresh))


def buyers_by_month_span(wh: Warehouse) -> DataFrame:
    """Lines (exact) and estimated distinct buyers for every span of months, from the stored summaries alone.

    Each first month takes up the following ones in order, so a span needs one merge more than the span before it.
    The number of spans is bounded by the calendar.
    """
    months = wh.table(BUYERS_TABLE)
    starts = months.select(F.col("report_period").alias("from_period"))
    spans = months.withColumnRenamed("report_period", "to_period").join(F.broadcast(starts), F.col("from_period") <= F.col("to_period"))
    until = Window.partitionBy("from_period").orderBy("to_period")
    return spans.select(
        "from_period", "to_period", F.sum("lines").over(until).alias("lines"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers").over(until)).alias("approx_customers"),
    )
