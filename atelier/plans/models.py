"""Predictive jobs: the chance that an open order ends not_done, and next month's payout.

Both train and score on Spark: features are DataFrame expressions and
aggregates, the classifier is MLlib's logistic regression, and the forecast
is a per-craftsman least-squares trend computed from five sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atelier import model
from atelier.functions import age_years
from atelier.operators.rows import current_dimension

FINAL_STATUSES = ("done", "not_done")
NOT_DONE = "not_done"
#: Order lines that the classifier is fitted on; every open line is scored.
TRAINING_LINES = 2_000_000
#: Months after which a month of history weighs half as much in a forecast.
HALF_LIFE_MONTHS = 12
NUMERIC_FEATURES = [
    "price", "buyer_age", "order_lines", "created_month", "craftsman_not_done_rate", "craftsman_orders", "buyer_orders",
]


def clean_status(status: str = "order_status") -> Column:
    """A status as the warehouse spells it: lower case, one underscore between words, no outer blanks."""
    return F.regexp_replace(F.lower(F.trim(status)), r"[\s_-]+", "_")


def order_line_features(orders: DataFrame, products: DataFrame, customers: DataFrame, as_of=None) -> DataFrame:
    """One row per fact line with numeric and categorical features and, for finished orders, a label.

    The craftsman's not_done rate comes from their other orders, never from any line of
    the same order, and is smoothed towards the overall rate with a prior of 20
    orders.  A line without an order id counts as an order of one line.
    """
    prod = current_dimension(products, "product_id").select("product_id", "product_price", "product_type")
    cust = current_dimension(customers, "customer_id").select("customer_id", "customer_birthday")
    status = clean_status()
    lines = orders.select(
        "order_id", "product_id", "craftsman_id", "customer_id", "order_status", "order_created_date",
        F.when(status.isin(*FINAL_STATUSES), (status == NOT_DONE).cast("double")).alias("label"),
        F.when(F.col("order_id").isNull(), F.monotonically_increasing_id()).alias("alone"),
    )
    order = ["craftsman_id", "customer_id", "order_id", "alone"]
    lines = lines.withColumn("order_label", F.max("label").over(Window.partitionBy(*order))).checkpoint()
    per_order = lines.groupBy(*order).agg(F.count(F.lit(1)).alias("n"), F.max("label").alias("label"))
    overall = per_order.agg(F.avg("label")).first()[0] or 0.0
    sizes = per_order.where("order_id is not null").groupBy("order_id").agg(F.sum("n").alias("order_lines"))
    makers = per_order.groupBy("craftsman_id").agg(
        F.count("label").alias("decided"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("failed"), F.count("order_id").alias("craftsman_orders")
    )
    buyers = per_order.where("customer_id is not null").groupBy("customer_id").agg(F.count_distinct("order_id").alias("buyer_orders"))
    own, prior = F.coalesce("order_label", F.lit(0.0)), 20.0
    others = F.col("decided") - F.col("order_label").isNotNull().cast("int")
    return (
        lines.join(prod, "product_id", "left").join(cust, "customer_id", "left")
        .join(sizes, "order_id", "left").join(makers, "craftsman_id").join(buyers, "customer_id", "left")
        .select(
            "order_id", "product_id", "craftsman_id", "customer_id", "order_status", "label",
            F.coalesce(F.col("product_price").cast("double"), F.lit(0.0)).alias("price"),
            F.coalesce(age_years("customer_birthday", as_of, model.DAYS_PER_YEAR), F.lit(0.0)).alias("buyer_age"),
            F.coalesce("order_lines", F.lit(1)).cast("double").alias("order_lines"),
            F.coalesce(F.month("order_created_date").cast("double"), F.lit(0.0)).alias("created_month"),
            ((F.col("failed") - own + F.lit(prior * overall)) / (others + F.lit(prior))).alias("craftsman_not_done_rate"),
            F.col("craftsman_orders").cast("double").alias("craftsman_orders"),
            F.coalesce(F.col("buyer_orders").cast("double"), F.lit(0.0)).alias("buyer_orders"),
            F.coalesce("product_type", F.lit("unknown")).alias("product_type"),
        )
    )


def not_done_pipeline() -> Pipeline:
    """Category encoding, feature assembly and an L2-regularised logistic regression."""
    return Pipeline(stages=[
        StringIndexer(inputCol="product_type", outputCol="type_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["type_index"], outputCols=["type_vector"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMERIC_FEATURES, "type_vector"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50, standardization=True),
    ])


def fit_not_done(features: DataFrame, training_lines: int = TRAINING_LINES):
    """Fit the pipeline on lines of finished orders, about ``training_lines`` of them at most, whole orders at a time."""
    finished = features.where(F.col("label").isNotNull())
    share = min(1.0, training_lines / max(1, finished.count()))
    return not_done_pipeline().fit(finished.where(F.pmod(F.xxhash64("order_id"), F.lit(1_000_000)) < int(share * 1_000_000)))


def score_not_done(fitted, features: DataFrame) -> DataFrame:
    """Probability of not_done for each given line."""
    scored = fitted.transform(features)
    return scored.select(
        "order_id", "product_id", "craftsman_id", "customer_id", "order_status",
        vector_to_array("probability")[1].alias("p_not_done"),
    )


def predict_order_not_done(orders: DataFrame, products: DataFrame, customers: DataFrame, as_of=None) -> DataFrame:
    """Train on finished orders and score every line of orders still open."""
    features = order_line_features(orders, products, customers, as_of).checkpoint()
    fitted = fit_not_done(features)
    return score_not_done(fitted, features.where(F.col("label").isNull()))


def monthly_payouts(mart: DataFrame) -> DataFrame:
    """Per craftsman and month index (months since 2000-01): payout, from a filled mart."""
    month = F.to_date(F.concat(F.col("report_period"), F.lit("-01")))
    return mart.where(F.col("report_period").isNotNull()).select(
        "craftsman_id",
        "report_period",
        F.months_between(month, F.lit(dt.date(2000, 1, 1))).cast("int").alias("t"),
        F.coalesce("craftsman_money", F.lit(0.0)).alias("y"),
    )


def forecast_next_month(payouts: DataFrame, half_life: float = HALF_LIFE_MONTHS) -> DataFrame:
    """Least-squares trend over each craftsman's whole history, one month ahead.

    A month ``half_life`` months before the last counts half as much as it.
    Slope and intercept come from weighted sums per craftsman (one aggregate,
    no per-craftsman Python); the forecast is clipped at zero.  A single month
    of history forecasts its own value.
    """
    last = payouts.groupBy("craftsman_id").agg(F.max("t").alias("last_t"), F.max("report_period").alias("last_period"))
    t, w = F.col("t") - F.col("last_t"), F.pow(F.lit(0.5), (F.col("last_t") - F.col("t")) / half_life)
    sums = payouts.join(last, "craftsman_id").groupBy("craftsman_id", "last_period").agg(
        F.count(F.lit(1)).alias("months"), F.sum(w).alias("n"),
        F.sum(w * t).alias("st"), F.sum(w * F.col("y")).alias("sy"),
        F.sum(w * t * F.col("y")).alias("sty"), F.sum(w * t * t).alias("stt"),
        F.avg("y").alias("mean_money"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(F.col("months") > 1, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * F.col("st")) / F.col("n")
    forecast = F.greatest(F.lit(0.0), intercept + slope)
    return sums.select(
        "craftsman_id",
        "last_period",
        F.date_format(F.add_months(F.to_date(F.concat(F.col("last_period"), F.lit("-01"))), 1), "yyyy-MM").alias("forecast_period"),
        F.col("months").alias("history_months"),
        "mean_money",
        slope.alias("trend_per_month"),
        forecast.alias("forecast_money"),
    )
