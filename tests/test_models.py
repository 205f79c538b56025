"""Predictive jobs: held-out quality of the not_done model and an exact trend forecast."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from atelier.plans import models


def log_loss(p, y):
    p = min(max(p, 1e-9), 1 - 1e-9)
    return -(y * math.log(p) + (1 - y) * math.log(1 - p))


def test_not_done_model_beats_base_rate_on_held_out_orders(spark):
    # Made-up orders: every fifth craftsman fails three orders of four, the others one of ten. Statuses vary in spelling.
    rng, rows, truth = random.Random(1), [], {}
    for order in range(4000):
        craftsman = rng.randrange(40)
        failed = rng.random() < (0.75 if craftsman % 5 == 0 else 0.1)
        if order % 5 == 0:
            truth[order] = failed
        status = "created" if order % 5 == 0 else rng.choice(["not_done", " Not done"] if failed else ["done", "DONE "])
        rows += [(order, craftsman, craftsman, order % 300, status, dt.date(2024, 1 + order % 12, 1))] * rng.randrange(1, 3)
    rows.append((None, 3, 3, None, None, None))
    orders = spark.createDataFrame(rows, "order_id bigint, product_id bigint, craftsman_id bigint, customer_id bigint, order_status string, order_created_date date")
    products = spark.createDataFrame([(i, 10.0, "cups") for i in range(40)], "product_id bigint, product_price double, product_type string")
    customers = spark.createDataFrame([(i, None) for i in range(300)], "customer_id bigint, customer_birthday date")
    scored = models.predict_order_not_done(orders, products, customers).collect()
    assert len(scored) == sum(r[4] in ("created", None) for r in rows)
    base = sum(truth.values()) / len(truth)
    held = [(r.p_not_done, truth[r.order_id]) for r in scored if r.order_id is not None]
    assert sum(log_loss(p, y) for p, y in held) < 0.85 * sum(log_loss(base, y) for _, y in held)


def test_months_older_than_a_year_count_in_the_forecast(spark):
    months = [(1, f"202{y}-{m:02d}", 100.0) for y in (2, 3) for m in range(1, 13)]
    forecasts = []
    for first in (100.0, 900.0):
        mart = spark.createDataFrame([(1, "2022-01", first), *months[1:]], "craftsman_id bigint, report_period string, craftsman_money double")
        forecasts.append(models.forecast_next_month(models.monthly_payouts(mart)).first().forecast_money)
    assert abs(forecasts[0] - 100) < 1e-6 and abs(forecasts[1] - 100) > 1


def test_forecast_extends_a_linear_series(spark):
    rows = [(1, f"2024-{m:02d}", 100.0 + 10 * m) for m in range(1, 7)] + [(2, "2024-03", 50.0)]
    mart = spark.createDataFrame(rows, "craftsman_id bigint, report_period string, craftsman_money double")
    out = {r.craftsman_id: r for r in models.forecast_next_month(models.monthly_payouts(mart)).collect()}
    assert out[1].forecast_period == "2024-07" and abs(out[1].forecast_money - 170.0) < 1e-6
    assert out[2].forecast_period == "2024-04" and out[2].forecast_money == 50.0
    assert out[1].history_months == 6


def test_forecast_never_negative(spark):
    rows = [(1, f"2024-{m:02d}", float(60 - 20 * m)) for m in range(1, 4)]
    mart = spark.createDataFrame(rows, "craftsman_id bigint, report_period string, craftsman_money double")
    out = models.forecast_next_month(models.monthly_payouts(mart)).select(F.col("forecast_money")).collect()
    assert out[0][0] == 0.0
