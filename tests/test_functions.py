"""Column functions and row-choice operators on small hand-built rows."""

import datetime as d
from decimal import Decimal

from pyspark.sql import functions as F

from atelier.functions import (
    age_years,
    case_when_status,
    days_between,
    empty_to_null,
    format_period,
    month_bucket,
    next_load_id,
    normalize_name,
    scale_amount,
)
from atelier.operators.rows import latest_row_per_key, least_row_per_key


def test_date_functions(spark):
    df = spark.createDataFrame([(d.date(2024, 2, 29), d.date(2024, 3, 2)), (None, d.date(2024, 1, 1))], "a date, b date")
    rows = df.select(
        month_bucket("a").alias("m"), format_period("a").alias("p"), days_between("b", "a").alias("n"),
        age_years("a", d.date(2025, 2, 28)).alias("y"),
    ).collect()
    assert (rows[0].m, rows[0].p, rows[0].n) == (d.date(2024, 2, 1), "2024-02", 2)
    assert abs(rows[0].y - 365 / 365.25) < 1e-12
    assert (rows[1].m, rows[1].p, rows[1].n, rows[1].y) == (None, None, None, None)


def test_money_and_status(spark):
    df = spark.createDataFrame(
        [(Decimal("0.05"), "done"), (Decimal("10.01"), "Done"), (None, None)], "price decimal(15,2), order_status string"
    )
    rows = df.select(
        scale_amount("price", "0.9").alias("c"), case_when_status("done", F.col("price")).alias("done_price")
    ).collect()
    assert [r.c for r in rows] == [Decimal("0.045"), Decimal("9.009"), None]
    assert [r.done_price for r in rows] == [Decimal("0.05"), None, None]


def test_text_functions(spark):
    df = spark.createDataFrame([("",), ("  ",), (" Ann \t LEE ",), (None,)], "t string")
    rows = df.select(empty_to_null("t").alias("e"), normalize_name("t").alias("n")).collect()
    assert [r.e for r in rows] == [None, "  ", " Ann \t LEE ", None]
    assert [r.n for r in rows] == ["", "", "ann lee", None]


def test_next_load_id(spark):
    empty = spark.createDataFrame([], "id bigint")
    assert empty.agg(next_load_id()).collect()[0][0] == 1
    assert spark.createDataFrame([(3,), (7,)], "id bigint").agg(next_load_id()).collect()[0][0] == 8


def test_least_and_latest_row(spark):
    rows = [
        (1, None, "b", d.datetime(2024, 1, 1)),
        (1, "z", "a", d.datetime(2024, 1, 1)),
        (1, "z", None, d.datetime(2024, 1, 1)),
        (2, "x", "y", d.datetime(2023, 1, 1)),
        (2, "w", "y", d.datetime(2022, 1, 1)),
        (None, "a", "a", d.datetime(2024, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "k bigint, a string, b string, load_dttm timestamp")
    least = {r.k: (r.a, r.b) for r in least_row_per_key(df.drop("load_dttm"), "k").collect()}
    assert least == {1: ("z", "a"), 2: ("w", "y")}
    latest = {r.k: (r.a, r.b) for r in latest_row_per_key(df, "k").collect()}
    assert latest == {1: ("z", "a"), 2: ("x", "y")}


def test_command_line_lists_every_job():
    from atelier.__main__ import available_jobs

    names = available_jobs()
    assert {"craftsman_report", "load_warehouse", "stage_sources", "resolve_customer_identities"} <= set(names)
    assert "restored_warehouse" not in names and "site_sources" not in names


def test_command_line_writes_a_job_result(spark, data_dir):
    from atelier.__main__ import main
    from atelier.plans import jobs
    from atelier.session import new_workspace

    out = new_workspace(spark, "test-cli") + "/result"
    main(["platform_monthly_revenue", f"{data_dir}/sf0.001", "--output", out])
    written = spark.read.parquet(out)
    expected = jobs.platform_monthly_revenue(spark, f"{data_dir}/sf0.001")
    assert written.count() == expected.count() and written.columns == expected.columns
