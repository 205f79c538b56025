"""Physical plans: no Python in the mart, pushed-down filters, partial top-k, one fact read per branch."""

from atelier import model
from atelier.plans import jobs, reports
from atelier.sources.snapshot import Snapshot


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_prune_columns_and_push_filters(spark, data_dir):
    snap = Snapshot(spark, f"{data_dir}/sf0.01")
    df = reports.completion_time_distribution(snap["f_orders"], snap["d_products"])
    physical = plan(df)
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,done)" in physical
    assert "ReadSchema: struct<product_id:bigint,order_created_date:date,order_completion_date:date,order_status:string>" in physical


def test_top_k_limits_each_partition_before_the_shuffle(spark, data_dir):
    df = jobs.top_craftsmen_by_month(spark, f"{data_dir}/sf0.01")
    physical = plan(df)
    assert "WindowGroupLimit" in physical


def test_left_join_on_differently_named_keys(spark):
    parents = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "n")], "x bigint, name string")
    children = spark.createDataFrame([(1, 10), (1, 11), (None, 12), (3, 13)], "y bigint, child bigint")
    out = reports.left_join_skew_safe(parents, children, "x", "y")
    got = sorted((r.x or 0, r.name, r.y, r.child) for r in out.collect())
    assert got == [(0, "n", None, None), (1, "a", 1, 10), (1, "a", 1, 11), (2, "b", None, None), (2, "b", None, None)]


def test_refresh_of_one_month_reads_one_partition(spark, data_dir):
    wh = jobs.restored_warehouse(spark, f"{data_dir}/sf0.001", "test-pruning", [model.ORDERS.table])
    stored = wh.monthly(model.ORDERS.table).versions()
    for month in ("2023-12", None):
        rows = wh.table(model.ORDERS.table, [month])
        files = rows.inputFiles()
        assert files and all(f"report_period={month or '__HIVE_DEFAULT_PARTITION__'}/version={stored[month]}/" in f for f in files)
        days = {r[0] for r in rows.select("order_created_date").distinct().collect()}
        assert days == {None} if month is None else {(d.year, d.month) for d in days} == {(2023, 12)}
