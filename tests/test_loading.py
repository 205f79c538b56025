"""Incremental loads, upserts, the load log, reruns and restarts."""

import datetime as d
import decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier import model
from atelier.operators import incremental
from atelier.plans import jobs, loading
from atelier.session import new_workspace
from atelier.sources.warehouse import Warehouse
from tests.oracle import rows_of

SPEC = model.EntitySpec("dim", "id", ("id", "name"), "src")
DIM = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), model.LOAD_DTTM])
OLD = d.datetime(2024, 1, 1)
TS = "2025-01-01 00:00:00"
NEW = d.datetime(2025, 1, 1)


@pytest.fixture()
def dim(spark):
    wh = Warehouse.create(spark, new_workspace(spark, "test-dim"), {"dim": (DIM, None)})
    wh.append("dim", spark.createDataFrame([(1, "A", OLD)], DIM))
    source = spark.createDataFrame(
        [(1, "A2"), (2, "B"), (2, "B"), (3, "C"), (3, "D"), (None, "E")], "id bigint, name string"
    )
    return wh, source


def names(df):
    return sorted((r.id, r.name, r.load_dttm) for r in df.collect())


def test_new_keys_take_least_row_and_rerun_adds_nothing(dim):
    wh, source = dim
    loading.load_dimension(wh, source, SPEC, TS)
    first = names(wh.table("dim"))
    assert first == [(1, "A", OLD), (2, "B", NEW), (3, "C", NEW)]
    loading.load_dimension(wh, source, SPEC, TS)
    assert names(wh.table("dim")) == first


def test_compat_load_keeps_conflicts_and_null_keys(dim):
    wh, source = dim
    loading.load_dimension_compat(wh, source, SPEC, TS)
    assert sorted((r.id, r.name) for r in wh.table("dim").collect() if r.id is not None) == [(1, "A"), (2, "B"), (3, "C"), (3, "D")]
    assert wh.table("dim").where("id is null").count() == 1
    loading.load_dimension_compat(wh, source, SPEC, TS)
    assert wh.table("dim").where("id is null").count() == 2


def test_upsert_changes_key_and_is_idempotent(dim):
    wh, source = dim
    loading.upsert_dimension(wh, source, SPEC, TS)
    once = names(wh.table("dim"))
    assert once == [(1, "A2", NEW), (2, "B", NEW), (3, "C", NEW)]
    loading.upsert_dimension(wh, source, SPEC, TS)
    assert names(wh.table("dim")) == once


def test_upsert_keeps_equal_rows_and_their_load_time(spark):
    target = spark.createDataFrame([(1, "A", OLD), (1, "Z", d.datetime(2023, 1, 1)), (4, "Q", OLD)], DIM)
    source = spark.createDataFrame([(1, "A"), (5, None)], "id bigint, name string")
    out = names(incremental.upsert_dimension(source, target, SPEC, TS))
    assert out == [(1, "A", OLD), (4, "Q", OLD), (5, None, NEW)]


def test_upsert_marks_keys_whose_stored_rows_change(spark):
    stored = [(1, "A", OLD), (2, "B", OLD), (3, "C", OLD), (3, "C", NEW), (4, None, OLD), (5, "E", OLD), (5, "F", NEW), (6, "G", OLD), (None, "H", OLD)]
    source = spark.createDataFrame([(1, "A"), (1, "A"), (2, "B2"), (3, "C"), (4, None), (7, "I"), (None, "J")], "id bigint, name string")
    marked = incremental.marked_upsert(source, spark.createDataFrame(stored, DIM), SPEC, TS)
    # Keys 3 and 5 had two rows, which became one.
    assert {r.id: r[incremental.CHANGED] for r in marked.collect()} == {1: False, 2: True, 3: True, 4: False, 5: True, 6: False, 7: True}
    # The mark takes no comparison of the two versions: the rows are shuffled by row and by key, as without it.
    assert marked._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 2


ORDER = model.ORDER


def order_rows(spark, rows):
    return spark.createDataFrame(rows, ORDER)


def test_fact_load_adds_whole_new_orders_once(spark):
    day = d.date(2024, 5, 1)
    target = order_rows(spark, [(1, 10, 7, 3, day, None, "created")]).withColumn("load_dttm", F.lit(OLD))
    source = order_rows(spark, [
        (1, 11, 7, 3, day, None, "created"),
        (2, 10, 7, 3, day, None, "created"),
        (2, 10, 7, 3, day, None, "created"),
        (2, 10, 7, 3, day, day, "done"),
        (2, 12, 7, 3, day, None, "created"),
        (None, 10, 7, 3, day, None, "created"),
    ])
    fresh = incremental.new_order_lines(source, target, TS)
    assert sorted((r.order_id, r.product_id, r.order_status) for r in fresh.collect()) == [
        (2, 10, "created"), (2, 10, "done"), (2, 12, "created")
    ]


def test_upsert_orders_replaces_every_line_of_changed_orders(spark):
    day = d.date(2024, 5, 1)
    target = order_rows(spark, [
        (1, 10, 7, 3, day, None, "in_progress"),
        (1, 11, 7, 3, day, None, "in_progress"),
        (2, 10, 7, 3, day, None, "created"),
        (3, 10, 7, 3, day, None, "created"),
        (None, 10, 7, 3, day, None, "created"),
    ]).withColumn("load_dttm", F.lit(OLD))
    source = order_rows(spark, [
        (1, 10, 7, 3, day, day, "done"),
        (1, 11, 7, 3, day, day, "done"),
        (2, 10, 7, 3, day, None, "created"),
        (4, 10, 7, 3, day, None, "created"),
    ])
    out = incremental.upsert_orders(source, target, TS)
    got = sorted(((r.order_id or 0), r.product_id, r.order_status, r.load_dttm) for r in out.collect())
    assert got == [
        (0, 10, "created", OLD),
        (1, 10, "done", NEW), (1, 11, "done", NEW),
        (2, 10, "created", OLD),
        (3, 10, "created", OLD),
        (4, 10, "created", NEW),
    ]
    again = incremental.upsert_orders(source, out, TS)
    assert rows_of(again) == rows_of(out)


def test_load_log_records_a_run_once(spark):
    wh = Warehouse.create(spark, new_workspace(spark, "test-log"), {model.LOAD_LOG_TABLE: (model.LOAD_LOG_SCHEMA, None)})
    loading.record_run(wh, TS)
    loading.record_run(wh, TS)
    assert [(r.id, r.load_dttm) for r in wh.table(model.LOAD_LOG_TABLE).collect()] == [(1, NEW)]


def test_restarted_run_equals_one_run(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    sources = jobs.site_sources(spark, folder)
    whole = jobs.restored_warehouse(spark, folder, "test-whole")
    expected_mart = rows_of(loading.load_warehouse(whole, sources, TS))
    wh = jobs.restored_warehouse(spark, folder, "test-restart")
    for spec in loading.DIMENSIONS[:2]:
        loading.load_dimension(wh, sources[spec.source], spec, TS)
    lines = incremental.new_order_lines(sources[model.ORDERS.source], wh.table(model.ORDERS.table), TS)
    # Made-up stop: only the files of the first two of four tasks were committed,
    # and lines are spread over tasks at random, so some orders are half written.
    wh.append(model.ORDERS.table, lines.repartition(4).where(F.spark_partition_id() < 2).checkpoint())
    assert rows_of(loading.load_warehouse(wh, sources, TS)) == expected_mart
    for table in jobs.WAREHOUSE_TABLES:
        assert rows_of(wh.table(table)) == rows_of(whole.table(table)), table
    rerun = rows_of(loading.load_warehouse(wh, sources, TS))
    assert rerun == expected_mart
    assert wh.table(model.LOAD_LOG_TABLE).count() == whole.table(model.LOAD_LOG_TABLE).count()


def test_erase_keeps_definitions(spark, data_dir):
    wh = jobs.restored_warehouse(spark, f"{data_dir}/sf0.001", "test-erase")
    loading.rebuild_mart(wh)
    before = {t: wh.table(t).schema for t in loading.ERASE_ORDER}
    report = {r.table_name: r for r in loading.erase_warehouse(wh).collect()}
    assert set(report) == set(loading.ERASE_ORDER)
    for t in loading.ERASE_ORDER:
        assert wh.table(t).count() == 0 and wh.table(t).schema == before[t]
        assert report[t].column_names == ",".join(before[t].fieldNames())


def test_fact_load_completes_a_half_written_order(spark):
    day = d.date(2024, 5, 1)
    source = order_rows(spark, [
        (7, 10, 1, 3, day, None, "created"),
        (7, 11, 1, 3, day, None, "created"),
        (7, 12, 1, 3, day, None, "created"),
    ])
    # Made-up stop: one of the order's three lines was written before the run stopped.
    target = source.where("product_id = 10").withColumn("load_dttm", F.lit(NEW))
    fresh = incremental.new_order_lines(source, target, TS)
    assert sorted(r.product_id for r in fresh.collect()) == [11, 12]
    earlier = source.where("product_id = 10").withColumn("load_dttm", F.lit(OLD))
    assert incremental.new_order_lines(source, earlier, TS).count() == 0


def test_loads_report_rows_added(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    wh = jobs.restored_warehouse(spark, folder, "test-counts")
    before = {t: wh.table(t).count() for t in jobs.WAREHOUSE_TABLES}
    added = loading.load_sources(wh, jobs.site_sources(spark, folder), TS)
    for table, n in added.items():
        assert wh.table(table).count() == before[table] + n
    assert loading.load_sources(wh, jobs.site_sources(spark, folder), TS) == {t: 0 for t in added}


def test_refresh_recomputes_only_touched_months(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    wh = jobs.restored_warehouse(spark, folder, "test-refresh")
    loading.rebuild_mart(wh)
    fact = wh.table(model.ORDERS.table)
    one = fact.where("order_id is not null").orderBy("order_id").limit(1).collect()[0]
    new_id = fact.agg(F.max("order_id")).collect()[0][0] + 1
    empty = {name: spark.createDataFrame([], model.SOURCE_SCHEMAS[name]) for name in jobs.SITE_TABLES}
    # Made-up late order: a copy of an existing line under a new order id, in an old month.
    late = [(new_id, one.product_id, one.craftsman_id, one.customer_id, one.order_created_date, None, "created",
             None, None, None, None)]
    empty[model.ORDERS.source] = spark.createDataFrame(late, model.SOURCE_SCHEMAS[model.ORDERS.source])
    since = wh.table(model.LOAD_LOG_TABLE).agg(F.max("load_dttm")).collect()[0][0]
    loading.load_sources(wh, empty, TS)
    periods = {r[0] for r in loading.affected_periods(wh, since).collect()}
    assert periods == {one.order_created_date.strftime("%Y-%m")}
    refreshed = jobs.restored_warehouse(spark, folder, "test-refresh-2")
    loading.rebuild_mart(refreshed)
    out = loading.refresh_mart(refreshed, empty, TS)
    assert rows_of(out) == rows_of(loading.report_from(refreshed))


def test_three_daily_runs_with_changing_inputs(spark, data_dir):
    """Each run has its own time: no money doubles, every run is logged once, and every new month reaches the mart."""
    wh = Warehouse.create(spark, new_workspace(spark, "days"))
    day = d.date.fromisoformat
    # Made-up marketplace: one craftsman, one product of 100, and orders that arrive and finish over three days.
    sources = {
        "craft_market_craftsmans": [(1, "Ann", "Road 1", day("1980-01-01"), "ann@x.test")],
        "craft_market_customers": [(5, "Bo", "Road 2", day("1990-01-01"), "bo@x.test")],
        "craft_market_masters_products": [(1, "Ann", "Road 1", day("1980-01-01"), "ann@x.test", 7, "Mug", "Blue", "cups", decimal.Decimal(100))],
    }
    order = lambda number, created, status: (number, 7, 1, 5, day(created), None, status, "Bo", "Road 2", day("1990-01-01"), "bo@x.test")
    days = [[order(1, "2024-01-05", "created")], [order(1, "2024-01-05", "done")], [order(1, "2024-01-05", "done"), order(2, "2024-03-05", "created")]]
    for number, orders in enumerate(days, 1):
        tables = {n: spark.createDataFrame(rows, model.SOURCE_SCHEMAS[n]) for n, rows in (sources | {"craft_market_orders_customers": orders}).items()}
        run = loading.load_warehouse if number < 3 else loading.refresh_mart
        mart = {r.report_period: r.craftsman_money for r in run(wh, tables, f"2024-04-0{number} 00:00:00").collect()}
        assert wh.table(model.LOAD_LOG_TABLE).count() == number
        assert mart == ({"2024-01": 90.0} if number < 3 else {"2024-01": 90.0, "2024-03": 90.0})
