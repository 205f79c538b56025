"""Runs that change orders rewrite only the months they touch, in one step, and can be stopped anywhere."""

import datetime as d
from decimal import Decimal

import pytest

from atelier import model
from atelier.plans import jobs, loading
from atelier.session import new_workspace
from atelier.sources.monthly import MonthlyTable
from atelier.sources.warehouse import Warehouse
from tests.oracle import rows_of

OLD, TS = d.datetime(2024, 6, 1), "2025-01-01 00:00:00"
ORDERS = model.ORDERS.table


def order(number, month, status="created"):
    return (number, 10, 7, 3, d.date(2024, month, 5), None, status)


@pytest.fixture()
def warehouse(spark):
    """A made-up marketplace with one order in each of five months."""
    wh = Warehouse.create(spark, new_workspace(spark, "test-months"))
    fill = lambda table, *rows: wh.append(table, spark.createDataFrame([(*r, OLD) for r in rows], model.WAREHOUSE_SCHEMAS[table]))
    fill("d_craftsmans", (7, "Ann", None, None, None))
    fill("d_products", (10, "Mug", None, "cups", Decimal(100)), (11, "Bowl", None, "cups", Decimal(50)))
    fill(ORDERS, *[order(i, i) for i in range(1, 6)])
    loading.rebuild_mart(wh, "2025-01-01")
    return wh


def sources(spark, orders, products=()):
    rows = {model.ORDERS.source: [(*o, None, None, None, None) for o in orders], model.PRODUCTS.source: [(7, "Ann", None, None, None, *p) for p in products]}
    return {name: spark.createDataFrame(rows.get(name, []), model.SOURCE_SCHEMAS[name]) for name in jobs.SITE_TABLES}


def mart_files(wh):
    found = wh.table(model.MART_TABLE).inputFiles()
    return {f.split("report_period=")[1].split("/")[0]: f for f in found}


def money(wh):
    return {r.report_period: (r.count_order, r.craftsman_money) for r in wh.table(model.MART_TABLE).collect()}


def test_moved_order_rewrites_its_old_and_new_month(spark, warehouse):
    versions, files = warehouse.monthly(ORDERS).versions(), mart_files(warehouse)
    moved = sources(spark, [order(3, 5), order(1, 1)])
    loading.upsert_warehouse(warehouse, moved, TS, "2025-01-01")
    after = warehouse.monthly(ORDERS).versions()
    assert {m for m in versions if after.get(m) != versions[m]} == {"2024-03", "2024-05"} and "2024-03" not in after
    assert money(warehouse) == {"2024-01": (1, 90.0), "2024-02": (1, 90.0), "2024-04": (1, 90.0), "2024-05": (2, 180.0)}
    now = mart_files(warehouse)
    assert {m for m in files if now.get(m) != files[m]} == {"2024-03", "2024-05"}
    # A second run leaves every file and the log as they are.
    loading.upsert_warehouse(warehouse, moved, TS, "2025-01-01")
    assert warehouse.monthly(ORDERS).versions() == after and mart_files(warehouse) == now
    assert warehouse.table(model.LOAD_LOG_TABLE).count() == 1


def test_new_price_refreshes_the_months_that_use_it(spark, warehouse):
    files = mart_files(warehouse)
    loading.upsert_warehouse(warehouse, sources(spark, [(2, 11, 7, 3, d.date(2024, 2, 5), None, "created")]), TS, "2025-01-01")
    assert money(warehouse)["2024-02"] == (1, 45.0)
    loading.upsert_warehouse(warehouse, sources(spark, [], [(11, "Bowl", None, "cups", Decimal(60))]), "2025-01-02 00:00:00", "2025-01-01")
    assert money(warehouse)["2024-02"] == (1, 54.0)
    now = mart_files(warehouse)
    assert {m for m in files if now[m] != files[m]} == {"2024-02"}


@pytest.mark.parametrize("stop", ["replace", "refresh_periods", "record_run"])
def test_stopped_run_is_finished_by_repeating_it(spark, warehouse, monkeypatch, stop):
    changes = sources(spark, [order(3, 5), order(9, 8)], [(10, "Mug", None, "cups", Decimal(200))])
    before = rows_of(warehouse.table(ORDERS))

    def fail(*_):
        raise RuntimeError("made-up stop")

    # The stop comes before the fact's switch, before the mart's refresh, or before the log entry.
    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="made-up stop"):
        patched.setattr(*((MonthlyTable, "_switch") if stop == "replace" else (loading, stop)), fail)
        loading.upsert_warehouse(warehouse, changes, TS, "2025-01-01")
    assert warehouse.table(model.LOAD_LOG_TABLE).count() == 0
    if stop == "replace":
        assert rows_of(warehouse.table(ORDERS)) == before
    loading.upsert_warehouse(warehouse, changes, TS, "2025-01-01")
    assert rows_of(warehouse.table(model.MART_TABLE)) == rows_of(loading.report_from(warehouse, "2025-01-01"))
    assert money(warehouse) == {**{f"2024-0{m}": (1, 180.0) for m in (1, 2, 4, 8)}, "2024-05": (2, 360.0)}
    assert warehouse.table(model.LOAD_LOG_TABLE).count() == 1
