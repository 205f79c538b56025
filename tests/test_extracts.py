"""Exports of all three sites: a fresh start, changes between extracts, and one run per extract."""

import datetime as d
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from atelier import manage, model
from atelier.plans import consolidation, jobs, staging
from atelier.session import new_workspace
from atelier.sources import csv_exports
from atelier.sources.snapshot import Snapshot
from atelier.sources.warehouse import DEFAULT_TABLES, Warehouse
from tests.oracle import rows_of
from tests.test_staging import _expected_records


@pytest.fixture(scope="module")
def files(spark, data_dir):
    snap = Snapshot(spark, f"{data_dir}/odd")
    return snap["source_files"].unionByName(snap["source1_files"]).checkpoint()


def records_by_extract(files):
    """Records of every export by table and extract date, parsed in plain Python."""
    found = defaultdict(lambda: defaultdict(list))
    contents = {r.path: r.content for r in files.collect()}
    for r in csv_exports.matching_files(files, staging.ALL_SITES).collect():
        found[r.table_name][r.extract_date] += _expected_records(contents[r.path], model.SITE_SCHEMAS[r.table_name])
    return found


def test_fresh_start_stages_all_sites(spark, data_dir, files):
    wh = jobs.restored_warehouse(spark, f"{data_dir}/odd", "test-reset")
    wh.replace("d_products", wh.table("d_products").limit(3))
    before = {t: wh.table(t).count() for t in jobs.WAREHOUSE_TABLES}
    with pytest.raises(FileNotFoundError, match=model.WIDE_TABLE):
        staging.reset_and_stage(files.where(~F.col("path").contains("wide")), wh)
    assert {t: wh.table(t).count() for t in jobs.WAREHOUSE_TABLES} == before
    expected = {(("warehouse"), t): (0, 0) for t in DEFAULT_TABLES}
    for t, extracts in records_by_extract(files).items():
        rejected = sum(reason is not None for _, reason, *_ in extracts[max(extracts)])
        expected["source", t] = (len(extracts[max(extracts)]) - rejected, rejected)
    for _ in range(2):
        report = staging.reset_and_stage(files, wh).collect()
        assert {(r.layer, r.table_name): (r.row_count, r.rows_rejected) for r in report} == expected
    assert all(wh.table(t).schema == schema for t, schema in {**model.SITE_SCHEMAS, **model.WAREHOUSE_SCHEMAS}.items())


def test_changes_between_extracts_equal_plain_sets(spark, files):
    expected = set()
    for table, extracts in records_by_extract(files).items():
        at, before = model.SITE_SCHEMAS[table].fieldNames().index(staging.SITE_KEYS[table]), defaultdict(set)
        for date in sorted(extracts):
            now = defaultdict(set)
            for _, reason, _, row in extracts[date]:
                if reason is None and row[at] is not None:
                    now[row[at]].add(row)
            for key in before.keys() | now.keys():
                if before[key] != now[key]:
                    change = "added" if not before[key] else "changed" if now[key] else "removed"
                    expected.add((table, date, key, change, len(before[key]), len(now[key])))
            before = now
    wh = staging.create_staging(spark, new_workspace(spark, "test-changes"))
    found = staging.extract_changes(files, wh)
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)
    ready = {t: wh.table(staging.changes_table(t)).count() for t in staging.ALL_SITES}
    assert ready == {t: sum(e[5] for e in expected if e[0] == t) for t in staging.ALL_SITES}


def test_series_of_runs_goes_on_after_a_stop(spark, files, monkeypatch):
    def series(label):
        wh = Warehouse.create(spark, new_workspace(spark, label), {**staging.STAGING_TABLES, **DEFAULT_TABLES})
        return wh, lambda: consolidation.load_by_extract(wh, files, d.datetime(2025, 1, 1), "2025-01-01")

    whole, run = series("test-series")
    mart = rows_of(run())
    dates = {date for extracts in records_by_extract(files).values() for date in extracts}
    log = [(r.id, r.load_dttm) for r in whole.table(model.LOAD_LOG_TABLE).orderBy("id").collect()]
    assert log == [(k + 1, d.datetime(2025, 1, 1 + k)) for k in range(len(dates))] and len(dates) > 1

    stopped, again = series("test-stopped-series")
    # Made-up stop: the second run ends after its log entry and before its mart.
    done, rebuild = [], consolidation.loading.rebuild_mart
    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="made-up stop"):
        def stop_at_second(*args):
            done.append(1)
            if len(done) == 2:
                raise RuntimeError("made-up stop")
            return rebuild(*args)

        patched.setattr(consolidation.loading, "rebuild_mart", stop_at_second)
        again()
    for _ in range(2):
        assert rows_of(again()) == mart
        for t in [*jobs.WAREHOUSE_TABLES, staging.QUARANTINE_TABLE]:
            assert rows_of(stopped.table(t)) == rows_of(whole.table(t)), t


def test_commands_build_on_the_same_tables(spark, data_dir, tmp_path, files):
    location, folder = new_workspace(spark, "test-standing"), f"{data_dir}/sf0.001"
    run = lambda command, argument=None, time="2025-01-01 00:00:00": manage.run(manage.standing_warehouse(spark, location), command, argument, time)
    first = run("load", folder).count()
    assert run("update", folder, "2025-01-02 00:00:00").count() == run("show").count() == first
    wh = manage.standing_warehouse(spark, location)
    assert wh.table(model.LOAD_LOG_TABLE).count() == 2
    run("roll-back", "2025-01-01 12:00:00")
    assert wh.table(model.LOAD_LOG_TABLE).count() == 1
    for r in files.collect():
        path = tmp_path / r.path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(r.content or "", encoding="utf-8", newline="")
    assert run("reset", str(tmp_path)).where("layer = 'source' and row_count > 0").count() == 5
    assert run("extracts", str(tmp_path)).count() > 0
    assert run("erase").where("row_count > 0").count() == 0
    spark.sql(f"DROP DATABASE {manage.DATABASE} CASCADE")
