"""Staging CSV exports: routing, header binding, typing, rejects, counts and defaults."""

import csv
import datetime as d
import io
import re
from decimal import Decimal, InvalidOperation

import pytest

from atelier import model
from atelier.plans import jobs, staging
from atelier.session import new_workspace
from atelier.sources import csv_exports
from atelier.sources.snapshot import Snapshot

# Made-up export: columns in a different order, quoted commas and quotes, an
# empty quoted field, a record spanning two lines, an uncastable id and ragged rows.
CUSTOMERS_CSV = (
    'customer_name,customer_id,customer_birthday\n'
    '"Lee, ""Al""",1,1990-05-01\n'
    '"",2,\n'
    '"two\nlines",3,1980-01-01\n'
    'Kim,x,1990-05-01\n'
    'Short,5\n'
    'Long,6,1990-05-01,extra\n'
)
TS = d.datetime(2024, 12, 28)


@pytest.fixture(scope="module")
def files(spark):
    rows = [
        ("in/craft_market_customers/complete_craft_market_customers_20241228_00000.csv", TS, CUSTOMERS_CSV),
        ("in/craft_market_customers/complete_craft_market_customers_20240101_00000.csv", TS, "customer_id\n9\n"),
        ("in/craft_market_customers/craft_market_customers_backup_000.csv", TS, "customer_id\n"),
        ("in/craft_market_customers/complete_craft_market_customers_draft_000.txt", TS, "x"),
        ("in/craft_market_craftsmans/complete_craft_market_craftsmans_20241228_00000.csv", TS, "craftsman_id,craftsman_name\n"),
    ]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, content string")


def test_routing_picks_newest_extract(files):
    routes = {(r.table_name, r.path.rsplit("/", 1)[1]) for r in csv_exports.route_files(files).collect()}
    assert routes == {
        ("craft_market_customers", "complete_craft_market_customers_20241228_00000.csv"),
        ("craft_market_craftsmans", "complete_craft_market_craftsmans_20241228_00000.csv"),
    }
    with pytest.raises(FileNotFoundError):
        csv_exports.require_routes(csv_exports.route_files(files))


def test_header_binding_typing_and_rejects(files):
    parsed = csv_exports.parse_exports(files, ["craft_market_customers"])["craft_market_customers"]
    ok = {r.record_no: r for r in csv_exports.accepted(parsed, model.CUSTOMER).collect()}
    assert sorted(ok) == [1, 2, 3]
    assert (ok[1].customer_id, ok[1].customer_name, ok[1].customer_birthday) == (1, 'Lee, "Al"', d.date(1990, 5, 1))
    assert (ok[2].customer_name, ok[2].customer_birthday, ok[2].customer_address) == (None, None, None)
    assert ok[3].customer_name == "two\nlines"
    bad = {r.record_no: (r.reason, r.field) for r in csv_exports.rejected(parsed).collect()}
    assert bad == {4: ("bad_value", "customer_id"), 5: ("field_count", None), 6: ("field_count", None)}


def test_defaults_fill_empty_and_absent_fields(files):
    parsed = csv_exports.parse_exports(
        files, ["craft_market_customers"], defaults={"craft_market_customers": {"customer_address": "unknown", "customer_name": "?"}}
    )["craft_market_customers"]
    ok = {r.record_no: r for r in csv_exports.accepted(parsed, model.CUSTOMER).collect()}
    assert ok[2].customer_name == "?" and ok[1].customer_address == "unknown" and ok[1].customer_email is None


def test_header_only_file_counts_zero(files):
    parsed = csv_exports.parse_exports(files, ["craft_market_craftsmans"])["craft_market_craftsmans"]
    routes = csv_exports.route_files(files, ["craft_market_craftsmans"])
    counts = csv_exports.file_counts(parsed, routes).collect()
    assert [(r.rows_read, r.rows_accepted, r.rows_rejected) for r in counts] == [(0, 0, 0)]


def _expected_records(content: str, schema):
    """Straightforward Python statement of the staging rules, used as a check."""
    csv.field_size_limit(2**31 - 1)
    reader = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
    header, out = reader[0], []
    for no, rec in enumerate(reader[1:], start=1):
        if len(rec) != len(header):
            out.append((no, "field_count", None, None))
            continue
        values, bad = {}, None
        for name, text in zip(header, rec):
            if name not in schema.fieldNames():
                continue
            kind = schema[name].dataType.simpleString()
            v = None if text == "" else text
            if v is not None and kind != "string":
                t = v.strip()
                try:
                    if kind == "bigint":
                        v = int(t) if re.fullmatch(r"[+-]?\d+", t) else None
                        if v is not None and not -(2**63) <= v < 2**63:
                            v = None
                    elif kind == "date":
                        v = d.date.fromisoformat(t) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", t) else None
                    else:
                        v = Decimal(t).quantize(Decimal("0.01"))
                except (ValueError, InvalidOperation):
                    v = None
                if v is None and bad is None:
                    bad = name
            values[name] = v
        row = None if bad else tuple(values.get(c) for c in schema.fieldNames())
        out.append((no, "bad_value" if bad else None, bad, row))
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_staging_matches_plain_python(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    files = Snapshot(spark, folder)["source_files"]
    routes = {r.path: r.table_name for r in csv_exports.route_files(files).collect()}
    contents = {r.path: r.content for r in files.collect() if r.path in routes}
    parsed = csv_exports.parse_exports(files)
    for table, records in parsed.items():
        schema = model.SOURCE_SCHEMAS[table]
        got = {}
        for r in records.collect():
            values = None if r.reason else tuple(r[c] for c in schema.fieldNames())
            got[(r.source_path, r.record_no)] = (r.reason, r.field, values)
        expected = {}
        for path, t in routes.items():
            if t == table:
                for no, reason, field, values in _expected_records(contents[path], schema):
                    expected[(path, no)] = (reason, field, values)
        assert got == expected, table


def test_stage_sources_replaces_tables_and_reports(spark, data_dir):
    folder = f"{data_dir}/odd"
    wh = staging.create_staging(spark, new_workspace(spark, "test-staging"))
    report = {r.table_name: r for r in staging.stage_sources(Snapshot(spark, folder)["source_files"], wh).collect()}
    assert set(report) == set(model.SOURCE_SCHEMAS)
    for t, r in report.items():
        assert r.rows_read == r.rows_accepted + r.rows_rejected
        assert wh.table(t).count() == r.rows_accepted
        assert wh.table(t).schema == model.SOURCE_SCHEMAS[t]
    assert wh.table(staging.QUARANTINE_TABLE).count() == sum(r.rows_rejected for r in report.values())
    first = {t: sorted(map(tuple, wh.table(t).collect()), key=str) for t in report}
    staging.stage_sources(Snapshot(spark, folder)["source_files"], wh)
    assert {t: sorted(map(tuple, wh.table(t).collect()), key=str) for t in report} == first


def test_full_refresh_drops_previous_rows(spark, data_dir):
    folder = f"{data_dir}/odd"
    out = jobs.stage_full_refresh(spark, folder)
    parsed = csv_exports.parse_exports(Snapshot(spark, folder)["source_files"], ["craft_market_customers"])
    assert out.count() == csv_exports.accepted(parsed["craft_market_customers"], model.CUSTOMER).count()
    assert out.schema == model.CUSTOMER


def test_short_dates_long_fields_and_unclosed_quotes(spark):
    # Made-up exports: a name with only a year, a field of a megabyte, and a quote that is never closed.
    header = "craftsman_id,craftsman_name,craftsman_address,craftsman_birthday,craftsman_email\n"
    content = header + f"1,{'x' * 1_000_000},,,\n2,\"{'y' * 200_000}\n3,z,,,"
    name = "in/complete_craft_market_craftsmans_2024.csv"
    files = spark.createDataFrame([(name, d.datetime(2024, 1, 1), content)], "path string, modified_at timestamp, content string")
    assert [tuple(r) for r in csv_exports.route_files(files).collect()] == [("craft_market_craftsmans", name, "2024.csv")]
    records = csv_exports.parse_exports(files, ["craft_market_craftsmans"])["craft_market_craftsmans"].collect()
    assert [(r.record_no, r.reason) for r in sorted(records, key=lambda r: r.record_no)] == [(1, None), (2, "field_count")]
    assert len(records[0].craftsman_name) == 1_000_000


def test_fields_are_cast_once_for_all_outputs(spark):
    # Made-up exports. The craftsman file has a column of another table, whose value is no number.
    files = spark.createDataFrame(
        [
            ("in/complete_craft_market_craftsmans_20240101_0.csv", d.datetime(2024, 1, 1), "order_id,craftsman_name,craftsman_id\nx,Ann, 7 \nx,,y\nx,Bo\n"),
            ("in/complete_craft_market_orders_customers_20240101_0.csv", d.datetime(2024, 1, 1), "order_id,customer_id\nx,y\n3,4\n"),
        ],
        "path string, modified_at timestamp, content string",
    )
    parsed = csv_exports.parse_exports(files, ["craft_market_craftsmans", "craft_market_orders_customers"])
    rows = parsed["craft_market_craftsmans"].orderBy("record_no").collect()
    assert [(r.craftsman_id, r.craftsman_name, r.reason, r.field) for r in rows] == [
        (7, "Ann", None, None), (None, None, "bad_value", "craftsman_id"), (None, "Bo", "field_count", None)
    ]
    orders = parsed["craft_market_orders_customers"].orderBy("record_no").collect()
    assert [(r.order_id, r.customer_id, r.field) for r in orders] == [(None, None, "order_id"), (3, 4, None)]
    for records in parsed.values():
        plan = records._jdf.queryExecution().optimizedPlan().toString()
        assert "cast" not in plan and "trim" not in plan
