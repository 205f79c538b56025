"""Properties: unique mart keys, loads that compose, and row choice against brute force."""

import datetime as d

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from atelier import model
from atelier.operators.rows import latest_row_per_key, least_row_per_key
from atelier.plans import jobs, loading
from tests.oracle import rows_of


def test_loading_two_halves_equals_loading_the_whole(spark, data_dir):
    folder = f"{data_dir}/odd"
    sources = jobs.site_sources(spark, folder)
    source = sources[model.CRAFTSMEN.source]
    middle = source.agg(F.percentile_approx("craftsman_id", 0.5)).collect()[0][0]
    whole = jobs.restored_warehouse(spark, folder, "test-whole-dim", [model.CRAFTSMEN.table])
    loading.load_dimension(whole, source, model.CRAFTSMEN, jobs.SNAPSHOT_TIME)
    halves = jobs.restored_warehouse(spark, folder, "test-halves-dim", [model.CRAFTSMEN.table])
    loading.load_dimension(halves, source.where(F.col("craftsman_id") <= middle), model.CRAFTSMEN, jobs.SNAPSHOT_TIME)
    loading.load_dimension(halves, source.where(F.col("craftsman_id") > middle), model.CRAFTSMEN, jobs.SNAPSHOT_TIME)
    assert rows_of(halves.table(model.CRAFTSMEN.table)) == rows_of(whole.table(model.CRAFTSMEN.table))


def _sort_key(value):
    return (value is None, value if value is not None else "")


small_text = st.one_of(st.none(), st.sampled_from(["", " a", "a", "A", "é", "b", "Б"]))
rows_strategy = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 3)), small_text, small_text, st.integers(0, 3)), min_size=1, max_size=25
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_row_choice_matches_brute_force(spark, rows):
    stamped = [(k, a, b, d.datetime(2024, 1, 1 + t)) for k, a, b, t in rows]
    df = spark.createDataFrame(stamped, "k bigint, a string, b string, load_dttm timestamp")
    least = {r.k: (r.a, r.b) for r in least_row_per_key(df.drop("load_dttm"), "k").collect()}
    latest = {r.k: (r.a, r.b, r.load_dttm) for r in latest_row_per_key(df, "k").collect()}
    expected_least, expected_latest = {}, {}
    for k in {r[0] for r in stamped if r[0] is not None}:
        group = [r for r in stamped if r[0] == k]
        first = min(group, key=lambda r: (_sort_key(r[1]), _sort_key(r[2])))
        expected_least[k] = (first[1], first[2])
        newest = max(r[3] for r in group)
        top = min((r for r in group if r[3] == newest), key=lambda r: (_sort_key(r[1]), _sort_key(r[2])))
        expected_latest[k] = (top[1], top[2], top[3])
    assert least == expected_least
    assert latest == expected_latest


listing_rows = st.lists(
    st.tuples(st.one_of(st.none(), st.sampled_from(["b", "a", "B", "ä", ""])), st.one_of(st.none(), st.integers(-3, 3))),
    min_size=0,
    max_size=30,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=listing_rows)
def test_numbered_listing_matches_a_sort(spark, rows):
    from atelier.plans.reports import numbered_listing

    df = spark.createDataFrame(rows, "t string, i bigint")
    got = sorted((r.row_no, r.t, r.i) for r in numbered_listing(df, ["t", "i"], ["t", "i"]).collect())
    expected = sorted(rows, key=lambda r: (_sort_key(r[0]), _sort_key(r[1])))
    assert [(t, i) for _, t, i in got] == expected
    assert [n for n, _, _ in got] == list(range(1, len(rows) + 1))


order_line = st.tuples(
    st.one_of(st.none(), st.integers(1, 4)),
    st.integers(10, 12),
    st.sampled_from(["created", "done", "Done", None]),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(source=st.lists(order_line, max_size=12), target=st.lists(order_line, max_size=12))
def test_changed_orders_match_set_comparison(spark, source, target):
    from atelier.operators import incremental

    day = d.date(2024, 1, 1)

    def frame(rows):
        full = [(o, p, 1, 1, day, None, s) for o, p, s in rows]
        return spark.createDataFrame(full, model.ORDER)

    got = {r.order_id for r in incremental.changed_orders(frame(source), frame(target)).collect()}
    expected = set()
    for oid in {o for o, _, _ in source if o is not None}:
        lines_s = {(p, s) for o, p, s in source if o == oid}
        lines_t = {(p, s) for o, p, s in target if o == oid}
        if lines_s != lines_t:
            expected.add(oid)
    assert got == expected
