"""Identity resolution equals a plain union-find over the same records."""

import re

import pytest
from pyspark.sql import functions as F

from atelier.operators.components import connected_components, star_step
from atelier.operators.identity import resolve_identities
from atelier.plans import jobs
from atelier.sources.snapshot import Snapshot


def _norm(text):
    if text is None:
        return None
    return re.sub(r"[ \t\n\x0b\f\r]+", " ", text).strip(" ").lower()


def union_find(records):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owner = {}
    for rid, name, born, email in records:
        parent.setdefault(rid, rid)
        keys = []
        if _norm(email) is not None:
            keys.append(("e", _norm(email)))
        if _norm(name) is not None and born is not None:
            keys.append(("n", _norm(name), born))
        for k in keys:
            if k in owner:
                union(rid, owner[k])
            else:
                owner[k] = rid
    return {rid: find(rid) for rid in parent}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_customer_identities_match_union_find(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    snap = Snapshot(spark, folder)
    cols = ["customer_id", "customer_name", "customer_birthday", "customer_email"]
    records = []
    for t in ["craft_market_customers", "craft_market_orders_customers", "craft_market_wide"]:
        records += [tuple(r) for r in snap[t].select(*cols).collect() if r[0] is not None]
    expected = union_find(records)
    got = {r.customer_id: (r.identity_id, r.records) for r in jobs.resolve_customer_identities(spark, folder).collect()}
    assert {k: v[0] for k, v in got.items()} == expected
    counts = {}
    for r in records:
        counts[r[0]] = counts.get(r[0], 0) + 1
    assert {k: v[1] for k, v in got.items()} == counts


def test_chain_links_transitively(spark):
    # Made-up people: 1 and 2 share an email, 2 and 3 share a name and birthday
    # written with other case and blanks, 4 shares nothing.
    import datetime as d

    rows = [
        (3, " Ann  Lee", d.date(1990, 1, 1), None),
        (2, "ann lee", d.date(1990, 1, 1), "A@x.test"),
        (1, "Other", None, " a@X.test "),
        (4, "Ann Lee", None, None),
    ]
    df = spark.createDataFrame(rows, "id bigint, name string, born date, email string")
    got = {r.id: r.identity_id for r in resolve_identities(df, "id", "name", "born", "email").collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4}


def test_long_chain_collapses_to_its_least_id(spark):
    # Made-up chain: id i shares an email with id i + 1, so all 60 ids form one group.
    rows = [(i, None, None, f"p{i}@x.test") for i in range(60)] + [(i + 1, None, None, f"p{i}@x.test") for i in range(59)]
    df = spark.createDataFrame(rows, "id bigint, name string, born date, email string")
    got = {r.id: r.identity_id for r in resolve_identities(df, "id", "name", "born", "email").collect()}
    assert got == {i: 0 for i in range(60)}


def test_chain_with_low_ids_at_both_ends_merges_in_few_steps(spark):
    # A chain of 1,000 nodes, 0 at one end and 1 at the other: labels that move one link a step would need hundreds.
    order = [0, *range(2, 1000), 1]
    links = spark.createDataFrame(list(zip(order, order[1:])), "a bigint, b bigint")
    current = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).checkpoint()
    for step in range(20):
        current = star_step(current).checkpoint()
        if current.where("root != 0").isEmpty():
            break
    assert step < 19 and current.count() == 999
    got = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert got == dict.fromkeys(range(1000), 0)


def test_components_ignore_null_ends_self_links_and_repeats(spark):
    links = spark.createDataFrame([(5, 4), (4, 5), (7, 7), (None, 4), (9, 8), (8, 5)], "a bigint, b bigint")
    assert {r.node: r.component for r in connected_components(links, "a", "b").collect()} == {4: 4, 5: 4, 8: 4, 9: 4}
    assert connected_components(links.limit(0), "a", "b").count() == 0
