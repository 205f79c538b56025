"""Near-duplicate texts and vectors, and benchmark passages, equal brute-force searches."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from atelier.llm import decontamination, simhash, vectors


def groups(ids, links):
    """Least id that links reach, by union-find."""
    parent = {i: i for i in ids}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def plain_simhash(text, shingle=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def random_texts():
    rng = random.Random(3)
    words = [f"w{i}é" for i in range(300)]
    base = [" ".join(rng.choices(words, k=rng.randrange(1, 400))) for _ in range(60)]
    near = [t.replace(" ", "  ", 1).upper().replace("É", "é") for t in base[:20]] + [t + " more" for t in base[:40]]
    return [None, "", "   ", "one", "One two", *base, *near, *[base[0]] * 30]


def test_simhash_groups_equal_all_pairs(spark):
    texts = dict(enumerate(random_texts()))
    rows = spark.createDataFrame([(i, t, i) for i, t in texts.items()] + [(None, "x", 0)], "doc_id bigint, text string, fingerprint int")
    prints = {i: plain_simhash(t) for i, t in texts.items()}
    close = [(i, j) for i in prints for j in prints if i < j and (prints[i] ^ prints[j]).bit_count() <= 3]
    assert len(close) > 500
    found = simhash.near_duplicates(rows).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == groups(texts, close)
    assert simhash.near_duplicates(rows.limit(0)).count() == 0


def test_vantage_point_shards_lose_no_pair(spark, monkeypatch):
    # Many small shards, so that links cross their borders.
    monkeypatch.setattr(simhash, "SHARD_MOST", 100)
    monkeypatch.setattr(simhash, "LEAF", 8)
    rng = np.random.default_rng(5)
    points = rng.integers(0, 2**63, 1000).astype(np.uint64)
    flips = [np.uint64(1) << rng.integers(0, 64, 500).astype(np.uint64) for _ in range(3)]
    points = np.unique(np.concatenate([points, points[:500] ^ flips[0] ^ flips[1] ^ flips[2]])).view(np.int64)
    close = np.argwhere(np.bitwise_count(points.view(np.uint64)[:, None] ^ points.view(np.uint64)[None, :]) <= 3)
    expected = groups(points.tolist(), [(int(points[i]), int(points[j])) for i, j in close if i < j])
    frame = spark.createDataFrame([(int(p),) for p in points], "fingerprint bigint")
    found = {r.node: r.component for r in simhash.fingerprint_groups(frame, 3).collect()}
    assert {p: found.get(p, p) for p in points.tolist()} == expected


def vector_rows():
    rng = np.random.default_rng(2)
    base = rng.normal(size=(120, 16))
    near = base[:60] + rng.normal(size=(60, 16)) * 0.25
    rows = [v.tolist() for v in np.concatenate([base, near])] + [base[0].tolist()] * 40 + [(base[1] * 1e-30).tolist(), (base[2] * 1e30).tolist()]
    short = [[1.0, 2.0], [2.0, 4.0], [2.0, 1.0], [1.0, 1.9], [5.0]]
    return rows + [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, *short]


@pytest.mark.parametrize("block", [8192, 16])
def test_vector_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    rows = vector_rows()
    close = []
    for length in (16, 2, 1):
        good = [i for i, v in enumerate(rows) if v and len(v) == length and all(x is not None and np.isfinite(x) for x in v) and any(v)]
        unit = np.array([rows[i] for i in good])
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        close += [(good[i], good[j]) for i, j in np.argwhere(unit @ unit.T >= 0.9) if i != j]
    frame = spark.createDataFrame(list(enumerate(rows)), "vec_id bigint, embedding array<double>")
    found = {r.vec_id: r for r in vectors.near_vectors(frame).collect()}
    assert {i: r.n_links for i, r in found.items()} == {i: sum(a == i for a, _ in close) for i in range(len(rows))}
    assert {i: r.component_id for i, r in found.items()} == groups(range(len(rows)), close)


def test_links_that_just_meet_the_threshold_are_found(spark):
    # Cosines from 0.9 to 0.92 in 64 dimensions, over enough vectors for many lists.
    rng = np.random.default_rng(4)
    base = rng.normal(size=(3000, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    aside = rng.normal(size=base.shape)
    aside -= (aside * base).sum(axis=1, keepdims=True) * base
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    cosine = rng.uniform(0.9, 0.92, (len(base), 1))
    unit = np.concatenate([base, cosine * base + np.sqrt(1 - cosine**2) * aside])
    frame = spark.createDataFrame(list(enumerate(unit.tolist())), "vec_id bigint, embedding array<double>")
    found = vectors.near_vectors(frame).agg(F.sum("n_links")).first()[0]
    assert found == int((unit @ unit.T >= 0.9).sum()) - len(unit)


def test_links_along_a_drift_are_found(spark):
    # Each vector is a small step from the last, all in one plane of 64 dimensions, so links run straight across the borders of lists.
    rng = np.random.default_rng(6)
    plane = np.linalg.qr(rng.normal(size=(64, 2)))[0]
    angles = np.sort(rng.uniform(0, 2 * np.pi, 2000))
    unit = np.column_stack([np.cos(angles), np.sin(angles)]) @ plane.T
    frame = spark.createDataFrame(list(enumerate(unit.tolist())), "vec_id bigint, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(frame).collect()}
    assert found == {i: (int(n) - 1, 0) for i, n in enumerate((unit @ unit.T >= 0.9).sum(axis=1))}


def test_tables_without_usable_vectors(spark):
    frame = spark.createDataFrame([(1, None), (2, [0.0])], "vec_id bigint, embedding array<double>")
    assert {tuple(r) for r in vectors.near_vectors(frame).collect()} == {(1, 0, 1), (2, 0, 2)}
    assert vectors.near_vectors(frame.limit(0)).count() == 0


ITEMS = [(1, "A b c d e f g h i j k l"), (2, "short item"), (3, None), (4, "--"), (None, "q r s"), (5, "b c d e f g h i j K"), (6, "é1"), (2, "short item")]
PASSAGES = [None, "", "...", "x a B c d e f, g h i J k y", "a b c d e f g h i", "a short-item! short item", "q r s q r s", "É1 é1", "z " * 5000 + "short item", "a b c d e f g h i j k l " * 3]


def plain_overlap(text):
    words_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hits, items = words_of(text), set(), set()
    for item, content in ITEMS:
        target = words_of(content)
        for start in range(max(1, len(target) - 9) if target else 0):
            window = target[start : start + 10]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hits.update(range(at, at + len(window)))
                    items |= {item} - {None}
    return len(words), sorted(hits), sorted(items)


@pytest.mark.parametrize("block", [1 << 24, 20])
def test_benchmark_overlap_equals_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(PASSAGES)], "doc_id int, text string, items string")
    benchmark = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    found = decontamination.benchmark_overlap(documents, benchmark, "found")
    assert found.columns == [*documents.columns, "found"] and found.count() == len(PASSAGES)
    for i, text, items, overlap in found.collect():
        assert (text, items) == (PASSAGES[i], "x")
        assert tuple(overlap) == plain_overlap(text), text
    empty = decontamination.benchmark_overlap(documents, benchmark.limit(0), "found")
    assert empty.agg(F.sum(F.size("found.hits"))).first()[0] == 0
    assert decontamination.benchmark_overlap(documents.limit(0), benchmark, "found").count() == 0
