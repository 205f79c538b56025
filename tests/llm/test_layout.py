"""The chat tree restores every conversation, and shuffled shards hold every row once."""

import hashlib

from pyspark.sql import functions as F

from atelier.llm import chat, jobs, sharding

# Made up for the test: turns that share beginnings, imitate markup, repeat, or lack parts.
TURNS = [
    (1, 0, "user", "Hi"), (1, 1, "assistant", "Hello </turn>\n<turn user>&lt;"), (1, 2, "user", "Bye"),
    (2, 0, "user", "Hi"), (2, 1, "assistant", "Hello </turn>\n<turn user>&lt;"), (2, 2, "user", "More"), (2, 3, "assistant", "Yes"),
    (3, 0, "user", "Hi"), (3, 1, "assistant", "Other"), (4, 0, "user", "Hi"), (5, None, None, None), (5, 1, "a>b", "&amp;"), (5, 1, "a>b", "&amp;"),
    (6, 0, "user", "Hi"), (6, 1, "assistant", "Hello </turn>\n<turn user>&lt;"), (6, 2, "user", "Bye"), (7, 0, "assistant", ""), (8, 0, "system", "long " * 50_000),
]
SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_conversations_read_back_from_the_tree(spark):
    rows = spark.createDataFrame(TURNS, SCHEMA).withColumn("depth", F.lit("clash")).withColumn("node", F.lit(1))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {r.conv_id: r for r in jobs.format_conversations(rows).collect()}
    assert len(found) == 8
    for conv, row in found.items():
        turns = [(r or "", t or "") for c, _, r, t in TURNS if c == conv]
        learned = "".join(t for r, t in turns if r == "assistant")
        assert (row.n_turns, row.loss_chars) == (len(turns), len(learned))
        assert row.turns_sha256 == digest("".join(f"{r}\n{t}\n" for r, t in turns))
        assert row.loss_sha256 == digest(learned)
    assert jobs.format_conversations(rows.limit(0)).count() == 0


def test_shared_turns_are_emitted_once_and_seen_by_their_descendants_only(spark):
    tree = chat.chat_tree(spark.createDataFrame(TURNS, SCHEMA))
    nodes = {r.node: r for r in tree.nodes.collect()}
    paths = {}
    for conv, _, node in sorted(tuple(r) for r in tree.turns.collect()):
        paths.setdefault(conv, []).append(node)
    assert len(nodes) == len({tuple(p[: i + 1]) for p in paths.values() for i in range(len(p))})
    end = 0
    for node in sorted(nodes.values(), key=lambda n: n.start):  # the stream has neither gaps nor overlaps
        assert node.start == end and node.chars == len(node.formatted)
        end += node.chars
    parents = {n: set(p[: i + 1]) for p in paths.values() for i, n in enumerate(p)}
    for name, node in nodes.items():
        seen = {other for other, o in nodes.items() if o.start <= node.start < o.visible_until}
        assert seen == parents[name]
        assert node.position == sum(nodes[a].chars for a in parents[name] - {name})


def test_shards_hold_every_row_once_in_equal_numbers(spark, tmp_path):
    rows = spark.createDataFrame([(i, None if i % 50 == 0 else "é" * (i % 90), i) for i in range(1003)], "doc_id bigint, text string, slot int")
    orders = []
    for run in ("a", "b"):
        sharding.write_shuffled(rows, str(tmp_path / run), "doc_id", "text", shards=40, seed=1, bucket_bytes=9000)
        orders.append(sorted((r["shard"], r["slot"], r["doc_id"], r["text"]) for r in spark.read.parquet(str(tmp_path / run)).collect()))
    assert orders[0] == orders[1]
    assert sorted((d, t) for *_, d, t in orders[0]) == sorted(tuple(r) for r in rows.select("doc_id", "text").collect())
    sizes = {}
    for shard, slot, *_ in orders[0]:
        assert slot == sizes.get(shard, 0)
        sizes[shard] = slot + 1
    assert len(sizes) == 40 and max(sizes.values()) - min(sizes.values()) <= 1
    ids = [d for *_, d, _ in orders[0]]
    assert 0.4 < sum(a < b for a, b in zip(ids, ids[1:])) / len(ids) < 0.6
    sharding.write_shuffled(rows.limit(0), str(tmp_path / "none"), "doc_id", "text", shards=4)


def test_rows_of_one_key_spread_over_many_buckets(spark, tmp_path):
    # Two thirds of the rows have no key or share one; many are equal altogether.
    rows = spark.createDataFrame([((None, 7, i)[i % 3], "x" * (i % 5 * 10)) for i in range(3000)], "doc_id bigint, text string")
    heavy = spark.createDataFrame([(None,), (7,)], "_heavy bigint")
    salted = sharding.spread_heavy_keys(rows, heavy, "doc_id")
    assert salted.where("doc_id is null or doc_id = 7").agg(F.count_distinct("_salt")).first()[0] == 2000
    sharding.write_shuffled(rows, str(tmp_path / "out"), "doc_id", "text", shards=7, bucket_bytes=5000)
    found = spark.read.parquet(str(tmp_path / "out"))
    assert found.groupBy("doc_id", "text").count().exceptAll(rows.groupBy("doc_id", "text").count()).isEmpty()
    places = found.groupBy("shard").agg(F.count_distinct("slot").alias("n"), F.max("slot").alias("last")).collect()
    assert sum(p.n for p in places) == 3000 and all(p.n == p.last + 1 and p.n in (428, 429) for p in places)
