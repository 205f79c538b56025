"""Near-duplicate documents by SimHash fingerprints, linked through vantage-point trees.

A fingerprint has 64 bits: bit i is set when it is set in over half of the
hashes of the text's word shingles.  Two documents link when their
fingerprints differ in at most ``distance`` bits, and groups are whatever links
reach.

Equal fingerprints are one point, so a text with millions of copies counts
once.  Points are parted by a vantage-point tree: each node splits them at the
median Hamming distance from a vantage point.  A point's home is one leaf; it
also visits the leaves that its ball of ``distance`` bits can reach by the
triangle inequality.  The upper tree comes from a bounded sample and cuts the
points into shards; each shard goes on splitting until brute comparison is
cheap.  Every pair within the distance meets in the shard where one of the two
is at home, and only as many links leave a leaf as keep its groups connected.

Null text counts as the empty text.  A text without words has fingerprint zero
and links like any other.  Rows with a null id belong to no group.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from atelier.llm.decontamination import unused_name
from atelier.operators.components import connected_components
from atelier.session import checkpoint_root

#: Seed of the shingle hashes.
SEED = 42
#: Points of the sample that the upper tree is cut from.
SAMPLE = 100_000
#: Shards that keep a cluster's tasks busy, and the least and most points that one should hold: a point
#: visits more shards the smaller they are.
SHARDS, SHARD_LEAST, SHARD_MOST = 64, 20_000, 300_000
#: Members that a leaf compares with its visitors one by one.
LEAF = 128

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint_of(text: bytes | None, shingle: int) -> int:
    """The fingerprint of one UTF-8 text, as an unsigned number."""
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.array([xxh64_intdigest(s, SEED) for s in shingles], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of each text over shingles of ``shingle`` words, as a signed 64-bit number."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        found = [fingerprint_of(t, shingle) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return simhash(text)


def forest(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Links ``(node, root)`` that connect whatever the given links connect: one for each node but the roots."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[: len(left)], ends[len(left) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        grown = root.copy()
        np.minimum.at(grown, root[a], low)
        np.minimum.at(grown, root[b], low)
        grown = grown[grown]
        if np.array_equal(grown, root):
            break
        root = grown
    moved = root != np.arange(len(nodes))
    return np.column_stack([nodes[moved], nodes[root[moved]]])


def near_links(members: np.ndarray, visitors: np.ndarray, distance: int) -> list[np.ndarray]:
    """Links between members and the visitors within ``distance`` bits, as forests, by recursive vantage-point splits."""
    if not len(members) or not len(visitors):
        return []
    if len(members) > LEAF:
        vantage = members[len(members) // 2]
        near, far = np.bitwise_count(members ^ vantage), np.bitwise_count(visitors ^ vantage).astype(np.int16)
        middle = int(np.median(near))
        inner = near <= middle
        if inner.all():
            inner = near < middle
            middle -= 1
        if inner.any():
            return near_links(members[inner], visitors[far <= middle + distance], distance) + near_links(
                members[~inner], visitors[far > middle - distance], distance
            )
    found = []
    step = max(1, (1 << 22) // len(members))
    for start in range(0, len(visitors), step):
        block = visitors[start : start + step]
        i, j = np.nonzero(np.bitwise_count(block[:, None] ^ members[None, :]) <= distance)
        apart = block[i] != members[j]
        if apart.any():
            found.append(forest(block[i][apart], members[j][apart]))
    return found


def upper_tree(sample: np.ndarray, depth: int) -> list[tuple[int, int]]:
    """Vantage point and median distance of each inner node of a full tree, in heap order."""
    nodes, parts = [], [sample]
    for _ in range(depth):
        below = []
        for part in parts:
            vantage = part[len(part) // 2] if len(part) else np.uint64(0)
            distances = np.bitwise_count(part ^ vantage)
            middle = int(np.median(distances)) if len(part) else 32
            nodes.append((int(vantage), middle))
            below += [part[distances <= middle], part[distances > middle]]
        parts = below
    return nodes


def shards_of(points: np.ndarray, tree: list[tuple[int, int]], distance: int) -> tuple[np.ndarray, np.ndarray]:
    """``(point index, shard)`` for every shard that a ball of ``distance`` bits around a point can reach."""
    index, node = np.arange(len(points)), np.zeros(len(points), np.int64)
    for _ in range(int(math.log2(len(tree) + 1))):
        vantages, middles = np.array([v for v, _ in tree], np.uint64), np.array([m for _, m in tree])
        away = np.bitwise_count(points[index] ^ vantages[node]).astype(np.int64)
        inner, outer = away <= middles[node] + distance, away > middles[node] - distance
        index, node = np.concatenate([index[inner], index[outer]]), np.concatenate([2 * node[inner] + 1, 2 * node[outer] + 2])
    return index, node - len(tree)


def fingerprint_groups(points: DataFrame, distance: int = 3) -> DataFrame:
    """``(node, component)`` of the distinct non-null fingerprints in column ``fingerprint`` that link to others."""
    spark = points.sparkSession
    total = points.count()
    depth = max(0, math.ceil(math.log2(max(1, total) / min(max(total / SHARDS, SHARD_LEAST), SHARD_MOST))))
    share = min(1.0, SAMPLE / max(1, total))
    drawn = points.where(F.abs(F.xxhash64("fingerprint") % 1_000_000) < int(share * 1_000_000)).toPandas()["fingerprint"] if depth else []
    tree = upper_tree(np.sort(np.array(drawn, np.int64)).view(np.uint64), depth)

    def routed(batches):
        for batch in batches:
            own = batch["fingerprint"].to_numpy().view(np.uint64)
            at, home = shards_of(own, tree, 0)
            homes = np.empty(len(own), np.int64)
            homes[at] = home
            visit, shard = shards_of(own, tree, distance)
            # A pair in two shards would meet in both; it is enough that the visitor comes from the higher one.
            wanted = shard <= homes[visit]
            visit, shard = visit[wanted], shard[wanted]
            yield pd.DataFrame({"shard": shard, "fingerprint": own[visit].view(np.int64), "home": shard == homes[visit]})

    def linked(shard: pd.DataFrame) -> pd.DataFrame:
        points = shard["fingerprint"].to_numpy().view(np.uint64)
        found = near_links(points[shard["home"].to_numpy()], points, distance)
        links = np.concatenate(found) if found else np.empty((0, 2), np.uint64)
        links = forest(links[:, 0], links[:, 1]).view(np.int64) if len(links) else links.view(np.int64)
        return pd.DataFrame({"node": links[:, 0], "root": links[:, 1]})

    spread = points.mapInPandas(routed, "shard bigint, fingerprint bigint, home boolean")
    links = spread.groupBy("shard").applyInPandas(linked, "node bigint, root bigint")
    checkpoint_root(spark)
    return connected_components(links, "node", "root")


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per document with an id.

    ``component_id`` is the least id among the documents that links reach;
    documents without near duplicates have their own.
    """
    checkpoint_root(documents.sparkSession)
    prints = (
        documents.where(F.col(doc_id).isNotNull())
        .select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle).alias("fingerprint"))
        .checkpoint()
    )
    points = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    groups = fingerprint_groups(points.select("fingerprint"), distance)
    joined = points.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    least = joined.groupBy("component").agg(F.min("least_id").alias("component_id"))
    classes = joined.join(least, "component").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def first_of_each_group(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row of each near-duplicate group, with all its columns: one with the least id, or without an id if none has any.

    Rows are told apart by id and text, so different texts under one id, or under none, are groups of their own.
    """
    checkpoint_root(documents.sparkSession)
    digest = F.sha2(F.coalesce(F.col(text), F.lit("")), 256)
    # Written once, so that texts are fingerprinted once.
    prints = documents.select(F.col(doc_id).alias("id"), digest.alias("digest"), fingerprint(F.col(text), shingle).alias("fingerprint")).checkpoint()
    order = F.struct(F.col("id").isNull().alias("missing"), "id", "digest")
    points = prints.groupBy("fingerprint").agg(F.min(order).alias("first"))
    groups = fingerprint_groups(points.select("fingerprint"), distance).withColumnRenamed("node", "fingerprint")
    first = points.join(groups, "fingerprint", "left").groupBy(F.coalesce("component", "fingerprint")).agg(F.min("first").alias("first"))
    name = unused_name(documents)
    kept = first.select(F.col("first.id").alias(name + "_id"), F.col("first.digest").alias(name + "_kept"))
    same = F.col(doc_id).eqNullSafe(F.col(name + "_id")) & (F.col(name) == F.col(name + "_kept"))
    return documents.withColumn(name, digest).join(kept, same, "left_semi").dropDuplicates([doc_id, name]).drop(name)
