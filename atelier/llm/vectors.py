"""Near-duplicate embeddings by product quantisation with exact reranking.

Vectors are scaled to length one, where a cosine of at least ``threshold`` means
a distance of at most ``radius``.  A coarse quantiser deals them into inverted
lists.  What the list's centroid leaves over is cut into subspaces, each coded by
its nearest codeword.  A vector probes every list whose border lies within the
radius, which is enough to meet all its links.  There it sums distances from a
lookup table per subspace; a member whose table distance exceeds the radius by
more than its own coding error cannot link.  The rest are compared by exact
cosine in double precision.  Both limits hold for links in any direction, so no
link is missed.

Equal vectors are one point with a count, so copies cost nothing.  Large lists
are cut into blocks of members and visitors that meet in tasks of bounded size.
Tasks return link counts and only as many links as keep groups connected, never
all pairs.

Vectors that are null or zero, or hold null or non-finite components, link with nothing.
Vectors of different lengths can't be compared; each length is searched by itself.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.llm.simhash import forest
from atelier.operators.components import connected_components
from atelier.session import checkpoint_root

#: Vectors that centroids and codewords are fitted on; every vector is indexed.
TRAINING_VECTORS = 20_000
SUBSPACES, CODEWORDS = 8, 32
#: Most inverted lists; every task holds the distances between all their centroids.
LISTS = 2048
#: Members and visitors of a list that meet in one task.
BLOCK = 8192


def k_means(points: np.ndarray, count: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    centres = points[rng.choice(len(points), min(count, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = nearest_rows(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres


def nearest_rows(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


@dataclass
class ProductQuantiser:
    """Coarse centroids, and for each subspace the codewords of what they leave over."""

    centroids: np.ndarray
    codewords: list[np.ndarray]

    @classmethod
    def fit(cls, vectors: np.ndarray, lists: int, seed: int = 7) -> ProductQuantiser:
        rng = np.random.default_rng(seed)
        centroids = k_means(vectors, lists, rng)
        rest = vectors - centroids[nearest_rows(vectors, centroids)]
        return cls(centroids, [k_means(part, CODEWORDS, rng) for part in np.array_split(rest, SUBSPACES, axis=1)])

    def codes(self, vectors: np.ndarray, centroid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of members of one list, and how far each member is from what its code stands for."""
        parts = np.array_split(vectors - centroid, SUBSPACES, axis=1)
        codes = np.column_stack([nearest_rows(p, w) for p, w in zip(parts, self.codewords)])
        errors = sum(((p - w[c]) ** 2).sum(axis=1) for p, w, c in zip(parts, self.codewords, codes.T))
        return codes, np.sqrt(errors)

    def table_distances(self, visitors: np.ndarray, centroid: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distance of each visitor to what each code stands for, summed from one lookup table per subspace."""
        total = np.zeros((len(codes), len(visitors)), np.float32)
        for part, words, code in zip(np.array_split(visitors - centroid, SUBSPACES, axis=1), self.codewords, codes.T):
            table = (part**2).sum(axis=1) - 2 * words @ part.T + (words**2).sum(axis=1)[:, None]
            total += table.astype(np.float32)[code]
        return np.sqrt(np.maximum(total, 0)).T

    @cached_property
    def apart(self) -> np.ndarray:
        """Distances between all centroids."""
        squares = (self.centroids**2).sum(axis=1)
        return np.sqrt(np.maximum(squares[:, None] + squares - 2 * self.centroids @ self.centroids.T, 0))

    def probes(self, vectors: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(vector, list)`` for every list that a ball of ``radius`` reaches, and each vector's own list."""
        away = (self.centroids**2).sum(axis=1) - 2 * vectors @ self.centroids.T
        home = np.argmin(away, axis=1)
        # Beyond the plane halfway between two centroids, every point is nearer to the other one.
        reached = away - away[np.arange(len(vectors)), home][:, None] <= 2 * radius * self.apart[home] + 1e-9
        return *np.nonzero(reached), home


def unit_rows(column: pd.Series) -> np.ndarray:
    rows = np.stack(column.to_numpy()).astype(np.float64)
    # The largest component comes out first, so that very small or large vectors keep their length.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def packed_rows(column: pd.Series) -> np.ndarray:
    """Unit vectors from their bytes, which pass between tasks much faster than lists of numbers."""
    return np.frombuffer(b"".join(column)).reshape(len(column), -1)


def linked_in_list(quantiser: ProductQuantiser, number: int, members: pd.DataFrame, visitors: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Link counts and connecting links between one block of a list's members and one block of visitors."""
    radius, centroid = np.sqrt(2 - 2 * threshold), quantiser.centroids[number]
    own, other = packed_rows(members["unit"]), packed_rows(visitors["unit"])
    ids, copies = members["point"].to_numpy(), members["copies"].to_numpy()
    codes, errors = quantiser.codes(own, centroid)
    # The error and the link are two sides of a triangle; its third side is the table distance.
    limit = radius + errors + 1e-3
    gained, found = np.zeros(len(members), np.int64), []
    counts = np.zeros(len(visitors), np.int64)
    step = max(64, (1 << 17) // len(members))
    for start in range(0, len(visitors), step):
        rows = slice(start, start + step)
        near = quantiser.table_distances(other[rows], centroid, codes) <= limit
        at, to = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        if not len(at):
            continue
        links = near[np.ix_(at, to)] & (other[rows][at] @ own[to].T >= threshold)
        names = visitors["point"].to_numpy()[rows][at]
        links &= names[:, None] != ids[to][None, :]
        counts[start + at] += links @ copies[to]
        # A visitor from another list meets these members only here, so they gain its copies too.
        foreign = ~visitors["home"].to_numpy()[rows][at]
        gained[to] += (visitors["copies"].to_numpy()[rows][at] * foreign) @ links
        i, j = np.nonzero(links)
        if len(i):
            found.append(forest(names[i], ids[to][j]))
    pairs = np.concatenate(found) if found else np.empty((0, 2), np.int64)
    pairs = forest(pairs[:, 0], pairs[:, 1]) if len(pairs) else pairs
    nodes, added = np.concatenate([ids, visitors["point"].to_numpy(), pairs[:, 0]]), np.concatenate([gained, counts, np.zeros(len(pairs), np.int64)])
    roots = np.concatenate([ids, visitors["point"].to_numpy(), pairs[:, 1]])
    kept = (added > 0) | (nodes != roots)
    return pd.DataFrame({"node": nodes[kept], "root": roots[kept], "links": added[kept]})


def _points(vectors: DataFrame) -> DataFrame:
    """Each distinct usable vector once: its least id as ``point``, and its ``copies``."""
    usable = vectors.where(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    return usable.groupBy("vector").agg(F.min("vec_id").alias("point"), F.count(F.lit(1)).alias("copies"))


def _links(points: DataFrame, total: int, threshold: float) -> DataFrame:
    """Link counts of the ``total`` points, which are of one length, and connecting links between them (``node, root, links``)."""
    share = min(1.0, TRAINING_VECTORS / total)
    sample = points.where(F.pmod(F.xxhash64("point"), F.lit(1_000_000)) < max(1, int(share * 1_000_000))).select("point", "vector").toPandas()
    sample = sample if len(sample) else points.select("point", "vector").limit(1).toPandas()
    lists = int(np.clip(np.sqrt(total) / 2, 1, LISTS))
    quantiser = ProductQuantiser.fit(unit_rows(sample.sort_values("point")["vector"]), lists)
    radius = float(np.sqrt(2 - 2 * threshold))

    def probed(batches):
        for batch in batches:
            units = unit_rows(batch["vector"])
            at, number, home = quantiser.probes(units, radius)
            wanted = number <= home[at]  # the pair would meet in both lists; the lower one is enough
            at, number = at[wanted], number[wanted]
            packed = np.array([u.tobytes() for u in units], object)
            point, copies = batch["point"].to_numpy(), batch["copies"].to_numpy()
            yield pd.DataFrame({"unit": packed[at], "point": point[at], "copies": copies[at], "list": number, "home": number == home[at]})

    kind = "unit binary, point bigint, copies bigint, list bigint, home boolean"
    spread = points.mapInPandas(probed, kind).checkpoint()
    sizes = spread.groupBy("list").agg(F.count_if("home").alias("members"), F.count(F.lit(1)).alias("visitors"))
    blocks = sizes.select("list", *[F.ceil(F.col(c) / BLOCK).cast("int").alias(c) for c in ("members", "visitors")]).where("members > 0")
    cut = spread.join(blocks, "list")
    own = lambda side: F.pmod(F.xxhash64("point"), F.col(side)).cast("int")
    every = lambda side: F.explode(F.sequence(F.lit(0), F.col(side) - 1))
    columns = ["list", "unit", "point", "copies", "home"]
    members = cut.where("home").select(*columns, F.lit(True).alias("member"), own("members").alias("row"), every("visitors").alias("column"))
    visitors = cut.select(*columns, F.lit(False).alias("member"), every("members").alias("row"), own("visitors").alias("column"))

    def compared(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        held = block["member"].to_numpy()
        if held.all() or not held.any():
            return pd.DataFrame({"node": [], "root": [], "links": []}, dtype=np.int64)
        return linked_in_list(quantiser, key[0], block[held], block[~held], threshold)

    return members.unionByName(visitors).groupBy("list", "row", "column").applyInPandas(compared, "node bigint, root bigint, links bigint").checkpoint()


def near_vectors(embeddings: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", threshold: float = 0.9) -> DataFrame:
    """``(vec_id, n_links, component_id)`` per row: links to other rows, and the least id that links reach."""
    checkpoint_root(embeddings.sparkSession)
    vectors = embeddings.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    points = _points(vectors).checkpoint()
    lengths = points.groupBy(F.size("vector").alias("length")).count().collect()
    if not lengths:
        return vectors.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = reduce(DataFrame.unionByName, [_links(points.where(F.size("vector") == length), count, threshold) for length, count in lengths])
    counts = found.groupBy(F.col("node").alias("point")).agg(F.sum("links").alias("links"))
    groups = connected_components(found, "node", "root").withColumnRenamed("node", "point")
    classes = (
        points.join(counts, "point", "left").join(groups, "point", "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "point").alias("component_id"))
    )
    return vectors.join(classes, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
