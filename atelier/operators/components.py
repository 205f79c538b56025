"""Connected components of a graph given as links, without gathering any group.

Each step applies two star operations.  The first ties every node's larger
neighbours to the least node near it; the second ties a node's smaller
neighbours to the least of them.  Whole subtrees move at once, so the number
of steps grows with the logarithm of a chain's length, not with the length.
A step uses least-value aggregates and joins only: a node with millions of
links costs one aggregate row and a join partition that Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.session import checkpoint_root


def _fingerprint(links: DataFrame) -> tuple:
    """Number of links and an order-free hash of them, to see whether a step changed any."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())


def star_step(links: DataFrame) -> DataFrame:
    """One round of both star operations over distinct ``(node, root)`` links with node > root."""
    both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
    large = both.where(F.col("root") > F.col("node")).join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    lowest = large.groupBy("node").agg(F.min("root").alias("least"))
    moved = large.join(lowest, "node").where(F.col("root") > F.col("least")).select(F.col("root").alias("node"), F.col("least").alias("root"))
    return lowest.select("node", F.col("least").alias("root")).unionByName(moved).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node with a link to another; the component is its group's least node.

    Links may repeat, point either way or join a node to itself; links with a
    null end are ignored.  Nodes without links to others have no row.  Runs
    until nothing changes; each step is written to the shared checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    current = (
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root"))
        .distinct()
        .checkpoint()
    )
    before = _fingerprint(current)
    while before[0]:
        current = star_step(current).checkpoint()
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("root").alias("node"), F.col("root").alias("component")).distinct()
    return current.select("node", F.col("root").alias("component")).unionByName(roots)
