"""Consolidating the differently shaped site tables into one record per entity.

Each site contributes a projection onto the entity's columns; the sites are
unioned with their priority, and one aggregate per key picks the row of the
highest-priority site holding the key (its least distinct row, nulls last).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.functions import nulls_last_key


def consolidate_entity(sites: list[tuple[int, DataFrame]], key: str, columns: list[str]) -> DataFrame:
    """One row per key from ``sites`` given in priority order as ``(site_number, frame)``.

    Frames must carry ``columns``; rows with a null key are dropped and values
    are kept as they are.  The result has ``columns`` plus ``source_site``.
    """
    others = [c for c in columns if c != key]
    parts = [
        df.select(*columns).where(F.col(key).isNotNull()).withColumn("_rank", F.lit(rank)).withColumn("source_site", F.lit(site))
        for rank, (site, df) in enumerate(sites)
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    picked = rows.groupBy(key).agg(
        F.min(F.struct(F.col("_rank"), *nulls_last_key(others, prefix="_o"), F.col("source_site"))).alias("_row")
    )
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in others], F.col("_row.source_site").cast("int").alias("source_site"))


def consolidate_lines(sites: list[tuple[int, DataFrame]], key: str, columns: list[str]) -> DataFrame:
    """Distinct lines per order, each order taken whole from the highest-priority site holding it."""
    out = None
    claimed = None
    for site, df in sites:
        lines = df.select(*columns).where(F.col(key).isNotNull())
        if claimed is not None:
            lines = lines.join(claimed, key, "left_anti")
        lines = lines.distinct().withColumn("source_site", F.lit(site).cast("int"))
        keys = df.select(key).where(F.col(key).isNotNull()).distinct()
        claimed = keys if claimed is None else claimed.unionByName(keys)
        out = lines if out is None else out.unionByName(lines)
    return out
