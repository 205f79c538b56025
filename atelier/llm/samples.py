"""Bounded samples of labelled rows, for fitting classifiers on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashed_sample(rows: DataFrame, key: str, at_most: int) -> DataFrame:
    """About ``at_most`` rows, chosen by a hash of ``key`` so that every run picks the same; all when there are fewer."""
    share = min(1.0, at_most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(share * 1_000_000))


def sample_per_value(rows: DataFrame, key: str, column: str, at_most: int, at_least: int) -> DataFrame:
    """About ``at_most`` rows shared equally by the values of ``column``, but ``at_least`` for each value; all of a value with fewer.

    Like ``hashed_sample``, it picks the same rows in every run.
    """
    counts = rows.groupBy(column).count().collect()
    each, whole = max(at_least, at_most // max(1, len(counts))), 1 << 62
    limits = [F.lit(v) for value, count in counts if count > each for v in (value, each * whole // count)]
    if not limits:
        return rows
    limit = F.coalesce(F.create_map(*limits)[F.col(column)], F.lit(whole))
    return rows.where(F.pmod(F.xxhash64(key), F.lit(whole)) < limit)
