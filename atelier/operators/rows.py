"""Choosing one row per key without sorting whole groups.

All choices are expressed as ``min``/``max`` over a struct, a hash aggregate
with map-side partial aggregation, so a key that holds a third of the rows
still reduces to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.functions import nulls_last_key


def least_row_per_key(df: DataFrame, key: str | list[str], order_by: list[str] | None = None) -> DataFrame:
    """One row per key: the least by ``order_by`` ascending, nulls last.

    ``order_by`` defaults to every non-key column, which also makes the choice
    deterministic among exact repeats.  Rows whose key is null form no group
    and are dropped.
    """
    keys = [key] if isinstance(key, str) else list(key)
    columns = [c for c in df.columns if c not in keys]
    order = list(order_by) if order_by is not None else columns
    rest = [c for c in columns if c not in order]
    fields = nulls_last_key(order, prefix="_o") + [F.col(c) for c in rest]
    picked = df
    for k in keys:
        picked = picked.where(F.col(k).isNotNull())
    picked = picked.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in columns]).select(*df.columns)


def latest_row_per_key(df: DataFrame, key: str, time_col: str = "load_dttm") -> DataFrame:
    """Current version of each key: the latest ``time_col``, then the least by
    the other columns ascending, nulls last (a null time counts as oldest)."""
    others = [c for c in df.columns if c not in (key, time_col)]
    fields = [
        F.col(time_col).isNull().alias("_tn"),
        (F.lit(0) - F.unix_micros(F.col(time_col).cast("timestamp"))).alias("_tneg"),
        F.col(time_col).alias(time_col),
        *nulls_last_key(others, prefix="_o"),
    ]
    picked = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(*fields)).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in df.columns if c != key]).select(*df.columns)


def current_dimension(df: DataFrame, key: str) -> DataFrame:
    """The row of each dimension key that reports use (see :func:`latest_row_per_key`)."""
    if "load_dttm" in df.columns:
        return latest_row_per_key(df, key)
    return least_row_per_key(df, key)
