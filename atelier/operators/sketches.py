"""Approximate summaries with bounded error, all built-in mergeable aggregates.

* distinct counts: HyperLogLog sketches, which hold single values while they are
  few and never more than a fixed number of bytes;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``) whose rank
  error is at most ``1 / accuracy`` of the group size, returning values that
  occur in the data;
* heavy categories: per-group counts merged map-side; with a bounded set of
  categories the exact count is the cheapest summary and its error is zero.

Each summary is a partial aggregate of bounded size, so a hot group costs the same
shuffle volume as any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct(column: str, bits: int = 14) -> Column:
    """Estimate of distinct non-null values (0 when there are none); see :func:`distinct_sketch`."""
    return F.hll_sketch_estimate(distinct_sketch(column, bits))


def distinct_sketch(column: str, bits: int = 14) -> Column:
    """A mergeable summary of distinct non-null values, of at most ``2 ** bits`` bytes or so.

    With 14 bits the relative standard deviation of an estimate is under 0.9 %.
    """
    return F.hll_sketch_agg(column, bits)


def approx_quantiles(column: str | Column, probabilities: list[float], accuracy: int = 10000) -> Column:
    """Values at the given probabilities with rank error at most ``n / accuracy``."""
    return F.percentile_approx(column, probabilities, accuracy)


def heavy_categories(rows: DataFrame, group: str, category: str, min_share: float) -> DataFrame:
    """Categories holding at least ``min_share`` of their group's rows, with their row counts."""
    counts = rows.groupBy(group, category).agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n").over(Window.partitionBy(group))
    return counts.withColumn("_total", total).where(F.col("_n") >= F.lit(min_share) * F.col("_total")).select(
        group, category, F.col("_n").alias("approx_lines")
    )
