"""Shuffling a corpus into equal shards with two passes over external storage.

The first pass scatters rows over buckets by a seeded hash of their key; buckets
are sized so that one fits in a task's memory.  The second pass shuffles each
bucket in place (Spark's ``shuffle`` is a Fisher-Yates shuffle) and writes it.
Buckets follow each other, and the resulting order is cut into shards whose row
counts differ by at most one.

Rows that repeat a key share a bucket, unless they would fill more than one:
these rows are numbered first, and the stored numbers spread them over all
buckets.  A null key is a key like any other.  All columns are kept; ``shard``
and ``slot`` are added and replace columns of those names.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atelier.session import checkpoint_root

#: Text bytes that a bucket should hold.
BUCKET_BYTES = 16 << 20


def row_size(text: Column) -> Column:
    """Bytes that a row counts for: its UTF-8 text (none if null) and 16 for its id and length."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 16


def spread_heavy_keys(rows: DataFrame, heavy: DataFrame, key: str) -> DataFrame:
    """The rows with ``_salt``: a stored number where ``heavy`` lists their key in ``_heavy``, else null."""
    checkpoint_root(rows.sparkSession)
    # Heavy keys fill a bucket each, so there are fewer of them than buckets.
    listed = F.broadcast(heavy), F.col(key).eqNullSafe(F.col("_heavy"))
    numbered = rows.join(*listed, "left_semi").withColumn("_salt", F.monotonically_increasing_id()).checkpoint()
    return rows.join(*listed, "left_anti").withColumn("_salt", F.lit(None).cast("bigint")).unionByName(numbered)


def write_shuffled(rows: DataFrame, path: str, key: str, text: str, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write all rows in random order to ``path``, in one folder per shard.

    ``slot`` numbers the rows of a shard from 0.  The same rows, seed and bucket
    size give the same order.
    """
    rows = rows.drop("shard", "slot")
    kept = rows.columns
    keys = rows.groupBy(F.col(key).alias("_heavy")).agg(F.count(F.lit(1)).alias("rows"), F.sum(row_size(F.col(text))).alias("size"))
    total, size, heaviest = keys.agg(*[F.coalesce(found, F.lit(0)) for found in (F.sum("rows"), F.sum("size"), F.max("size"))]).first()
    buckets = max(1, math.ceil(size / bucket_bytes))
    if heaviest > bucket_bytes:
        rows = spread_heavy_keys(rows, keys.where(F.col("size") > bucket_bytes).select("_heavy"), key)
    else:
        rows = rows.withColumn("_salt", F.lit(None).cast("bigint"))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col("_salt")), F.lit(buckets)).cast("int")
    counts = rows.groupBy(bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_rows"))
    starts = counts.select("_bucket", (F.sum("_rows").over(Window.orderBy("_bucket")) - F.col("_rows")).alias("_start"))
    # Sorted, each task shuffles the same rows in the same order when it has to run again.
    scattered = (
        rows.select(bucket.alias("_bucket"), F.col(key).alias("_key"), "_salt", F.struct(*kept).alias("_row"))
        .repartitionById(buckets, F.col("_bucket"))
        .sortWithinPartitions("_bucket", "_key", "_salt")
    )
    shuffled = scattered.groupBy("_bucket").agg(F.shuffle(F.collect_list("_row"), F.lit(seed)).alias("_rows"))
    placed = (
        # One row per bucket, so a terabyte of text makes about a megabyte.
        shuffled.join(F.broadcast(starts), "_bucket")
        .select("_start", F.posexplode("_rows").alias("_at", "_row"))
        .select("_row.*", (F.col("_start") + F.col("_at")).alias("_place"))
    )
    shard = F.expr(f"cast(_place * {shards} div {max(1, total)} as int)")
    first = F.expr(f"(cast(shard as bigint) * {total} + {shards - 1}) div {shards}")
    placed.withColumn("shard", shard).withColumn("slot", F.col("_place") - first).drop("_place").write.partitionBy("shard").parquet(path)
