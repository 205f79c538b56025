"""Incremental loading: new keys, upserts and the load log.

Every function returns the rows to write; the caller decides how to write
them (see :mod:`atelier.plans.loading`).  All comparisons are joins on keys,
so the work is one shuffle of the source and of the target keys.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier import model
from atelier.functions import next_load_id, timestamp_literal
from atelier.functions import nulls_last_key
from atelier.operators.joins import join_null_safe
from atelier.operators.rows import least_row_per_key

#: Whether an upsert changes what is stored of a key.
CHANGED = "_changed"


def new_key_rows(source: DataFrame, target: DataFrame, spec: model.EntitySpec, load_ts) -> DataFrame:
    """Rows for keys the target lacks: per key, the least distinct source row
    by the other columns (nulls last), stamped with ``load_ts``.

    Null keys are rejected; exact repeats and conflicting versions of a new
    key collapse to one row, so a dimension keeps one row per key.
    """
    chosen = least_row_per_key(source.select(*spec.columns), spec.key)
    fresh = chosen.join(target.select(spec.key).where(F.col(spec.key).isNotNull()).distinct(), spec.key, "left_anti")
    return fresh.withColumn("load_dttm", timestamp_literal(load_ts))


def new_key_rows_compat(source: DataFrame, target: DataFrame, spec: model.EntitySpec, load_ts) -> DataFrame:
    """The legacy new-key rule: every distinct source row whose key matches
    no target key.  Conflicting versions of a new key are all kept, and null
    keys always pass, so they are added again by every run."""
    distinct = source.select(*spec.columns).distinct()
    fresh = distinct.join(target.select(spec.key).distinct(), spec.key, "left_anti")
    return fresh.select(*spec.columns).withColumn("load_dttm", timestamp_literal(load_ts))


def new_order_lines(source: DataFrame, target: DataFrame, load_ts, spec: model.EntitySpec = model.ORDERS) -> DataFrame:
    """Every distinct line of the orders the target had not seen before this run.

    Orders are new when no target row of an earlier run (another load time)
    holds them.  Lines that a stopped attempt of this same run (same load
    time) already wrote are left out, line by line, so a rerun adds exactly
    what is missing however the stopped write was split into files.
    """
    ts = timestamp_literal(load_ts)
    cols = list(spec.columns)
    lines = source.select(*cols).where(F.col(spec.key).isNotNull())
    earlier = target.where(~F.col("load_dttm").eqNullSafe(ts)).select(spec.key).where(F.col(spec.key).isNotNull()).distinct()
    fresh = lines.join(earlier, spec.key, "left_anti").distinct()
    written = target.where(F.col("load_dttm") == ts).select(*cols)
    fresh = join_null_safe(fresh, written, cols, "left_anti")
    return fresh.select(*cols).withColumn("load_dttm", ts)


def upsert_dimension(source: DataFrame, target: DataFrame, spec: model.EntitySpec, load_ts) -> DataFrame:
    """The dimension after applying new and changed source rows, one row per key (see :func:`marked_upsert`)."""
    return marked_upsert(source, target, spec, load_ts).drop(CHANGED)


def marked_upsert(source: DataFrame, target: DataFrame, spec: model.EntitySpec, load_ts) -> DataFrame:
    """The dimension after applying new and changed source rows, one row per key.

    * key only in the target: its current row (latest load, then least);
    * the key's chosen source row (least, nulls last) equals a stored row of
      that key: that stored row, with its (latest) load time;
    * otherwise: the chosen source row stamped with ``load_ts``.

    Source and target rows are grouped by whole row (exact repeats collapse
    map-side, and a key's versions spread over tasks), then by key with
    partial aggregation, so a key holding a third of the rows stays cheap.

    ``_changed`` marks keys whose stored rows differ from this row in any attribute or in
    number.  It comes from the same aggregates, so the two versions need not be compared afterwards.
    """
    cols = list(spec.columns)
    attrs = spec.attributes
    rows = (
        source.select(*cols, F.lit(None).cast("timestamp").alias("load_dttm"), F.lit(1).alias("_side"))
        .unionByName(target.select(*cols, F.col("load_dttm").cast("timestamp").alias("load_dttm"), F.lit(2).alias("_side")))
        .where(F.col(spec.key).isNotNull())
    )
    versions = rows.groupBy(*cols).agg(
        F.bit_or("_side").alias("_sides"),
        F.max(F.when(F.col("_side") == F.lit(2), F.col("load_dttm"))).alias("_stored"),
        F.count_if(F.col("_side") == F.lit(2)).alias("_copies"),
    )
    in_source = F.col("_sides").bitwiseAND(F.lit(1)) != F.lit(0)
    in_target = F.col("_sides").bitwiseAND(F.lit(2)) != F.lit(0)
    per_key = versions.groupBy(spec.key).agg(
        F.sum("_copies").alias("_rows"),
        F.min(F.when(in_source, F.struct(*nulls_last_key(attrs, prefix="_o"), F.col("_stored"), F.col("_copies")))).alias("_new"),
        F.min(
            F.when(
                in_target,
                F.struct(
                    (F.lit(0) - F.unix_micros("_stored")).alias("_t"),
                    *nulls_last_key(attrs, prefix="_o"),
                    F.col("_stored"),
                ),
            )
        ).alias("_old"),
    )
    has_new = F.col("_new").isNotNull()
    return per_key.select(
        spec.key,
        *[F.when(has_new, F.col(f"_new.{c}")).otherwise(F.col(f"_old.{c}")).alias(c) for c in attrs],
        F.when(has_new, F.coalesce(F.col("_new._stored"), timestamp_literal(load_ts)))
        .otherwise(F.col("_old._stored"))
        .alias("load_dttm"),
        ((F.col("_rows") != F.lit(1)) | (has_new & (F.col("_new._copies") == F.lit(0)))).alias(CHANGED),
    ).select(*cols, "load_dttm", CHANGED)


def changed_orders(source: DataFrame, target: DataFrame, spec: model.EntitySpec = model.ORDERS) -> DataFrame:
    """Order ids of the source whose set of distinct lines differs from the target's.

    Grouping both sides' lines by the whole line (nulls equal) marks on which
    side each distinct line occurs; grouping those by order flags orders with
    a line on one side only.  Both aggregates combine map-side, so an order
    with very many lines is spread over tasks before the final merge.
    """
    cols = list(spec.columns)
    lines = (
        source.select(*cols, F.lit(1).alias("_side"))
        .unionByName(target.select(*cols, F.lit(2).alias("_side")))
        .where(F.col(spec.key).isNotNull())
    )
    sides = lines.groupBy(*cols).agg(F.bit_or("_side").alias("_sides"))
    per_order = sides.groupBy(spec.key).agg(
        F.max(F.col("_sides") != F.lit(3)).alias("_differs"),
        F.max(F.col("_sides") != F.lit(2)).alias("_in_source"),
    )
    return per_order.where(F.col("_differs") & F.col("_in_source")).select(spec.key)


def upsert_orders(source: DataFrame, target: DataFrame, load_ts, spec: model.EntitySpec = model.ORDERS) -> DataFrame:
    """The fact after replacing every line of each changed or new order with
    the source's distinct lines (stamped ``load_ts``); other orders and rows
    with a null order id stay as stored.  The changed ids are checkpointed
    once and used by both halves."""
    changed = changed_orders(source, target, spec).checkpoint()
    kept = target.select(*spec.columns, "load_dttm").join(changed, spec.key, "left_anti")
    return kept.unionByName(lines_of(changed, source, load_ts, spec))


def lines_of(orders: DataFrame, source: DataFrame, load_ts, spec: model.EntitySpec = model.ORDERS) -> DataFrame:
    """The source's distinct lines of the given orders, stamped with ``load_ts``."""
    lines = source.select(*spec.columns).where(F.col(spec.key).isNotNull()).join(orders, spec.key, "left_semi")
    return lines.distinct().withColumn("load_dttm", timestamp_literal(load_ts))


def load_log_entry(log: DataFrame, load_ts) -> DataFrame:
    """The load-log row of a run: next id and the run's timestamp.

    Empty when the log already holds ``load_ts``, so recording a run is
    idempotent and a restarted run is logged once.
    """
    ts = timestamp_literal(load_ts)
    entry = log.agg(next_load_id("id").alias("id"), F.max(F.col("load_dttm") == ts).alias("_seen"))
    return entry.where(F.coalesce(F.col("_seen"), F.lit(False)) == F.lit(False)).select(
        F.col("id").cast("bigint").alias("id"), ts.alias("load_dttm")
    )
