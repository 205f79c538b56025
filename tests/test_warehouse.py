"""Catalog warehouse writes: append, one-step replace, static and dynamic overwrite, drops, truncate."""

from pyspark.sql import types as T

from atelier.session import new_workspace
from atelier.sources.warehouse import Warehouse

PLAIN = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.StringType())])
PARTED = T.StructType([T.StructField("id", T.LongType()), T.StructField("p", T.StringType())])


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_plain_table_writes(spark):
    wh = Warehouse.create(spark, new_workspace(spark, "test-wh"), {"t": (PLAIN, None)})
    wh.append("t", spark.createDataFrame([(1, "a")], PLAIN))
    wh.append("t", spark.createDataFrame([("b", 2)], "v string, id bigint"))
    assert rows(wh.table("t")) == [(1, "a"), (2, "b")]
    before = wh.table("t")  # bound to the version it was defined on
    wh.replace("t", wh.table("t").where("id = 2"))
    assert rows(wh.table("t")) == [(2, "b")]
    assert wh.table("t").schema == PLAIN
    assert rows(before) == [(1, "a"), (2, "b")]
    wh.truncate("t")
    assert wh.table("t").count() == 0 and wh.table("t").schema == PLAIN


def test_partitioned_overwrites_and_drops(spark):
    wh = Warehouse.create(spark, new_workspace(spark, "test-wh-parts"), {"m": (PARTED, "p")})
    wh.overwrite("m", spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], PARTED))
    wh.overwrite("m", spark.createDataFrame([(4, "b"), (5, "c")], PARTED), dynamic=True)
    assert rows(wh.table("m").fillna("-")) == [(1, "a"), (3, "-"), (4, "b"), (5, "c")]
    wh.drop_partitions("m", "p", ["a", None])
    assert rows(wh.table("m")) == [(4, "b"), (5, "c")]
    wh.overwrite("m", spark.createDataFrame([(6, "d")], PARTED))
    assert rows(wh.table("m")) == [(6, "d")]
    assert wh.partition_columns("m") == ["p"]
