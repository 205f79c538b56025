"""The warehouse as catalog tables.

A :class:`Warehouse` is one catalog database whose tables are Parquet files
under a location the caller chooses (a shared file system or object store).
Writes use what Spark's catalog offers:

* ``append``     – ``INSERT INTO``; each task commits whole files.
* ``replace``    – write a complete new version under a fresh folder, then
  ``ALTER TABLE … SET LOCATION``: one catalog update, so readers see the old
  rows or the new rows, never a mix, and the definition is kept.
* ``overwrite``  – ``INSERT OVERWRITE`` of a partitioned table, either all
  partitions (static) or only the partitions present in the new rows
  (dynamic).
* ``truncate``   – ``TRUNCATE TABLE``; the definition is kept.

The order fact is stored by month (:mod:`atelier.sources.monthly`), so that a reader or a
replacement of some months leaves the others' files alone.

Old versions left by ``replace`` stay on storage for readers still scanning
them; they are never deleted by this module.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from atelier import model
from atelier.sources.monthly import MONTH, ByMonth, MonthlyTable, files_table
from atelier.sources.snapshot import read_table

# Warehouse tables and the column they are partitioned by (None: unpartitioned).
DEFAULT_TABLES: dict[str, tuple[T.StructType, str | ByMonth | None]] = {
    **{name: (schema, None) for name, schema in model.WAREHOUSE_SCHEMAS.items()},
    model.ORDERS.table: (model.WAREHOUSE_SCHEMAS[model.ORDERS.table], ByMonth("order_created_date", model.ORDERS.key)),
    model.MART_TABLE: (model.MART_SCHEMA, "report_period"),
}


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class Warehouse:
    """Catalog database holding the warehouse tables."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")
        self._monthly: dict[str, MonthlyTable | None] = {}

    # -- set up -----------------------------------------------------------
    @classmethod
    def create(
        cls,
        spark: SparkSession,
        location: str,
        tables: dict[str, tuple[T.StructType, str | ByMonth | None]] | None = None,
        database: str | None = None,
    ) -> "Warehouse":
        """Create the database at ``location`` and its empty tables."""
        db = database or f"atelier_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location.rstrip('/')}/{db}.db'")
        wh = cls(spark, db, f"{location.rstrip('/')}/{db}.db")
        for name, (schema, part) in (tables or DEFAULT_TABLES).items():
            wh.define(name, schema, part)
        return wh

    def define(self, name: str, schema: T.StructType, partition_by: str | list[str] | ByMonth | None = None) -> None:
        """Create a table (if absent); ``partition_by`` columns must come last in ``schema``."""
        if isinstance(partition_by, ByMonth):
            MonthlyTable.create(self.spark, self.name(name), schema, partition_by)
            return
        columns = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
        parts = f" PARTITIONED BY ({', '.join(columns)})" if columns else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(name)} ({_ddl(schema)}) USING parquet{parts}")

    def recreate(self, name: str, schema: T.StructType, partition_by: str | ByMonth | None = None) -> None:
        """Drop a table, with what it holds, and create it empty.  Versions that ``replace`` wrote stay on storage."""
        if self.monthly(name):
            self.spark.sql(f"DROP VIEW {self.name(name)}")
            self.spark.sql(f"DROP TABLE {files_table(self.name(name))}")
        elif self.exists(name):
            # The new table takes the default folder, which a replaced table has left.
            home = self.spark.catalog.getDatabase(self.database).locationUri
            self.spark.sql(f"ALTER TABLE {self.name(name)} SET LOCATION '{home}/{name}'")
            self.spark.sql(f"DROP TABLE {self.name(name)}")
        self._monthly.pop(name, None)
        self.define(name, schema, partition_by)

    def restore(self, folder: str, names: list[str]) -> "Warehouse":
        """Fill tables from a snapshot folder of ``<name>.parquet`` files."""
        for name in names:
            self.append(name, read_table(self.spark, folder, name))
        return self

    # -- reads ------------------------------------------------------------
    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def monthly(self, table: str) -> MonthlyTable | None:
        """The table's months, if it is stored by month."""
        if table not in self._monthly:
            found = self.spark.catalog.tableExists(files_table(self.name(table)))
            if not found and not self.exists(table):
                return None
            self._monthly[table] = MonthlyTable(self.spark, self.name(table)) if found else None
        return self._monthly[table]

    def table(self, table: str, months: list[str | None] | None = None) -> DataFrame:
        """The table's rows; with ``months`` (``yyyy-MM``, None for rows without a date), only those of a monthly table's months."""
        if monthly := self.monthly(table):
            return monthly.read(months).drop(MONTH)
        return self.spark.table(self.name(table))

    def columns(self, table: str) -> list[str]:
        return self.table(table).columns

    # -- writes -----------------------------------------------------------
    def _aligned(self, table: str, df: DataFrame) -> DataFrame:
        target = self.table(table).schema
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in target.fields])

    def _refresh(self, table: str) -> None:
        # A write from another session (a streaming micro-batch runs in a
        # cloned session) leaves this session's cached file listing stale.
        self.spark.catalog.refreshTable(self.name(table))

    def append(self, table: str, df: DataFrame) -> None:
        if monthly := self.monthly(table):
            monthly.append(df)
            return
        self._aligned(table, df).write.insertInto(self.name(table), overwrite=False)
        self._refresh(table)

    def replace(self, table: str, df: DataFrame) -> None:
        """Swap in a complete new version of an unpartitioned or monthly table in one catalog step."""
        if monthly := self.monthly(table):
            monthly.replace(df)
            return
        folder = f"{self.location}/{table}__v{uuid.uuid4().hex[:12]}"
        self._aligned(table, df).write.mode("errorifexists").parquet(folder)
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{folder}'")
        self._refresh(table)

    def overwrite(self, table: str, df: DataFrame, dynamic: bool = False, gather: bool = True) -> None:
        """``INSERT OVERWRITE``: all partitions, or only those present in ``df``.

        Without ``gather`` each task writes the rows it has, which suits rows that all belong to one partition.
        """
        key = "spark.sql.sources.partitionOverwriteMode"
        conf = df.sparkSession.conf
        previous = conf.get(key)
        conf.set(key, "DYNAMIC" if dynamic else "STATIC")
        rows = self._aligned(table, df)
        parts = self.partition_columns(table)
        if parts and gather:
            # Gather each partition's rows into few tasks (splitting large ones)
            # so a partitioned write makes a few files per partition, not one per task.
            rows = rows.hint("rebalance", *parts)
        try:
            rows.write.insertInto(self.name(table), overwrite=True)
        finally:
            conf.set(key, previous)
        self._refresh(table)

    def partition_columns(self, table: str) -> list[str]:
        return [c.name for c in self.spark.catalog.listColumns(self.name(table)) if c.isPartition]

    def drop_partitions(self, table: str, column: str, values: list[str | None]) -> None:
        for v in values:
            text = "__HIVE_DEFAULT_PARTITION__" if v is None else str(v).replace("'", "''")
            spec = f"'{text}'"
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS PARTITION ({column} = {spec})")

    def truncate(self, table: str) -> None:
        if monthly := self.monthly(table):
            monthly.truncate()
            return
        self.spark.sql(f"TRUNCATE TABLE {self.name(table)}")
        self._refresh(table)
