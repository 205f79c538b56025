"""Tables stored by month, of which single months can be replaced in one step.

A monthly table is a view over a table of files, partitioned by month and version.  The
view names one version for each month.  Replacing months writes their new version beside
the old one and then redefines the view: one catalog update, so readers see all months
before the change or all after it, and other months' files stay as they are.  A write that
stops half way leaves files that no view names.

The months and their versions are kept as properties of the view.  Their number is bounded
by the calendar.  Old versions stay on storage for readers still scanning them.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONTH, VERSION = "report_period", "version"
#: Name under which partitions and properties keep the month of rows without a date.
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"
PROPERTY, LAYOUT = "month.", "monthly.layout"


def files_table(name: str) -> str:
    return f"{name}__months"


@dataclass(frozen=True)
class ByMonth:
    """Layout of a monthly table: the date that gives a row's month, and the key that files are sorted by.

    A reader who wants a range of keys then skips most row groups.
    """

    date: str
    key: str


def text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


class MonthlyTable:
    """A view ``name`` whose rows are stored by the month of their ``date`` column, sorted by their ``key``."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name, self.files = spark, name, files_table(name)

    @classmethod
    def create(cls, spark: SparkSession, name: str, schema: T.StructType, layout: ByMonth) -> "MonthlyTable":
        """Create an empty table unless it exists."""
        table = cls(spark, name)
        if not spark.catalog.tableExists(name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            spark.sql(f"CREATE TABLE IF NOT EXISTS {table.files} ({columns}, {MONTH} string, {VERSION} string) USING parquet PARTITIONED BY ({MONTH}, {VERSION})")
            table._switch({}, layout)
        return table

    def _properties(self) -> dict[str, str]:
        return {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()}

    def versions(self) -> dict[str | None, str]:
        """The version that readers see of each month that has rows."""
        found = {k.removeprefix(PROPERTY): v for k, v in self._properties().items() if k.startswith(PROPERTY)}
        return {None if month == NO_MONTH else month: version for month, version in found.items()}

    def layout(self) -> ByMonth:
        return ByMonth(*self._properties()[LAYOUT].split(","))

    def _switch(self, versions: dict[str | None, str], layout: ByMonth) -> None:
        """Let the view name these versions from now on."""
        months = defaultdict(list)
        for month, version in versions.items():
            months[version].append(month)
        parts = []
        for version, of in months.items():
            known = ", ".join(text(m) for m in of if m is not None)
            either = " OR ".join([f"{MONTH} IN ({known})"] * bool(known) + [f"{MONTH} IS NULL"] * (None in of))
            parts.append(f"({VERSION} = {text(version)} AND ({either}))")
        columns = ", ".join(f"`{c}`" for c in self.spark.table(self.files).columns if c != VERSION)
        properties = {LAYOUT: f"{layout.date},{layout.key}", **{PROPERTY + (m or NO_MONTH): v for m, v in versions.items()}}
        listed = ", ".join(f"{text(k)} = {text(v)}" for k, v in properties.items())
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} TBLPROPERTIES ({listed}) AS SELECT {columns} FROM {self.files} WHERE {' OR '.join(parts) or 'false'}")

    # -- reads ------------------------------------------------------------
    def read(self, months: list[str | None] | None = None) -> DataFrame:
        """The rows, with their month in ``report_period``; only some months' files if these are given."""
        rows = self.spark.table(self.name)
        return rows if months is None else rows.where(in_months(months))

    # -- writes -----------------------------------------------------------
    def _write(self, rows: DataFrame, layout: ByMonth, version: Column) -> None:
        target = self.spark.table(self.files)
        aligned = rows.select(*[rows[f.name].cast(f.dataType).alias(f.name) for f in target.schema.fields if f.name not in (MONTH, VERSION)])
        # Each month's rows are gathered into few tasks, so that a month has few files; large months are split.
        parted = aligned.withColumn(MONTH, F.date_format(layout.date, "yyyy-MM")).withColumn(VERSION, version).hint("rebalance", MONTH)
        parted.sortWithinPartitions(MONTH, VERSION, layout.key).write.insertInto(self.files, overwrite=False)
        self.spark.catalog.refreshTable(self.files)

    def _written(self, version: str) -> list[str | None]:
        rows = self.spark.sql(f"SHOW PARTITIONS {self.files} PARTITION ({VERSION} = {text(version)})").collect()
        months = [r[0].split("/")[0].split("=", 1)[1] for r in rows]
        return [None if m in (NO_MONTH, "null") else m for m in months]

    def append(self, rows: DataFrame) -> None:
        """Add rows to their months.  Tasks commit whole files; months that had no row become visible at the end, together."""
        versions, layout, fresh = self.versions(), self.layout(), uuid.uuid4().hex[:12]
        current = F.lit(fresh)
        if versions:
            pairs = [F.lit(v) for month, version in versions.items() for v in (month or NO_MONTH, version)]
            current = F.coalesce(F.create_map(*pairs)[F.coalesce(MONTH, F.lit(NO_MONTH))], current)
        self._write(rows, layout, current)
        if added := self._written(fresh):
            self._switch({**versions, **dict.fromkeys(added, fresh)}, layout)

    def replace(self, rows: DataFrame, months: list[str | None] | None = None) -> None:
        """Replace ``months`` (all if not given) by ``rows``, which must lie in them, in one step; months left without rows disappear."""
        versions, layout, fresh = self.versions(), self.layout(), uuid.uuid4().hex[:12]
        self._write(rows, layout, F.lit(fresh))
        kept = {} if months is None else {m: v for m, v in versions.items() if m not in months}
        self._switch({**kept, **dict.fromkeys(self._written(fresh), fresh)}, layout)

    def truncate(self) -> None:
        """Remove all rows and keep the definition."""
        self._switch({}, self.layout())
        self.spark.sql(f"TRUNCATE TABLE {self.files}")
        self.spark.catalog.refreshTable(self.files)


def in_months(months: list[str | None]) -> Column:
    """Rows of the given months; None stands for rows without a date."""
    known = F.col(MONTH).isin([m for m in months if m is not None])
    return known | F.col(MONTH).isNull() if None in months else known
