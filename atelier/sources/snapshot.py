"""Reading a folder of Parquet tables, one ``<name>.parquet`` per table.

Timestamps without a zone are read as Spark ``timestamp`` values (wall-clock
in the session zone, which jobs run as UTC) so every table shares one type.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def normalize_types(df: DataFrame) -> DataFrame:
    """Cast zone-less timestamps to ``timestamp``; leave other columns alone."""
    if not any(isinstance(f.dataType, T.TimestampNTZType) for f in df.schema.fields):
        return df
    return df.select(
        *[
            F.col(f.name).cast("timestamp").alias(f.name) if isinstance(f.dataType, T.TimestampNTZType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a snapshot folder, with normalised types."""
    return normalize_types(spark.read.parquet(table_path(folder, name)))


class Snapshot:
    """Lazy access to the tables of one folder: ``Snapshot(spark, dir)["f_orders"]``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def has(self, name: str) -> bool:
        """Whether the folder holds the table (works for any file system Spark reads)."""
        try:
            self.spark.read.parquet(self.path(name)).schema
        except AnalysisException:
            return False
        return True
