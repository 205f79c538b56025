"""Site exports landed as CSV text: routing, parsing, typing and quarantine.

Landed files arrive as rows ``(path, modified_at, content)``.  The work is
split so that Python only tokenises text:

1. :func:`route_files` picks, per staging table, the files of its newest
   extract date (a regular expression on the file name, then a max per table).
2. :func:`tokenize` runs Python's ``csv`` reader inside ``mapInPandas`` and
   sends on a few thousand records at a time, their fields put in the order of the table columns
   that the header names.  Files are spread
   over tasks by a hash shuffle on the path; quoted commas, ``""`` escapes and
   line breaks inside quotes are handled by the reader.
3. :func:`type_records` casts the fields with Spark expressions; a record is rejected for a wrong field count
   or for the first field, in file order, that does not cast.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier import model

STAGING_TABLES = list(model.SOURCE_SCHEMAS)
TOKEN_SCHEMA = "table_name string, source_path string, record_no bigint, complete boolean, places array<int>, texts array<string>"
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"


#: Records that a task sends on at a time.
RECORDS_PER_FRAME = 5000


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV files anywhere under a folder, as ``path, modified_at, content``."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").load(folder)
    return found.select("path", F.col("modificationTime").alias("modified_at"), F.col("content").cast("string").alias("content"))


def export_pattern(tables: list[str]) -> str:
    """File names of complete exports: they start ``complete_<table>_2`` and end ``.csv``."""
    names = "|".join(re.escape(t) for t in sorted(tables, key=len, reverse=True))
    return rf"(?s)^complete_({names})_2.*\.csv$"


def matching_files(files: DataFrame, tables: list[str] = STAGING_TABLES) -> DataFrame:
    """Every complete export file of the tables: table_name, path, extract_date, modified_at."""
    name = F.substring_index(F.col("path"), "/", -1)
    pattern = export_pattern(tables)
    return (
        files.select("path", "modified_at", name.alias("_name"))
        .where(F.col("_name").rlike(pattern))
        .withColumn("table_name", F.regexp_extract("_name", pattern, 1))
        .select(
            "table_name",
            "path",
            F.substring("_name", F.length("table_name") + len("complete__") + 1, F.lit(8)).alias("extract_date"),
            "modified_at",
        )
    )


def route_files(files: DataFrame, tables: list[str] = STAGING_TABLES) -> DataFrame:
    """Per table, the export files of its newest extract date: table_name, path, extract_date."""
    found = matching_files(files, tables)
    newest = found.groupBy("table_name").agg(F.max("extract_date").alias("extract_date"))
    return found.join(newest, ["table_name", "extract_date"], "left_semi").select("table_name", "path", "extract_date")


def require_routes(routes: DataFrame, tables: list[str] = STAGING_TABLES) -> None:
    """Fail when some table has no export file (before anything is written)."""
    present = {r[0] for r in routes.select("table_name").distinct().collect()}
    missing = sorted(set(tables) - present)
    if missing:
        raise FileNotFoundError(f"no complete export file for {', '.join(missing)}")


def columns_of(tables: list[str]) -> dict[str, T.DataType]:
    """Every column of the tables with its type, which is the same wherever tables share a column."""
    return {f.name: f.dataType for t in tables for f in model.SITE_SCHEMAS[t].fields}


def tokenize(files: DataFrame, tables: list[str] = STAGING_TABLES) -> DataFrame:
    """CSV records of each routed file: ``(table_name, path, content)`` → one row per record.

    ``record_no`` is the record's 1-based position after the header; a record
    spanning several lines counts once.  Blank lines are not records.  ``texts`` holds the fields in the
    order of :func:`columns_of`, null if empty or not a column of this table; ``places`` tells where the
    header has them, and ``complete`` whether the record has as many fields as the header.
    """
    names = list(columns_of(tables))
    own = {t: set(model.SITE_SCHEMAS[t].fieldNames()) for t in tables}

    # Defined inside the function so that it is shipped to executors by value.
    def tokenize_batches(batches):
        import csv
        import io
        from itertools import batched

        import pandas as pd

        # The reader's default limit would end the run at a long text or an unclosed quote.
        csv.field_size_limit(2**31 - 1)
        for pdf in batches:
            for table, path, content in zip(pdf["table_name"], pdf["path"], pdf["content"]):
                records = filter(None, csv.reader(io.StringIO(content or "", newline=""), strict=False))
                header = next(records, [])
                places = [header.index(c) if c in header and c in own[table] else None for c in names]
                for frame in batched(enumerate(records, 1), RECORDS_PER_FRAME):
                    numbers, fields = zip(*frame)
                    yield pd.DataFrame({
                        "table_name": table, "source_path": path, "record_no": numbers, "complete": [len(f) == len(header) for f in fields],
                        "places": [places] * len(frame), "texts": [[f[i] or None if i is not None and i < len(f) else None for i in places] for f in fields],
                    })

    spread = files.select("table_name", "path", "content").repartition("path")
    return spread.mapInPandas(tokenize_batches, TOKEN_SCHEMA)


def _typed(raw: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.StringType):
        return raw
    text = F.trim(raw)
    if isinstance(kind, T.DateType):
        return F.when(text.rlike(DATE_TEXT), text.try_cast("date"))
    return text.try_cast(kind)


def type_records(tokens: DataFrame, columns: dict[str, T.DataType]) -> DataFrame:
    """Typed ``columns`` plus reject reason and field of the records of all tables.

    Empty fields and columns absent from the header become null.  Text is kept as is; id, date and money
    fields may carry outer blanks.
    """
    texts = {name: F.col("texts")[i] for i, name in enumerate(columns)}
    # Typed values are columns of a step of their own, so that each is worked out once.
    typed = tokens.withColumns({name: _typed(texts[name], kind) for name, kind in columns.items()})
    failures = [
        F.when(texts[name].isNotNull() & F.col(name).isNull(), F.struct(F.col("places")[i].alias("pos"), F.lit(name).alias("name")))
        for i, (name, kind) in enumerate(columns.items())
        if not isinstance(kind, T.StringType)
    ]
    return typed.withColumn("_bad", F.array_min(F.array(*failures))).select(
        "table_name", "source_path", "record_no", *columns,
        F.when(~F.col("complete"), F.lit("field_count")).when(F.col("_bad").isNotNull(), F.lit("bad_value")).alias("reason"),
        F.when(F.col("complete"), F.col("_bad.name")).alias("field"),
    )


def parse_records(files: DataFrame, routes: DataFrame, tables: list[str] = STAGING_TABLES) -> DataFrame:
    """Typed records of all routed files (see :func:`type_records`), checkpointed, with the columns of every table."""
    chosen = files.select("path", "content").join(routes.select("table_name", "path"), "path", "inner")
    return type_records(tokenize(chosen, tables), columns_of(tables)).checkpoint()


def parse_exports(
    files: DataFrame,
    tables: list[str] = STAGING_TABLES,
    defaults: dict[str, dict[str, object]] | None = None,
    newest_only: bool = True,
    routes: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Typed records per table (see :func:`type_records`), from the routed files.

    ``routes`` (``table_name``, ``path``) may be passed when already computed.  ``defaults`` gives values
    for a table's columns where a record has none.  Typed records are checkpointed once and shared by every table, so
    the text is parsed and cast a single time however many outputs read it.
    """
    if routes is None:
        routes = route_files(files, tables) if newest_only else matching_files(files, tables).select("table_name", "path")
    records = parse_records(files, routes, tables)

    def of_table(t: str) -> DataFrame:
        given = (defaults or {}).get(t, {})
        values = [
            F.coalesce(f.name, F.lit(given[f.name]).cast(f.dataType)).alias(f.name) if f.name in given else F.col(f.name)
            for f in model.SITE_SCHEMAS[t].fields
        ]
        return records.where(F.col("table_name") == F.lit(t)).select("table_name", "source_path", "record_no", *values, "reason", "field")

    return {t: of_table(t) for t in tables}


def accepted(records: DataFrame, schema: T.StructType) -> DataFrame:
    return records.where(F.col("reason").isNull()).select(*schema.fieldNames(), "source_path", "record_no")


def rejected(records: DataFrame) -> DataFrame:
    return records.where(F.col("reason").isNotNull()).select("table_name", "source_path", "record_no", "reason", "field")


def file_counts(records: DataFrame, routes: DataFrame) -> DataFrame:
    """Per routed file: records read, accepted and rejected (zeros for a header-only file)."""
    counts = records.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("reason").isNull()).alias("rows_accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rows_rejected"),
    )
    return (
        routes.select("table_name", F.col("path").alias("source_path"))
        .join(counts, "source_path", "left")
        .select(
            "table_name", "source_path",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows_read", "rows_accepted", "rows_rejected")],
        )
    )
