"""How many whole texts a Python worker holds at a time."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Rows per batch; with long documents these are already some tens of megabytes.
ROWS = 1000
SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(spark: SparkSession) -> None:
    """Send at most ``ROWS`` rows at a time to Python from now on in this session; a smaller setting stays."""
    current = int(spark.conf.get(SETTING))
    if current <= 0 or current > ROWS:
        spark.conf.set(SETTING, str(ROWS))
