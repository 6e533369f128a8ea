"""Warehouse tables over JDBC.

Writes never replace an existing table, and reads split the table into parallel
ranges of the event time so each executor fetches one slice. Connection details
are always arguments; no driver is bundled, so the caller's classpath must hold it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               batch_size: int = 10_000) -> None:
    """Create ``table`` from ``df``; fails, changing nothing, if the table already exists."""
    (df.write.mode("errorifexists").option("batchsize", str(batch_size))
     .jdbc(url, table, properties=properties or {}))


def time_bounds(df: DataFrame, column: str = "root_tstamp") -> tuple[dt.datetime, dt.datetime]:
    """Smallest and largest value of the split column (one aggregate row)."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return row["lo"], row["hi"]


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              column: str = "root_tstamp", lower: dt.datetime | None = None,
              upper: dt.datetime | None = None, partitions: int = 8, schema=None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of ``column``.

    Spark issues one query per range, with the first and last ranges open-ended, so
    rows outside [lower, upper] are still read exactly once.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if lower is not None and upper is not None and partitions > 1:
        reader = (reader.option("partitionColumn", column)
                  .option("lowerBound", lower.isoformat(sep=" "))
                  .option("upperBound", upper.isoformat(sep=" "))
                  .option("numPartitions", str(partitions)))
    if schema is not None:
        reader = reader.option("customSchema", ", ".join(f"{f.name} {f.dataType.simpleString()}"
                                                         for f in schema.fields))
    return reader.load()
