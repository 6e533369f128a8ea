"""Parquet table sources and sinks.

Tables live as ``<table_dir>/<name>.parquet``. Reads always use the declared schema
from :mod:`clickfold.schemas`, so Spark prunes unused columns at the scan and
pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickfold.schemas import TABLE_SCHEMAS


def table_path(table_dir: str, name: str) -> str:
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark reads."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath))


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(table_dir, name))


def read_tables(spark: SparkSession, table_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, table_dir, name) for name in names}


def product_inputs(spark: SparkSession, table_dir: str) -> dict[str, DataFrame]:
    """The five product-side entity tables, keyed by their names."""
    return read_tables(spark, table_dir, "product_event", "product_entity", "user_entity",
                       "device_context", "geo_context")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Write a table as Parquet; by default an existing table is an error, never replaced."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def preview(df: DataFrame, n: int = 5) -> None:
    """Console sink: print ``n`` untruncated rows and the schema."""
    df.show(n, truncate=False)
    df.printSchema()
