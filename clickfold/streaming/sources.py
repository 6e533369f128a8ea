"""Streaming sources and the idempotent changelog sink shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.schemas import TABLE_SCHEMAS


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def read_stream(spark: SparkSession, table_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of one table (a folder of Parquet files, or a single file).

    New files dropped into the table's folder are picked up by later triggers; the
    declared schema is used, so no inference runs on the stream.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    path = f"{table_dir.rstrip('/')}/{name}.parquet"
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(table_dir)


def write_changes(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch of changed rows under ``batch_id=<id>``, replacing a partial
    earlier attempt of the same batch, so a replayed batch never duplicates rows."""
    (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def read_latest(spark: SparkSession, path: str, keys: list[str], schema=None) -> DataFrame:
    """The newest version of every key in a changelog written by :func:`write_changes`."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    changes = reader.parquet(path)
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    latest = (changes.groupBy(*keys)
              .agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_row")))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
