"""Co-located storage for the entity tables.

Every product-side entity table is joined on the event id. Written once as catalog
tables bucketed and sorted on ``root_id`` with the same bucket count, they are read
back already partitioned on the join key, so the fact's four joins run as
sort-merge joins without any shuffle: the per-run cost of rebuilding the fact drops
to reading the files. Use it when the fact is rebuilt often from the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PRODUCT_SIDE = ("product_event", "product_entity", "user_entity", "device_context", "geo_context")


def write_bucketed(spark: SparkSession, tables: dict[str, DataFrame], root: str, prefix: str,
                   buckets: int) -> dict[str, DataFrame]:
    """Write each table as an external catalog table ``<prefix>_<name>`` at ``<root>/<name>``,
    bucketed and sorted on root_id; existing tables are an error. Returns the tables as read back."""
    for name, df in tables.items():
        (df.write.mode("errorifexists").bucketBy(buckets, "root_id").sortBy("root_id")
         .option("path", f"{root}/{name}").saveAsTable(f"{prefix}_{name}"))
    return read_bucketed(spark, prefix, tables)


def read_bucketed(spark: SparkSession, prefix: str, names) -> dict[str, DataFrame]:
    return {name: spark.table(f"{prefix}_{name}") for name in names}
