"""JSON documents (catalog products, shop users) read with a declared nested schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickfold.schemas import PRODUCT_DOC


def read_documents(spark: SparkSession, path: str, schema=PRODUCT_DOC) -> DataFrame:
    """Read newline-delimited JSON documents; malformed records become NULL rows instead of failing."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)
