"""Parameterized SQL over stored fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Settings of the caller's session that a question's answer depends on.
SHARED_SETTINGS = ("spark.sql.session.timeZone", "spark.sql.shuffle.partitions")


def query(spark: SparkSession, sql: str, **params) -> DataFrame:
    """Run SQL with named parameters (``:name``); list values bind as arrays, so a
    membership test reads ``array_contains(:brands, brand_name)``. Values are data only:
    whatever text they hold, it never becomes part of the statement."""
    return spark.sql(sql, args=params)


def query_facts(spark: SparkSession, facts: dict[str, str], sql: str, **params) -> DataFrame:
    """Ask stored tables a question: any SELECT text over the names in ``facts`` (name -> Parquet path).

    The names are views of a session of their own, so the caller's views are neither used nor replaced.
    """
    session = spark.newSession()
    for key in SHARED_SETTINGS:
        session.conf.set(key, spark.conf.get(key))
    for name, path in facts.items():
        session.read.parquet(path).createOrReplaceTempView(name)
    return query(session, sql, **params)
