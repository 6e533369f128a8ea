"""The product fact maintained from five entity streams.

Every micro-batch first stores its entity rows beside the checkpoint, then appends the fact rows
that these complete: all combinations of the five tables' rows of an event that hold at least one
new row. So a partner that arrives weeks later still completes its event, and repeated rows
multiply exactly as in the batch fact. Both writes are keyed by the batch's number, and a batch
whose fact rows are there is not written again, so a restarted query neither loses nor repeats rows.

The tables promise no bound on how late a partner row may arrive, so all rows are kept. They lie in
files and are joined by ordinary batch joins, which spill; memory does not grow with the stream.
A batch after the first scans the earlier rows once, so a long-running stream with much history
should have few large batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickfold.plans.product_fact import project_device, project_event, project_geo, project_product, project_user
from clickfold.plans.refresh import FILTER_IDS
from clickfold.schemas import PRODUCT_FACT_COLUMNS
from clickfold.sources.tables import path_exists
from clickfold.streaming.sources import read_stream, write_changes

PRODUCT_TABLES = ("product_event", "product_entity", "user_entity", "device_context", "geo_context")
PROJECTIONS = dict(zip(PRODUCT_TABLES, (project_event, project_product, project_user, project_device, project_geo)))


def product_streams(spark: SparkSession, table_dir: str, max_files: int | None = None) -> dict[str, DataFrame]:
    return {name: read_stream(spark, table_dir, name, max_files) for name in PRODUCT_TABLES}


def entity_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """The rows of all five tables in one: the table's name, the event id, and the table's fact columns as a struct."""
    parts = []
    for name, project in PROJECTIONS.items():
        rows = project(tables[name])
        parts.append(rows.select(F.lit(name).alias("source"), "root_id",
                                 F.struct(*[c for c in rows.columns if c != "root_id"]).alias(name)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def completed_facts(rows: DataFrame, batch_id: int) -> DataFrame:
    """The fact rows that the entity rows of one batch complete, given all rows up to that batch."""
    rows = rows.where(F.col("batch_id") <= batch_id)
    if batch_id:
        ids = rows.where(F.col("batch_id") == batch_id).select("root_id").distinct()
        if ids.count() <= FILTER_IDS:
            rows = rows.join(F.broadcast(ids), "root_id", "left_semi")
    parts = [rows.where(F.col("source") == name).select("root_id", F.col("batch_id").alias(f"{name}_batch"), f"{name}.*")
             for name in PRODUCT_TABLES]
    joined = reduce(lambda a, b: a.join(b, "root_id"), parts)
    return (joined.where(F.greatest(*[f"{name}_batch" for name in PRODUCT_TABLES]) == batch_id)
            .withColumnRenamed("root_id", "root_id_event").select(*PRODUCT_FACT_COLUMNS))


def start_product_fact(streams: dict[str, DataFrame], out_path: str, checkpoint: str,
                       available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Append fact rows to the Parquet table at ``out_path`` as their events complete."""
    arrived = entity_rows(streams)
    spark, stored = arrived.sparkSession, f"{checkpoint}/entity_rows"

    def append(batch: DataFrame, batch_id: int) -> None:
        if path_exists(spark, f"{out_path}/batch_id={batch_id}"):
            return
        batch.write.mode("overwrite").parquet(f"{stored}/batch_id={batch_id}")
        rows = spark.read.schema(arrived.schema.add("batch_id", "long")).parquet(stored)
        write_changes(completed_facts(rows, batch_id), batch_id, out_path)

    writer = arrived.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
