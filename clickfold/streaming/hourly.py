"""Event counts per UTC clock hour and action, maintained from the event stream.

The counts are a streaming aggregation in update mode: each trigger emits the
(hour, action) rows whose counts changed, and they are appended to a changelog
keyed by batch id, so a replayed batch rewrites its own folder instead of adding
rows twice. Readers take the newest version of each key. No watermark is set so
rows arriving weeks late still update their hour; the state holds one row per
hour and action, which stays small however much data flows through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickfold.streaming.sources import read_latest, write_changes

KEYS = ["window_start", "action"]
CHANGES = "window_start timestamp, action string, events long, batch_id long"


def hourly_counts(events: DataFrame) -> DataFrame:
    """Rows per one-hour window of event time and action (works on batch or stream)."""
    return (events.groupBy(F.window("root_tstamp", "1 hour").alias("w"), "action")
            .agg(F.count(F.lit(1)).alias("events"))
            .select(F.col("w.start").alias("window_start"), "action", "events"))


def start_hourly_actions(events: DataFrame, changelog: str, checkpoint: str,
                         available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    writer = (hourly_counts(events).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: write_changes(batch, batch_id, changelog)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_hourly_actions(spark: SparkSession, changelog: str) -> DataFrame:
    """Current counts per hour and action."""
    return read_latest(spark, changelog, KEYS, CHANGES).select(*KEYS, "events")
