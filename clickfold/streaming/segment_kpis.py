"""Segment KPIs kept current while product fact rows stream in.

Distinct counts cannot be maintained incrementally by a streaming aggregation,
so the stream maintains the mergeable pre-aggregate instead: per segment, contact
tuple, user and year, the number of events, checkouts and checkout revenue. The
fact stream is matched to the (static, broadcast) segment rules, and every batch adds
its own counts under its number, so a replayed batch replaces them and no state is held in
memory. The KPIs are then a small batch query that sums the counts of all batches, with exactly
the formulas of the batch report, so the result does not depend on how the input was
split into batches or on restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickfold.operators.segments import kpis_from_grain, match_segments, segment_grain
from clickfold.streaming.sources import write_changes

#: Columns of the changelog; declared, since there may be no matching row to infer them from.
CHANGES = ("segment_id string, user_full_name string, email string, phone string, address string, user_id string, "
           "year int, events long, orders long, revenue decimal(20,2), batch_id long")


def start_segment_grain(fact_stream: DataFrame, rules: DataFrame, changelog: str, checkpoint: str,
                        available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    writer = (match_segments(fact_stream, rules).writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: write_changes(segment_grain(batch), batch_id, changelog)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_segment_kpis(spark: SparkSession, changelog: str, segments: DataFrame) -> DataFrame:
    """KPIs of every saved segment from the current pre-aggregate."""
    return kpis_from_grain(spark.read.schema(CHANGES).parquet(changelog), segments)
