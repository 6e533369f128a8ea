"""Visits: each user's events grouped by pauses, with how far the visit got.

Events less than the allowed pause apart are surely in one visit. Time is therefore cut into
slots of that length, and each (user, slot) becomes one small summary, pre-aggregated
before the shuffle. Visits are put together from summaries, of which a user has at most one per
slot, so a shared account with any number of events costs no more than a busy user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickfold.session import checkpoint_root

GAP_MINUTES = 30


def tracked_events(product_event: DataFrame, search_context: DataFrame, user_entity: DataFrame) -> DataFrame:
    """Distinct (user_id, root_id, root_tstamp, action) of product events and searches of known users."""
    events = (product_event.select("root_id", "root_tstamp", "action")
              .union(search_context.select("root_id", "root_tstamp", F.lit("search"))))
    users = user_entity.where("user_id is not null").select("user_id", "root_id")
    return users.join(events, "root_id").select("user_id", "root_id", "root_tstamp", "action").distinct()


def _when(action: str) -> Column:
    return F.when(F.col("action") == action, F.col("root_tstamp"))


def user_sessions(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per visit: user_id, session_start, session_end, events, searches and stage.

    ``events`` has user_id, root_tstamp and action, one row per event. A visit ends when more than
    ``gap_minutes`` pass before the user's next event. Stage 4 is a checkout no earlier than an
    add that is itself no earlier than a view; 3 an add no earlier than a view; 2 a view; 1 anything else.
    """
    checkpoint_root(events.sparkSession)
    gap = gap_minutes * 60_000_000
    events = (events.select("user_id", "root_tstamp", "action", F.floor(F.unix_micros("root_tstamp") / gap).alias("slot"))
              .checkpoint())
    slots = (events.groupBy("user_id", "slot")
             .agg(F.min("root_tstamp").alias("start"), F.max("root_tstamp").alias("end"), F.count("*").alias("events"),
                  F.count_if(F.col("action") == "search").alias("searches"), F.min(_when("view")).alias("view"),
                  F.min(_when("add")).alias("first_add"), F.max(_when("add")).alias("last_add"),
                  F.max(_when("checkout")).alias("checkout")).checkpoint())
    # With adds both before the first view and after the last checkout of a slot, only the adds themselves
    # tell whether one lies between.
    unclear = slots.where("first_add < view and last_add > checkout and view <= checkout").select("user_id", "slot", "view", "checkout")
    between = (events.where("action = 'add'").join(unclear, ["user_id", "slot"])
               .where("root_tstamp between view and checkout").select("user_id", "slot", F.lit(True).alias("inside")).distinct())

    before = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("start") - F.unix_micros(F.lag("end").over(before))
    visit = Window.partitionBy("user_id", "visit")
    numbered = (slots.join(between, ["user_id", "slot"], "left")
                .withColumn("new", F.coalesce((pause > gap).cast("int"), F.lit(0)))
                .withColumn("visit", F.sum("new").over(before))
                .withColumn("from", F.min("view").over(visit)).withColumn("to", F.max("checkout").over(visit)))
    # An add between the first view and the last checkout makes the visit complete.
    complete = (F.col("first_add").between(F.col("from"), F.col("to")) | F.col("last_add").between(F.col("from"), F.col("to"))
                | (F.col("inside") & (F.col("view") == F.col("from")) & (F.col("checkout") == F.col("to"))))
    stage = (F.when(F.max(complete), 4).when(F.max("last_add") >= F.min("view"), 3)
             .when(F.min("view").isNotNull(), 2).otherwise(1))
    return (numbered.groupBy("user_id", "visit")
            .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("events").alias("events"),
                 F.sum("searches").alias("searches"), stage.cast("int").alias("stage"))
            .drop("visit"))
