"""Carts and wishlists replayed from tracked product events.

Events are the product_event, product_entity and user_entity rows of one event id.
A repeated row (the same row delivered twice) is taken once; an event id whose
rows disagree in any of the three tables is ambiguous and left out. Changes are
ordered by event time, ties by event id.

Final states need no ordering of whole histories: for each (user, product) the
last reset (a removal, or a checkout for carts) is found by one grouped maximum,
and the additions after it are summed by a second grouped pass on the same keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfold.operators.ranking import group_previous_value

PAIR = ["user_id", "product_id"]


def unambiguous(df: DataFrame) -> DataFrame:
    """One row per event id: kept when all its rows are identical, dropped otherwise."""
    row = F.struct(*[F.col(c) for c in df.columns])
    return (df.groupBy("root_id")
            .agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
            .where(F.col("lo").eqNullSafe(F.col("hi")))
            .select("lo.*"))


def basket_events(product_event: DataFrame, product_entity: DataFrame, user_entity: DataFrame,
                  target: str | None = None) -> DataFrame:
    """Cleaned product events with their product and user, for replaying state.

    ``target`` keeps only cart or only wishlist events, before they meet the other tables.
    """
    event = unambiguous(product_event).select("root_id", "root_tstamp", "action", "target")
    if target:
        event = event.where(F.col("target") == target)
    product = unambiguous(product_entity).select("root_id", "product_id", "quantity", "price")
    user = unambiguous(user_entity).select("root_id", "user_id")
    return (event.join(product, "root_id").join(user, "root_id")
            .where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()))


def _order_key() -> Column:
    return F.struct("root_tstamp", "root_id")


def cart_state(events: DataFrame) -> DataFrame:
    """Open cart lines: amount added since the last removal or checkout, if above 0."""
    cart = events.where((F.col("target") == "cart") & F.col("action").isin("add", "remove", "checkout"))
    reset = F.col("action").isin("remove", "checkout")
    per_pair = cart.groupBy(*PAIR).agg(
        F.max(F.when(reset, _order_key())).alias("reset"),
        F.max("root_tstamp").alias("last_tstamp"))
    adds = (cart.where(F.col("action") == "add")
            .join(per_pair, PAIR)
            .where(F.col("reset").isNull() | (_order_key() > F.col("reset"))))
    return (adds.groupBy(*PAIR)
            .agg(F.sum(F.coalesce(F.col("quantity"), F.lit(0))).cast("long").alias("amount"),
                 F.max_by("price", _order_key()).alias("unit_price"),
                 F.first("last_tstamp").alias("last_tstamp"))
            .where(F.col("amount") > 0))


def cart_totals(state: DataFrame) -> DataFrame:
    """Lines, items and exact value of every open cart."""
    return (state.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("amount").cast("long").alias("items"),
                 F.coalesce(F.sum(F.col("unit_price") * F.col("amount")), F.lit(0))
                 .cast("decimal(22,2)").alias("cart_value")))


def wishlist_state(events: DataFrame) -> DataFrame:
    """Wishlist entries left per (user, product): additions since the last removal."""
    wish = events.where((F.col("target") == "wishlist") & F.col("action").isin("add", "remove"))
    last_remove = wish.groupBy(*PAIR).agg(
        F.max(F.when(F.col("action") == "remove", _order_key())).alias("reset"))
    adds = (wish.where(F.col("action") == "add")
            .join(last_remove, PAIR)
            .where(F.col("reset").isNull() | (_order_key() > F.col("reset"))))
    return adds.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("entries"))


def wishlist_membership(events: DataFrame) -> DataFrame:
    """For each product view, whether the product was on the viewer's wishlist then.

    It was exactly when the latest wishlist change of that user and product before
    the view was an addition, so this is an as-of lookup of the previous change.
    """
    wish = (events.where((F.col("target") == "wishlist") & F.col("action").isin("add", "remove"))
            .select("root_id", "root_tstamp", *PAIR, F.col("action").alias("change")))
    views = (events.where((F.col("action") == "view") & (F.col("target") == "none"))
             .select("root_id", "root_tstamp", *PAIR, F.lit(None).cast("string").alias("change")))
    timeline = wish.unionByName(views).withColumn("is_view", F.col("change").isNull())
    resolved = group_previous_value(timeline, PAIR, [F.col("root_tstamp"), F.col("root_id")],
                                    "change", "previous")
    return (resolved.where("is_view")
            .select("root_id", *PAIR, F.coalesce(F.col("previous") == "add", F.lit(False)).alias("in_wishlist")))
