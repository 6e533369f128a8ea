"""Tracked product events from a log of raw shop actions.

The shop page emits an event with a product context (from the catalog document)
and a user context (from the user document) for each action:

* a product view, only when the user is known;
* wishlist additions and removals, for logged-in users only, with quantity 0;
* cart additions for logged-in users, and cart removals, with the line amount;
* a checkout emits one checkout event per cart line; an empty cart emits none.

The product's size is the chosen one, or the first available size when none was
chosen ('' and '0' mean not chosen).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.operators.catalog import product_entities

# Actions that are tracked for logged-in users only.
NEED_LOGIN = [("view", "none"), ("add", "wishlist"), ("remove", "wishlist"), ("add", "cart")]
TRACKED = [*NEED_LOGIN, ("remove", "cart"), ("checkout", "cart")]

PRODUCT_CONTEXT = ["product_id", "product_name", "is_in_stock", "gender", "category", "quantity", "price",
                   "size", "rating", "total_reviews", "production_date", "brand_name"]
USER_CONTEXT = ["user_id", "user_name", "user_last_name", "email", "address", "phone"]


def user_entities(users: DataFrame) -> DataFrame:
    """User documents mapped to the tracked user fields."""
    return users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"),
                        F.col("lastname").alias("user_last_name"), "email",
                        F.col("adress").alias("address"), "phone")


def _lines(actions: DataFrame) -> DataFrame:
    """One row per event to emit: single actions as they are, removals and checkouts per cart line."""
    named = actions.withColumn("root_id", F.col("action_id").cast("string"))
    kept = ["root_id", F.col("action_tstamp").alias("root_tstamp"), "user_id", "action", "target"]
    single = named.where("cart is null").select(*kept, "product_id", "amount", "selected_size")
    lines = (named.select("*", F.posexplode("cart").alias("pos", "line"))
             .withColumn("root_id", F.concat_ws("-", "root_id", "pos"))
             .select(*kept, F.col("line.id").alias("product_id"), "line.amount", F.col("line.selectedSize").alias("selected_size")))
    return single.union(lines)


def emit_product_events(actions: DataFrame, docs: DataFrame, users: DataFrame) -> DataFrame:
    """Tracked events with their product and user context fields, one row per event."""
    kind = F.struct("action", "target")
    lines = _lines(actions).where(kind.isin([F.struct(F.lit(a), F.lit(t)) for a, t in TRACKED]))
    known = user_entities(users).withColumn("known", F.lit(True))
    with_user = (lines.join(known, "user_id", "left")
                 .where(F.col("known").isNotNull() | ~kind.isin([F.struct(F.lit(a), F.lit(t)) for a, t in NEED_LOGIN])))
    catalog = product_entities(docs).withColumnRenamed("size", "first_size").drop("quantity")
    chosen = F.col("selected_size").isNotNull() & ~F.col("selected_size").isin("", "0")
    quantity = F.when(F.col("target") == "wishlist", F.lit(0)).otherwise(F.col("amount"))
    return (with_user.join(catalog, "product_id")
            .select("root_id", "root_tstamp", "action", "target",
                    "product_id", "product_name", "is_in_stock", "gender", "category",
                    quantity.cast("int").alias("quantity"), "price",
                    F.when(chosen, F.col("selected_size")).otherwise(F.col("first_size")).alias("size"),
                    "rating", "total_reviews", "production_date", "brand_name", *USER_CONTEXT))
