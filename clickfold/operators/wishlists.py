"""Stored wishlists brought up to date with what visitors added and removed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.schemas import USER_DOC

WISHLIST = USER_DOC["userWishlist"].dataType.simpleString()


def apply_wishlist_changes(users: DataFrame, actions: DataFrame, docs: DataFrame) -> DataFrame:
    """User documents with their wishlists after all wishlist actions, in order of time and action id.

    Adding appends an entry, also if the product is listed; the size is the chosen one or the first
    available. Products missing from the catalog are not added. Removing deletes all entries of
    the product. Since only additions after a product's last removal survive, the actions are
    matched per user and product and never replayed one by one.
    """
    order = F.struct("action_tstamp", "action_id")
    changes = actions.where("target = 'wishlist' and user_id is not null and product_id is not null")
    removed = (changes.where("action = 'remove'").groupBy("user_id", "product_id").agg(F.max(order).alias("last")))
    size = F.coalesce(F.nullif("selected_size", F.lit("")), F.get("availableSizes", F.lit(0)))
    entry = F.struct("id", F.col("name").alias("title"), F.col("price.current.value").alias("price"), size.alias("selectedSize"))
    added = (changes.where("action = 'add'").join(removed, ["user_id", "product_id"], "left")
             .where(F.col("last").isNull() | (order > F.col("last")))
             .join(docs.select("id", "name", "price", "availableSizes"), F.col("product_id") == F.col("id"))
             .groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct(order.alias("at"), entry.alias("entry")))).alias("added")))
    gone = removed.groupBy("user_id").agg(F.collect_list("product_id").alias("gone"))
    none = F.array().cast(WISHLIST)
    stored = F.coalesce("userWishlist", none)
    kept = F.when(F.col("gone").isNull(), stored).otherwise(
        F.filter(stored, lambda e: ~F.coalesce(F.array_contains("gone", e["id"]), F.lit(False))))
    wishlist = F.concat(kept, F.coalesce(F.transform("added", lambda a: a["entry"]).cast(WISHLIST), none))
    changed = users.join(gone.withColumnRenamed("user_id", "id"), "id", "left").join(added.withColumnRenamed("user_id", "id"), "id", "left")
    return changed.withColumn("userWishlist", wishlist).select(*users.columns)
