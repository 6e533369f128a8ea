"""Cart and wishlist document helpers: line totals and wishlist array edits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WISHLIST_ITEM = "struct<id: bigint, selectedSize: string>"


def line_total(price: Column, amount: Column) -> Column:
    """Exact price times amount to two places; an amount sent as text is read as a number."""
    return (price.cast("decimal(10,2)") * amount.try_cast("int")).cast("decimal(20,2)")


def in_wishlist(items: Column, product_id: Column) -> Column:
    """Whether a wishlist array holds the product (by id, whatever the size)."""
    return F.coalesce(F.exists(items, lambda x: x["id"] == product_id), F.lit(False))


def wishlist_add(users: DataFrame, added: DataFrame) -> DataFrame:
    """Append added items to each user's wishlist (a missing list counts as empty; repeats stay).

    ``users`` has ``id`` and ``userWishlist``; ``added`` has ``user_id`` and ``item``.
    Additions are grouped per user first, so each user row is joined once.
    """
    per_user = added.groupBy("user_id").agg(F.collect_list("item").alias("new_items"))
    return (users.join(per_user, users["id"] == per_user["user_id"], "left")
            .withColumn("userWishlist", F.concat(F.coalesce("userWishlist", F.array().cast(f"array<{WISHLIST_ITEM}>")),
                                                 F.coalesce("new_items", F.array().cast(f"array<{WISHLIST_ITEM}>"))))
            .drop("user_id", "new_items"))


def wishlist_remove(users: DataFrame, removed: DataFrame) -> DataFrame:
    """Remove every entry of the removed product ids from each user's wishlist."""
    per_user = removed.groupBy("user_id").agg(F.collect_set("product_id").alias("gone"))
    return (users.join(per_user, users["id"] == per_user["user_id"], "left")
            .withColumn("userWishlist", F.when(F.col("gone").isNull(), F.col("userWishlist"))
                        .otherwise(F.filter("userWishlist", lambda x: ~F.array_contains(F.col("gone"), x["id"]))))
            .drop("user_id", "gone"))
