"""Column helpers: wishlist edits, line totals, KPI ratios, parameterized SQL."""

from decimal import Decimal

from pyspark.sql import functions as F

from clickfold.functions import basket, metrics
from clickfold.sources.sql import query

ITEMS = "array<struct<id: bigint, selectedSize: string>>"


def test_wishlist_edits(spark):
    # made-up user documents for the test
    users = spark.createDataFrame([("u1", [(1, "M"), (2, "S"), (1, "L")]), ("u2", None)], f"id string, userWishlist {ITEMS}")
    added = spark.createDataFrame([("u2", (3, "M")), ("u2", (3, "M"))], "user_id string, item struct<id: bigint, selectedSize: string>")
    removed = spark.createDataFrame([("u1", 1)], "user_id string, product_id bigint")
    after_add = {r["id"]: r["userWishlist"] for r in basket.wishlist_add(users, added).collect()}
    assert [x["id"] for x in after_add["u2"]] == [3, 3] and len(after_add["u1"]) == 3
    after_remove = {r["id"]: r["userWishlist"] for r in basket.wishlist_remove(users, removed).collect()}
    assert [x["id"] for x in after_remove["u1"]] == [2] and after_remove["u2"] is None
    flags = users.select("id", basket.in_wishlist(F.col("userWishlist"), F.lit(2)).alias("f")).collect()
    assert {r["id"]: r["f"] for r in flags} == {"u1": True, "u2": False}


def test_line_total_and_ratios(spark):
    row = spark.createDataFrame([(Decimal("12.50"), "3", 0)], "price decimal(10,2), amount string, zero int").select(
        basket.line_total(F.col("price"), F.col("amount")).alias("total"),
        metrics.avg_order_value(F.lit(10), F.col("zero")).alias("aov"),
        metrics.customer_lifespan(F.lit(2), F.lit(3)).alias("lifespan")).first()
    assert row["total"] == Decimal("37.50") and row["aov"] == 0.0 and abs(row["lifespan"] - 40 / 3) < 1e-12


def test_parameterized_query(spark):
    spark.createDataFrame([("Kiri", 1), ("Ostra", 2)], "brand_name string, n int").createOrReplaceTempView("facts_for_query")
    got = query(spark, "SELECT sum(n) AS s FROM facts_for_query WHERE array_contains(:brands, brand_name)",
                brands=F.array(F.lit("Kiri"))).first()["s"]
    assert got == 1
