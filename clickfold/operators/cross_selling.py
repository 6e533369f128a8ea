"""Products bought together, for cross-selling on the product page."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickfold.session import checkpoint_root

PARTNERS = 10
#: Products of one basket that a task pairs at a time.
BLOCK = 1000


def bought_together(product_fact: DataFrame, partners: int = PARTNERS, block: int = BLOCK) -> DataFrame:
    """For every product, the ``partners`` products that share most baskets with it.

    A basket is what one user checks out on one day; a product counts once in it. Ties go to the smaller
    partner_id. Returns product_id, partner_id, rank (from 1), shared_baskets, baskets (with the
    product) and share. Products without a partner give no row. Every basket counts in full: a large
    one is cut into blocks of ``block`` products, and its pairs of blocks are spread over tasks.
    """
    checkpoint_root(product_fact.sparkSession)
    basket = ["user_id", "interaction_date"]
    items = (product_fact.where("action = 'checkout' and user_id is not null and product_id is not null")
             .select(*basket, "product_id").distinct()
             .withColumn("blocks", F.ceil(F.count("*").over(Window.partitionBy(*basket)) / block).cast("int"))
             .withColumn("block", F.pmod(F.hash("product_id"), F.col("blocks"))).checkpoint())
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = items.select(*basket, F.col("block").alias("i"), others.alias("j"), F.col("product_id").alias("a"))
    right = items.select(*basket, others.alias("i"), F.col("block").alias("j"), F.col("product_id").alias("b"))
    pairs = left.join(right, [*basket, "i", "j"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("shared_baskets"))
    both = pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("product_id"), F.col("b").alias("partner_id"), "shared_baskets"),
        F.struct(F.col("b").alias("product_id"), F.col("a").alias("partner_id"), "shared_baskets"))))
    best = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("shared_baskets"), "partner_id"))
    held = items.groupBy("product_id").agg(F.count("*").alias("baskets"))
    return (both.withColumn("rank", best).where(F.col("rank") <= partners).join(held, "product_id")
            .select("product_id", "partner_id", "rank", "shared_baskets", "baskets",
                    (F.col("shared_baskets") / F.col("baskets")).alias("share")))
