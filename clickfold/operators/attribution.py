"""The search behind each purchase: the buyer's latest earlier search that the product fits."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAYS = 7
FILTERS = ("brand", "category", "gender")
PURCHASE = ["root_id_event", "user_id", "product_id", "brand_name", "category", "gender", "price", "root_tstamp"]
RESULT = ["root_id_event", "user_id", "product_id", "price", "purchase_tstamp", "root_id_search", "search_tstamp"]

ROWS = ["user_id", "span", "at", "is_search", "root_id", "product_id", "price", *FILTERS, "limit"]
FOUND = ("root_id_event string, user_id string, product_id long, price decimal(10,2), purchased long, "
         "root_id_search string, searched long")


def latest_fitting(batches: Iterator[pa.RecordBatch], reach: int) -> Iterator[pa.RecordBatch]:
    """Purchases with their search, from rows sorted by user, span and time.

    For each set of filters the searches so far form a staircase: a search is dropped once a later one
    allows at least its price. What is left falls in price from old to new, so the latest
    search that allows a price is found by halving. No pair of search and purchase is listed.
    """
    group, stairs = None, {}
    for batch in batches:
        found = []
        columns = [batch.column(c).to_pylist() for c in ROWS]
        for user, span, at, is_search, root_id, product_id, price, brand, category, gender, limit in zip(*columns):
            if (user, span) != group:
                group, stairs = (user, span), {}
            if is_search:
                limits, searches = stairs.setdefault((brand, category, gender), ([], []))
                while limits and limits[-1] >= -limit:
                    limits.pop()
                    searches.pop()
                limits.append(-limit)
                searches.append((at, root_id))
                continue
            best = None
            for filters in product({brand, None}, {category, None}, {gender, None}):
                limits, searches = stairs.get(filters, ((), ()))
                steps = bisect_right(limits, -limit)
                if steps and (best is None or searches[steps - 1] > best):
                    best = searches[steps - 1]
            searched, root_id_search = best if best and best[0] >= at - reach else (None, None)
            found.append((root_id, user, product_id, price, at, root_id_search, searched))
        names = ["root_id_event", "user_id", "product_id", "price", "purchased", "root_id_search", "searched"]
        kinds = [pa.string(), pa.string(), pa.int64(), pa.decimal128(10, 2), pa.int64(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*found)) or [[]] * 7, kinds)], names=names)


def attribute_purchases(product_fact: DataFrame, search_fact: DataFrame, days: int = DAYS) -> DataFrame:
    """One row per distinct purchase, with the latest search of its buyer that led to it, if any.

    A search fits when it is earlier by at most ``days`` times 24 hours, its brand, category and gender
    are 'all', NULL or exactly the product's, and its price ceiling is NULL or at least the price (a
    NULL price fits only a NULL ceiling). Of equally late searches the greater root_id_search counts.
    Users are handled in spans of ``days``, so even a shared account's history is spread over tasks.
    """
    reach = days * 86_400_000_000
    purchases = product_fact.where("action = 'checkout'").select(*PURCHASE).distinct()
    at, no_limit = F.unix_micros("root_tstamp"), F.lit(math.inf)

    def chosen(column: str) -> Column:
        return F.when(F.col(column) != "all", F.col(column)).alias(column)

    bought = purchases.where("user_id is not null").select(
        "user_id", F.floor(at / reach).alias("span"), at.alias("at"), F.lit(False).alias("is_search"),
        F.col("root_id_event").alias("root_id"), "product_id", "price", F.col("brand_name").alias("brand"), "category", "gender",
        F.coalesce(F.col("price").cast("double"), no_limit).alias("limit"))
    # A search can matter in its own span and in the next.
    searched = search_fact.where("user_id is not null").select(
        "user_id", F.explode(F.array(F.floor(at / reach), F.floor(at / reach) + 1)).alias("span"), at.alias("at"),
        F.lit(True).alias("is_search"), F.col("root_id_search").alias("root_id"), F.lit(None).cast("long").alias("product_id"),
        F.lit(None).cast("decimal(10,2)").alias("price"), *[chosen(c) for c in FILTERS],
        F.coalesce(F.col("max_price").cast("double"), no_limit).alias("limit"))
    # At equal times purchases come first: a search must be earlier to count.
    matched = (bought.union(searched).repartition("user_id", "span")
               .sortWithinPartitions("user_id", "span", "at", "is_search", "root_id").select(*ROWS)
               .mapInArrow(lambda batches: latest_fitting(batches, reach), FOUND)
               .withColumn("purchase_tstamp", F.timestamp_micros("purchased"))
               .withColumn("search_tstamp", F.timestamp_micros("searched")))
    unknown = purchases.where("user_id is null").select(
        "root_id_event", "user_id", "product_id", "price", F.col("root_tstamp").alias("purchase_tstamp"),
        F.lit(None).cast("string").alias("root_id_search"), F.lit(None).cast("timestamp").alias("search_tstamp"))
    return matched.select(*RESULT).union(unknown.select(*RESULT))
