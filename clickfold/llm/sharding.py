"""Shards of nearly equal size for rows whose groups must stay together.

Longest-processing-time scheduling: groups go by falling size to the shard that holds least so
far, which a heap keeps at hand. Only groups that can upset the balance are placed one by one. The
rest, each a tiny fraction of the whole, first join bundles by their hash, so that the heap sees a
bounded number of items however many groups there are.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickfold.session import checkpoint_root

SHARDS = 16
#: Bundles of small groups, and at most as many groups placed on their own.
BUNDLES = 1 << 15


def schedule(items: Iterable[tuple], shards: int) -> list[tuple]:
    """(item, shard) for items (id, size): by falling size, each to the shard with the least so far.

    Ties go to the smaller id and the smaller shard.
    """
    loads = [(0, shard) for shard in range(shards)]
    placed = []
    for item, size in sorted(items, key=lambda i: (-i[1], i[0])):
        load, shard = heapq.heappop(loads)
        placed.append((item, shard))
        heapq.heappush(loads, (load + size, shard))
    return placed


def place_groups(rows: DataFrame, shards: int = SHARDS, bundles: int = BUNDLES) -> DataFrame:
    """(item, shard) for every group of ``rows`` (columns group long, size long).

    A group above one ``bundles``-th of the total size is an item of its own, of which there are
    fewer than ``bundles``. Smaller groups share the item ``group mod bundles``.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    groups = rows.groupBy("group").agg(F.sum("size").alias("size")).checkpoint()
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") * bundles > total
    items = (groups.select(large.alias("large"), F.when(large, F.col("group")).otherwise(F.pmod("group", F.lit(bundles))).alias("item"), "size")
             .groupBy("large", "item").agg(F.sum("size").alias("size")).collect())
    placed = schedule([((r["large"], r["item"]), r["size"]) for r in items], shards)
    return spark.createDataFrame([(*item, shard) for item, shard in placed], "large boolean, item long, shard int")


def assign_shards(rows: DataFrame, group: Column, size: Column, shards: int = SHARDS, bundles: int = BUNDLES) -> DataFrame:
    """``rows`` with ``shard`` (int, from 0) and ``slot`` (long): their place in it, from 0 without gaps.

    Rows with equal ``group`` share a shard, null being a group like any other; ``size`` is what a row
    adds to its shard. A group larger than a fair share has a shard nearly to itself. Own columns called
    shard or slot are replaced. The order of slots follows the order in which rows are read.
    """
    checkpoint_root(rows.sparkSession)
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    named = rows.select(F.struct(*kept).alias("row"), F.xxhash64(group).alias("group"), size.cast("long").alias("size"))
    places = place_groups(named.select("group", "size"), shards, bundles)
    alone, bundled = (F.broadcast(places.where(F.col("large") == large).select(F.col("item").alias(key), F.col("shard").alias(name)))
                      for large, key, name in ((True, "group", "own"), (False, "bundle", "common")))
    placed = (named.withColumn("bundle", F.pmod("group", F.lit(bundles)))
              .join(alone, "group", "left").join(bundled, "bundle", "left")
              .select("row", F.coalesce("own", "common").alias("shard"), F.spark_partition_id().alias("part"),
                      F.monotonically_increasing_id().alias("at")).checkpoint())
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("part", "shard").agg(F.count("*").alias("n"))
              .select("part", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    inside = F.row_number().over(Window.partitionBy("part", "shard").orderBy("at"))
    return (placed.withColumn("inside", inside).join(starts, ["part", "shard"])
            .select("row.*", "shard", (F.col("start") + F.col("inside") - 1).alias("slot")))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The documents, with their own columns, in shards of nearly equal UTF-8 size.

    Equal texts share a shard, so that exact copies never end up in two. Nulls count as empty texts.
    """
    return assign_shards(docs, _text(), _size(), shards)


def shard_places(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Where every document goes, without its text: doc_id, size, text_crc32, law, shard, slot, grown_shard."""
    light = docs.select("doc_id", _size().alias("size"), F.crc32(_text().cast("binary")).alias("text_crc32"),
                        F.xxhash64(_text()).alias("name"))
    return (assign_shards(light, F.col("name"), F.col("size"), shards)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def _size() -> Column:
    """UTF-8 bytes and one more, so that empty texts weigh something too."""
    return (F.octet_length(_text()) + 1).cast("long")
