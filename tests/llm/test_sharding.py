"""Shards: balance, groups that stay together, and slots without gaps."""

import random
import zlib
from collections import defaultdict

from cases import documents, odd_texts, prose
from pyspark.sql import functions as F

from clickfold.llm.sharding import assign_shards, schedule, shard_documents, shard_places


def check_slots(rows):
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_schedule_fills_the_least_loaded_shard():
    assert schedule([("a", 5), ("b", 4), ("c", 3), ("d", 3), ("e", 2)], 2) == [("a", 0), ("b", 1), ("c", 1), ("d", 0), ("e", 1)]


def test_places_of_documents(spark):
    texts = odd_texts() + [prose(i, 30 + i) for i in range(150)] + [prose(1, 200)] * 9
    docs = documents(spark, texts).repartition(5)
    docs = docs.union(docs.where("doc_id = 3"))
    rows = shard_places(docs).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted([*range(len(texts)), 3])
    check_slots(rows)
    shards, loads = defaultdict(set), defaultdict(int)
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data)) and 0 <= r["shard"] < 16
        shards[data].add(r["shard"])
        loads[r["shard"]] += r["size"]
    assert all(len(s) == 1 for s in shards.values())
    # Only the shards of the two very long texts and of the nine copies may stand out.
    assert max(sorted(loads.values())[:-3]) - min(loads.values()) < 200
    assert shard_places(documents(spark, [])).count() == 0


def test_small_groups_are_bundled(spark):
    rng = random.Random(8)
    rows = [(i, f"g{rng.randint(0, 3000)}", rng.randint(1, 50), "own") for i in range(12000)] + [(-1, None, 40, "own"), (-2, None, 40, "own")]
    frame = spark.createDataFrame(rows, "id long, name string, weight int, part string")
    found = assign_shards(frame, F.col("name"), F.col("weight"), shards=4, bundles=256).collect()
    check_slots(found)
    assert sorted(r["id"] for r in found) == sorted(r[0] for r in rows) and {r["part"] for r in found} == {"own"}
    groups, loads = defaultdict(set), defaultdict(int)
    for r in found:
        groups[r["name"]].add(r["shard"])
        loads[r["shard"]] += r["weight"]
    assert all(len(s) == 1 for s in groups.values())
    assert max(loads.values()) - min(loads.values()) < sum(loads.values()) / 256


def test_documents_keep_their_columns(spark):
    docs = documents(spark, odd_texts()).withColumn("shard", F.lit("old"))
    found = shard_documents(docs, shards=3)
    assert set(found.columns) == {*docs.columns, "slot"}
    assert {r["doc_id"]: r["text"] for r in found.collect()} == dict(enumerate(odd_texts()))
