"""Erasing users from every stored table, with counts as proof.

A shop's busiest accounts hold so many events that their ids are no small table. A bitmap of hashed
ids, a few bytes for each, goes to every scan instead. Only rows whose hash it holds are joined with
the ids themselves; the others stay where they are and are written at once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickfold.schemas import ENTITY_SCHEMAS

#: Tables with a column that names the user, and that column.
BY_USER = {"shop_request": "user_id", "shop_action": "user_id", "user_doc": "id"}
#: Tables with the id of a tracked event, which names the user elsewhere, and that column.
FACTS = {"product_fact": "root_id_event", "search_fact": "root_id_search"}
BY_EVENT = {name: "root_id" for name in ENTITY_SCHEMAS} | FACTS
BY_ENVELOPE = {"tracker_payload": "event_id", "payload_device": "event_id"}

#: Bits of a bitmap for each id, and at most (64 MB). With more ids than these have room for, more
#: rows take the exact join.
BITS_PER_ID = 32
MOST_BITS = 1 << 29
WORDS = 64  # of 64 bits, in one row of a bitmap

COUNTS = "table_name string, rows_before long, rows_removed long, rows_left long"


def envelope_users(payload: DataFrame) -> DataFrame:
    """(event_id, user_id) for every user that a context of an envelope names; the id may be text or a number."""
    data = F.explode(F.transform("context", lambda c: c["data"]))
    return (payload.select("event_id", data.alias("data"))
            .select("event_id", F.try_variant_get(F.try_parse_json("data"), "$.user_id", "string").alias("user_id")))


def _place(key: str, room: int) -> tuple[Column, Column, Column]:
    """Row, word and bit of a key's hash in a bitmap."""
    slot = F.pmod(F.xxhash64(key), F.lit(room))
    return F.floor(slot / (64 * WORDS)), F.floor(slot / 64).cast("int") % WORDS, (slot % 64).cast("int")


def hash_bitmap(ids: DataFrame) -> tuple[DataFrame, int]:
    """The hashes of a one-column table as rows of (_part, _words), and the number of different hashes."""
    room = min(1 << max(12, (ids.count() * BITS_PER_ID).bit_length()), MOST_BITS)
    part, word, bit = _place(ids.columns[0], room)
    words = (ids.select(part.alias("_part"), word.alias("word"), bit.alias("bit")).groupBy("_part", "word")
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))).alias("bits")))
    found = words.groupBy("_part").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("found"))
    every = F.transform(F.sequence(F.lit(0), F.lit(WORDS - 1)), lambda w: F.coalesce(F.col("found")[w], F.lit(0).cast("long")))
    return found.select("_part", every.alias("_words")).checkpoint(), room


def mark_rows(table: DataFrame, column: str, ids: DataFrame, bitmap: tuple[DataFrame, int] | None = None) -> DataFrame:
    """The table with a column _gone: true where ``column`` is one of the distinct ``ids``, else null.

    With the ids' bitmap, only rows that may match are shuffled for the join.
    """
    marks = ids.select(F.col(ids.columns[0]).alias("_key"), F.lit(True).alias("_gone"))

    def exact(rows: DataFrame) -> DataFrame:
        return rows.join(marks, F.col(column) == F.col("_key"), "left").drop("_key")

    if bitmap is None:
        return exact(table)
    parts, room = bitmap
    part, word, bit = _place(column, room)
    looked_up = table.join(F.broadcast(parts), part == F.col("_part"), "left")
    found = F.coalesce(F.getbit(F.get("_words", word), bit) == 1, F.lit(False))
    return (exact(looked_up.where(found).select(*table.columns))
            .unionByName(looked_up.where(~found).select(*table.columns, F.lit(None).cast("boolean").alias("_gone"))))


def erase_users(spark: SparkSession, tables: dict[str, DataFrame], users: Iterable[str], root: str) -> DataFrame:
    """Write every table anew under ``root`` without the given users; count the rows of each.

    ``tables`` holds the tables named in this module. Events and envelopes go with all their rows if any
    row or context names a user. The given tables stay as they are. Returns table_name,
    rows_before, rows_removed and rows_left, the last read back from what was written.
    """
    erased = spark.createDataFrame([(u,) for u in sorted(set(users))], "user_id string")
    events = tables["user_entity"].join(F.broadcast(erased), "user_id", "left_semi").select("root_id").distinct().checkpoint()
    envelopes = envelope_users(tables["tracker_payload"]).join(F.broadcast(erased), "user_id", "left_semi").select("event_id").distinct().checkpoint()
    counts = []
    for columns, gone, bitmap in ((BY_EVENT, events, hash_bitmap(events)), (BY_ENVELOPE, envelopes, hash_bitmap(envelopes)),
                                  (BY_USER, erased, None)):
        for name, column in columns.items():
            seen = Observation()
            # facts are joined on the event id, so their rows lie where the exact join needs them
            marked = mark_rows(tables[name], column, gone, None if name in FACTS else bitmap).observe(
                seen, F.count(F.lit(1)).alias("before"), F.count("_gone").alias("removed"))
            path = f"{root}/{name}.parquet"
            marked.where("_gone is null").drop("_gone").write.mode("errorifexists").parquet(path)
            left = spark.read.schema(tables[name].schema).parquet(path).count()
            counts.append((name, seen.get["before"], seen.get["removed"], left))
    return spark.createDataFrame(counts, COUNTS)
