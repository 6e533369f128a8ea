"""Removal of lines that repeat an earlier line exactly or, if not short, up to one edit.

Two lines within one insertion, deletion or substitution of a character meet when a character
is deleted: a substitution leaves the same rest after deleting at the same place, and an
insertion leaves the other line. Emitting this deletion neighbourhood for every line would
multiply the corpus, so lines first show that they can have a partner at all: one edit
leaves two thirds of a line untouched, and only lines that share two thirds emit their
variants, as hashed keys. Equal keys are joined through the earliest line that has
them, the edit distance is verified, and the earliest line stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfold.llm.batches import add_columns, unused_name
from clickfold.operators.hot_keys import join_per_key
from clickfold.session import checkpoint_root

MIN_CHARS = 20
LINE = ["key", "check"]  # 96 bits that stand for a whole line
_PRIME = (1 << 61) - 1
_BASE = 0x1F3D5B79A2C4E687 % _PRIME


def _untouched(line: Column, size: Column) -> Column:
    """Keys of a line without one of its thirds, as the shorter and as the longer line of a pair."""
    keys = []
    for shorter in (size, size - 1):
        third = F.floor(shorter / 3).cast("int")
        ends = [F.lit(0), third, third * 2, shorter]
        for i in range(3):
            after = shorter - ends[i + 1]
            keys.append(F.xxhash64(shorter, F.lit(i), F.substring(line, F.lit(1), ends[i]),
                                   F.substring(line, size - after + 1, after)))
    return F.array(*keys)


def deletions(line: str) -> list[int]:
    """Keys of the whole line and of its rests after deleting the first, second, ... character.

    A key is the rest's value as a polynomial, so all of them take one walk over the line.
    """
    codes = [ord(c) + 1 for c in line]
    heads, power, powers = [0], 1, [1]
    for code in codes:
        heads.append((heads[-1] * _BASE + code) % _PRIME)
        power = power * _BASE % _PRIME
        powers.append(power)
    n, tail, keys = len(codes), 0, []
    for i in range(n - 1, -1, -1):
        keys.append((heads[i] * powers[n - 1 - i] + tail) % _PRIME)
        tail = (codes[i] * powers[n - 1 - i] + tail) % _PRIME
    return [heads[-1], *reversed(keys)]


def _variants(texts: pa.Array) -> pa.Array:
    keys = [np.array(deletions(t), np.int64) for t in texts.to_pylist()]
    ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(keys) if keys else np.empty(0, np.int64))


def near_lines(lines: DataFrame) -> DataFrame:
    """(key, check, partner): distinct lines with an earlier line within one edit.

    ``lines`` has one row per distinct line with a possible partner: key, check, line and its first
    place ``at``. Groups of equal keys are reduced to their earliest line, never gathered.
    """
    variants = (add_columns(lines, "line", {"rests": ("array<long>", _variants)})
                .select("key", "at", F.posexplode("rests").alias("place", "rest"))
                .select("rest", "place", F.struct("at", "key").alias("me")).checkpoint())
    whole = variants.where("place = 0").select("rest", F.col("me").alias("whole"))
    cut = variants.where("place > 0")
    substituted = cut.join(cut.groupBy("rest", "place").agg(F.min("me").alias("first")), ["rest", "place"])
    longer = cut.join(whole, "rest").select("me", F.col("whole").alias("first"))
    shorter = whole.join(cut.groupBy("rest").agg(F.min("me").alias("first")), "rest").select(F.col("whole").alias("me"), "first")
    pairs = (substituted.select("me", "first").union(longer).union(shorter).where("first < me")
             .select(F.col("me.key").alias("key"), F.col("first.key").alias("partner")).distinct())
    mine, other = lines.select(*LINE, "line"), lines.select(F.col("key").alias("partner"), F.col("line").alias("other"))
    return (pairs.join(mine, "key").join(other, "partner")
            .where(F.levenshtein("line", "other", 1) >= 0).select(*LINE, "partner"))


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, line_no) of every line that repeats an earlier line, up to one edit.

    Lines are parts between line feeds, numbered from 0. Those under ``min_chars`` characters
    count as repeats only of equal lines, as one edit makes another word of a short line;
    blank lines part paragraphs and never count. Earlier means a smaller doc_id, then a smaller number. A line is
    removed even when the earlier line is itself removed. Rows that repeat an id and a text
    count as one document; null texts have no lines.
    """
    checkpoint_root(docs.sparkSession)
    lines = (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
             .withColumn("size", F.char_length("line")).where(F.col("line").rlike(r"\S"))
             .withColumns({"key": F.xxhash64("line", "size"), "check": F.hash("line")}))
    places = lines.select(*LINE, F.struct("doc_id", "line_no").alias("at")).checkpoint()
    firsts = places.groupBy(LINE).agg(F.min("at").alias("first"), F.count("*").alias("places"))
    lines = lines.where(F.col("size") >= min_chars)
    parts = lines.select("key", F.explode(_untouched(F.col("line"), F.col("size"))).alias("part"))
    shared = parts.groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high")
    partners = parts.join(shared, "part", "left_semi").select("key").distinct().checkpoint()
    texts = lines.join(partners, "key", "left_semi").select(*LINE, "line").distinct()
    near = near_lines(texts.join(firsts.select(*LINE, F.col("first").alias("at")), LINE).checkpoint()).select(LINE).distinct()
    known = firsts.join(near.withColumn("near", F.lit(True)), LINE, "left").where("near or places > 1")
    return (join_per_key(places, known, LINE, "places", places.count())
            .where("near or at != first").select("at.*").distinct())


def remove_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` without repeated lines; documents stay, if need be with an empty text."""
    gone = unused_name(docs, "removed_lines")
    removed = repeated_lines(docs, min_chars).groupBy("doc_id").agg(F.collect_set("line_no").alias(gone))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(gone, i))
    return (docs.join(removed, "doc_id", "left")
            .withColumn("text", F.when(F.col(gone).isNull(), F.col("text")).otherwise(F.concat_ws("\n", kept)))
            .select(docs.columns))


def line_report(docs: DataFrame) -> DataFrame:
    """For every document, how many lines it has and which of them repeat earlier ones."""
    removed = repeated_lines(docs).groupBy("doc_id").agg(F.sort_array(F.collect_set("line_no")).alias("removed"))
    counts = docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"))
    return (counts.join(removed, "doc_id", "left")
            .select("doc_id", "n_lines", F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
                    F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines")))
