"""Exact duplicates by naming blocks of text with integers.

A text without its white space is cut into blocks of fixed size, and each block gets an
integer name. Adjacent names are then named in pairs, level by level, until one name is
left for the document. Equal texts thus get equal names. Names are drawn by hashing, and a
check over all blocks proves them free of collisions: under one document name, every
position holds one distinct block. If that ever fails, the texts under the name are sorted and
numbered by content.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickfold.session import checkpoint_root

BLOCK_CHARS = 4096
WHITE_SPACE = " \n\t\r\v\f"
LEVELS = 40  # pairs of pairs of ... of blocks: more than any text can hold


def squeezed(text: str = "text") -> Column:
    """A text without white space; a null text is empty."""
    return reduce(lambda held, sign: F.replace(held, F.lit(sign), F.lit("")), WHITE_SPACE,
                  F.coalesce(F.col(text), F.lit("")))


def blocks(text: Column, size: int) -> Column:
    """The text's blocks in order; an empty text is one empty block."""
    last = F.floor(F.greatest(F.char_length(text) - 1, F.lit(0)) / size).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(text, i * size + 1, F.lit(size)))


def document_name(names: Column, name: Callable[..., Column]) -> Column:
    """One name for a sequence of block names, by naming adjacent pairs again and again."""
    def pair_up(held: Column, _: Column) -> Column:
        pairs = F.transform(
            F.sequence(F.lit(0), F.floor((F.size(held) - 1) / 2).cast("int")),
            lambda i: name(F.get(held, i * 2), F.coalesce(F.get(held, i * 2 + 1), F.lit(0).cast("long"))))
        return F.when(F.size(held) > 1, pairs).otherwise(held)

    levels = F.sequence(F.lit(0), F.ceil(F.log2(F.size(names))).cast("int"))
    return F.get(F.aggregate(levels, names, pair_up), F.lit(0))


def find_copies(docs: DataFrame, block_chars: int = BLOCK_CHARS, name: Callable[..., Column] = F.xxhash64) -> DataFrame:
    """One row per row of ``docs`` (columns doc_id, text): which row of its equals stays.

    Texts are equal when they agree without white space; nulls count as empty texts. The row
    with the longest original text stays, then the one with the smallest doc_id. Returns
    doc_id, n_chars, text_sha256, keep_id, group_size and kept; of rows that repeat an id and
    a text, one is kept. Texts travel once, as distinct blocks, and a group of copies is
    only ever counted, never gathered.
    """
    checkpoint_root(docs.sparkSession)
    plain = docs.select("doc_id", F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars"), squeezed().alias("plain"))
    cut = plain.select("*", blocks(F.col("plain"), block_chars).alias("blocks"))
    named = cut.withColumn("name", F.struct(
        F.size("blocks").alias("size"),
        document_name(F.transform("blocks", lambda b: name(b)), name).alias("first"),
        F.char_length("plain").alias("length")))
    rows = (named.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_chars",
                         F.sha2("plain", 256).alias("text_sha256"), "name").checkpoint())
    shared = (named.select("name", F.posexplode_outer("blocks").alias("at", "block")).distinct()
              .groupBy("name", "at").count().where("count > 1").select("name").distinct().checkpoint())
    if shared.isEmpty():
        identified = rows.withColumn("number", F.lit(0))
    else:
        texts = named.join(shared, "name", "left_semi").select("name", "plain").distinct()
        numbers = texts.select("name", F.sha2("plain", 256).alias("text_sha256"),
                               F.row_number().over(Window.partitionBy("name").orderBy("plain")).alias("number"))
        identified = rows.join(numbers, ["name", "text_sha256"], "left").fillna(0, ["number"])
    first = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row")
    groups = identified.groupBy("name", "number").agg(F.min(first).alias("stays"), F.count("*").alias("group_size"))
    return (identified.join(groups, ["name", "number"])
            .select("doc_id", "n_chars", "text_sha256", F.col("stays.doc_id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("stays.row")).alias("kept")))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with their own columns.

    Of rows that repeat an id and a text one stays; rows without an id all stay.
    """
    goes = (find_copies(docs).where("not kept").select("doc_id", F.equal_null("doc_id", "keep_id").alias("same_id"))
            .distinct().checkpoint())
    stay = docs.join(goes.where("not same_id"), "doc_id", "left_anti").select(docs.columns)
    twice = goes.where("same_id and doc_id is not null").select("doc_id")
    if twice.isEmpty():
        return stay
    once = stay.join(twice, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return stay.join(twice, "doc_id", "left_anti").select(docs.columns).union(once)


def copy_groups(docs: DataFrame) -> DataFrame:
    """For every document, the copy that stays in its place."""
    return find_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
