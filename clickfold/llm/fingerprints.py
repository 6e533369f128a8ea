"""SimHash fingerprints and the groups of documents whose fingerprints nearly agree.

Distinct fingerprints are compared through vantage points. Over all 64 bits a ball around a
vantage point cuts too many neighbourhoods to be a useful shard, so the upper levels of the
tree measure distance on groups of bits: fingerprints within three bits have distance zero
on at least one of any four groups, and every fingerprint enters the shard of each group.
A shard that is still large is split by further groups. Inside a shard, distances to
one vantage point order the fingerprints into rings, and the triangle inequality leaves only
nearby rings to compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.llm.batches import add_columns
from clickfold.operators.components import component_roots
from clickfold.operators.hot_keys import join_per_key
from clickfold.session import checkpoint_root

HASH_SEED = 42
SHARD_LIMIT = 8192
BLOCK = 1 << 16


def _mask(bits) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


def _groups(digit) -> list[int]:
    return [_mask(b for b in range(64) if digit(b >> 4, b >> 2 & 3, b & 3) % 4 == i) for i in range(4)]


#: Ways to deal the 64 bits into four groups, one for each level of the tree.
LEVELS = [_groups(f) for f in (lambda x, y, z: x, lambda x, y, z: y, lambda x, y, z: z, lambda x, y, z: x + y,
                               lambda x, y, z: x + z, lambda x, y, z: y + z, lambda x, y, z: x + y + z)]


def simhash(text: str, shingle_words: int) -> int:
    """Signed 64-bit fingerprint of a text's word shingles; 0 without words."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    wide = min(shingle_words, len(words))
    starts, ends = (ends - sizes)[:len(words) - wide + 1].tolist(), ends[wide - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), BLOCK):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[at:at + BLOCK], ends[at:at + BLOCK])],
                          "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, shingle_words: int = 3, text: str = "text", out: str = "simhash") -> DataFrame:
    """``docs`` with the SimHash of each whole text (null counts as empty) as a signed long."""
    def column(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t or "", shingle_words) for t in texts.to_pylist()], pa.int64())

    return add_columns(docs, text, {out: ("long", column)})


def ring_links(points: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect, within one shard, all points reachable in steps of at most ``max_bits``."""
    points = points.astype(np.uint64)  # bits of a negative number would be counted in its absolute value
    away = np.bitwise_count(points ^ points[0]).astype(np.int16)
    order = np.argsort(away, kind="stable")
    points, away = points[order], away[order]
    free = np.ones(len(points), bool)
    signed, links = points.astype(np.int64).tolist(), []
    for first in range(len(points)):
        if not free[first]:
            continue
        free[first] = False
        reached = [first]
        while reached:
            at = reached.pop()
            low, high = np.searchsorted(away, (away[at] - max_bits, away[at] + max_bits + 1))
            near = low + np.flatnonzero(free[low:high] & (np.bitwise_count(points[low:high] ^ points[at]) <= max_bits))
            free[near] = False
            reached += near.tolist()
            links += [(signed[first], signed[i]) for i in near]
    return links


def _shards(rows: DataFrame, groups: list[int]) -> DataFrame:
    """Every fingerprint once for each further group of bits on which a shard may agree."""
    masks = F.explode(F.array([F.lit(g) for g in groups]))
    return (rows.select("fp", "mask", masks.alias("g"))
            .select("fp", F.col("mask").bitwiseOR(F.col("g")).alias("mask"))
            .withColumn("held", F.col("fp").bitwiseAND(F.col("mask"))))


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column fp) that differ in at most ``max_bits`` (up to 3).

    The links connect whatever pairs within the bound would connect; pairs that add nothing
    to that are left out, so a cloud of near copies yields a few links each, not all pairs.
    """
    if max_bits > 3:
        raise ValueError("four groups of bits find fingerprints that differ in at most 3")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last shard may go on in the next batch
        for batch in batches:
            rows = np.column_stack([batch.column(c).to_numpy() for c in ("mask", "held", "fp")])
            rows = rows if held is None else np.concatenate([held, rows])
            cuts = 1 + np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1))
            held = rows[cuts[-1]:] if len(cuts) else rows
            yield found(rows, [0, *cuts])
        if held is not None:
            yield found(held, [0, len(held)])

    def found(rows: np.ndarray, cuts: list[int]) -> pa.RecordBatch:
        cuts = np.asarray(cuts)
        links = []
        for i in np.flatnonzero(np.diff(cuts) > 1):
            links += ring_links(rows[cuts[i]:cuts[i + 1], 2], max_bits)
        a, b = zip(*links) if links else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    checkpoint_root(prints.sparkSession)
    rows = _shards(prints.select("fp", F.lit(0).cast("long").alias("mask")), LEVELS[0])
    links = None
    for depth, groups in enumerate(LEVELS[1:], 2):
        rows = _shards(rows, groups)
        crowded = (rows.groupBy("mask", "held").count().where(F.col("count") > SHARD_LIMIT)
                   .select("mask", "held").checkpoint())
        last = depth == len(LEVELS) or crowded.isEmpty()
        quiet = rows if last else rows.join(crowded, ["mask", "held"], "left_anti")
        near = (quiet.repartition("mask", "held").sortWithinPartitions("mask", "held")
                .select("mask", "held", "fp").mapInArrow(search, "a long, b long"))
        links = near if links is None else links.union(near)
        if last:
            return links.distinct()
        rows = rows.join(crowded, ["mask", "held"], "left_semi").select("fp", "mask").distinct().checkpoint()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, simhash, component_id) of every row of ``docs`` (columns doc_id, text).

    Documents are linked when their fingerprints differ in at most ``max_bits``;
    ``component_id`` is the smallest doc_id reachable over links. Texts without words have
    fingerprint 0 and are linked like others. Equal fingerprints are compared once, so the
    size of a group of copies does not matter. Repeated rows stay repeated, and other columns
    are left out.
    """
    checkpoint_root(docs.sparkSession)
    marked = add_fingerprints(docs.select("doc_id", "text"), shingle_words).select("doc_id", "simhash").checkpoint()
    prints = (marked.groupBy(F.col("simhash").alias("fp")).agg(F.min("doc_id").alias("first"), F.count("*").alias("held"))
              .checkpoint())
    roots = component_roots(fingerprint_links(prints.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    linked = prints.join(roots, "fp", "left").select("fp", "first", "held", F.coalesce("root", "fp").alias("root"))
    lowest = linked.groupBy("root").agg(F.min("first").alias("component_id"), F.count("*").alias("prints"))
    rows = marked.count()  # no fewer than fingerprints
    everywhere = join_per_key(linked, lowest, "root", "prints", rows).select(F.col("fp").alias("simhash"), "component_id", "held")
    return join_per_key(marked, everywhere, "simhash", "held", rows).select("doc_id", "simhash", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents with the smallest doc_id of each group, with their own columns; rows without an id all stay."""
    goes = near_duplicates(docs, shingle_words, max_bits).where("doc_id != component_id").select("doc_id")
    return docs.join(goes, "doc_id", "left_anti").select(docs.columns)


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """Near-duplicate groups with the fingerprint in hexadecimal."""
    return near_duplicates(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")
