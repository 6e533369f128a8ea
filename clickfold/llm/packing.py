"""Packing of documents into training sequences of several context sizes.

Every document is tokenized, closed with an end token and routed by length: whole windows
of the largest context stand alone, and what is left over goes to the tier of the smallest
context that holds it. Tiers are packed from the longest down. A window's gap is filled
with the longest pieces of shorter tiers that fit, and the last of it by cutting one, so
sequences come out full. The few pieces that remain at the end of a partition are cut to
powers of two. Sequences of a tier are dealt into steps with the same number of tokens.

Each partition is packed on its own, in one pass and without a shuffle: at most a few
thousand short pieces wait in memory, and a rerun task replaces its own sequences whole. The packed
pieces are then stored, and steps count on from partition to partition.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from clickfold.llm.batches import slices
from clickfold.llm.tokens import WORDS, MergeAutomaton, automaton, read_vocabulary
from clickfold.session import fresh_dir

CONTEXTS = (2048, 1024, 512, 256)
STEP_TOKENS = 1 << 19
END_ID = 1
WAITING = 4096


@lru_cache(maxsize=2)
def fast_encoder(vocabulary: str) -> tiktoken.Encoding:
    """The vocabulary's encoder in compiled form; its ids are those of the merge automaton."""
    known = MergeAutomaton(vocabulary)
    ranks = {label: i for i, label in enumerate(known.labels) if i not in known.special.values()}
    return tiktoken.Encoding("packing", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=known.special)


def token_ids(vocabulary: str, text: str) -> np.ndarray:
    try:
        return fast_encoder(vocabulary).encode_to_numpy(text, allowed_special="all").astype("<u4")
    except ValueError:  # the compiled splitter gives up on endless runs of white space
        return automaton(vocabulary).encode(text).astype("<u4")


class Packer:
    """Places pieces of one partition.

    A document is (id, number of tokens, held ids, how many ids come before those); a piece
    is (length, number, document, start).
    """

    def __init__(self, contexts: tuple[int, ...], first_id: int):
        self.contexts = sorted(contexts)
        self.next_sequence = first_id
        self.sequences: dict[int, int] = {}  # context -> sequences so far
        self.pool: list[tuple] = []
        self.numbered = 0

    def _sequence(self, context: int, pieces: list[tuple]) -> Iterator[tuple]:
        number = self.sequences.get(context, 0)
        self.sequences[context] = number + 1
        offset = 0
        for length, _, document, start in pieces:
            yield document, start, length, self.next_sequence, offset, context, number
            offset += length
        self.next_sequence += 1

    def _wait(self, length: int, document, start: int) -> None:
        self.numbered += 1
        insort(self.pool, (length, self.numbered, document, start))

    def add(self, document, length: int) -> Iterator[tuple]:
        """Takes in a document; gives the pieces that have found their place."""
        longest, start = self.contexts[-1], 0
        while length - start >= longest:
            yield from self._sequence(longest, [(longest, 0, document, start)])
            start += longest
        if length > start:
            key, total, ids, _ = document
            self._wait(length - start, (key, total, ids[start:].copy(), start), start)
        if len(self.pool) >= WAITING:
            yield from self.fill(self.contexts[-1])

    def _fit(self, gap: int) -> tuple:
        """The longest waiting piece that fits the gap, or else the head of the next longer one."""
        at = bisect_right(self.pool, (gap, float("inf")))
        if at:
            return self.pool.pop(at - 1)
        length, number, document, start = self.pool.pop(0)
        self._wait(length - gap, document, start + gap)
        return gap, number, document, start

    def fill(self, keep: int) -> Iterator[tuple]:
        """Packs waiting pieces, tier by tier, until fewer than ``keep`` tokens wait."""
        waiting = sum(p[0] for p in self.pool)
        while waiting >= max(keep, 1):
            longest = self.pool[-1][0]
            context = next(c for c in self.contexts if c >= longest)
            if context > waiting:
                context = 1 << (waiting.bit_length() - 1)
            pieces, gap = [], context
            while gap:
                pieces.append(self._fit(gap))
                gap -= pieces[-1][0]
            waiting -= context
            yield from self._sequence(context, pieces)


PIECES = [("start", "long"), ("length", "long"), ("tokens", "binary"), ("doc_tokens", "long"),
          ("sequence_id", "long"), ("offset", "long"), ("context", "int"), ("tier_number", "long")]
PARTITION_BITS = 33


def balance_steps(packed: DataFrame, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """``packed`` pieces with a ``step_id`` in place of their ``tier_number``.

    The sequences of one step have equal contexts and together ``step_tokens`` tokens. Only the last
    step of each context may hold fewer. The pieces are stored first, so that they are packed once.
    """
    spark = packed.sparkSession
    path = fresh_dir(spark, "packed")
    packed.withColumn("part", F.shiftright("sequence_id", PARTITION_BITS)).write.parquet(path)
    pieces = spark.read.parquet(path)
    before = Window.partitionBy("context").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = (pieces.groupBy("part", "context").agg((F.max("tier_number") + 1).alias("sequences"))
             .select("part", "context", F.coalesce(F.sum("sequences").over(before), F.lit(0)).alias("first")))
    step = F.floor((F.col("first") + F.col("tier_number")) * F.col("context") / step_tokens)
    # The low bits tell the steps of different contexts apart.
    return (pieces.join(first, ["part", "context"]).withColumn("step_id", step * 64 + F.log2("context").cast("long"))
            .select(*[c for c in packed.columns if c != "tier_number"], "step_id"))


def pack_documents(docs: DataFrame, vocabulary_path: str, doc_id: str = "doc_id", text: str = "text",
                   contexts: tuple[int, ...] = CONTEXTS, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    ``tokens`` holds the piece's ids as little-endian unsigned 32-bit numbers. Sequences are
    as long as their ``context``, or a smaller power of two at the end of a partition. A null
    or empty text is one end token. Repeated rows are packed once each. ``contexts`` are
    powers of two. Columns other than the id and the text are left out. ``tier_number`` counts the
    sequences of equal context in a partition; :func:`balance_steps` makes training steps of them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    schema = StructType([docs.schema[doc_id]] + [StructField(n, _parse_datatype_string(t)) for n, t in PIECES])
    names = schema.names
    kinds = [pa.int32() if t == "int" else pa.binary() if t == "binary" else pa.int64() for _, t in PIECES]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(contexts, TaskContext.get().partitionId() << PARTITION_BITS)
        id_type = None

        def rows(placed) -> pa.RecordBatch:
            out = [[] for _ in names]
            for (key, total, ids, before), start, length, *rest in placed:
                values = key, start, length, ids[start - before:start - before + length].tobytes(), total, *rest
                for column, value in zip(out, values):
                    column.append(value)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, [id_type, *kinds])], names=names)

        for batch in batches:
            for part in slices(batch, 2 << 20):
                id_type = part.column(doc_id).type
                placed = []
                for key, whole in zip(part.column(doc_id).to_pylist(), part.column(text).to_pylist()):
                    ids = np.append(token_ids(shared.value, whole or ""), np.uint32(end_id)).astype("<u4")
                    placed += packer.add((key, len(ids), ids, 0), len(ids))
                yield rows(placed)
        if id_type is not None:
            yield rows(packer.fill(0))

    return docs.select(doc_id, text).mapInArrow(run, schema)


def piece_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    return balance_steps(pack_documents(docs, vocabulary_path).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "context", "tier_number"))
