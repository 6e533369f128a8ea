"""Removal of long byte strings that occur more than once, by prefix-free parsing.

A rolling hash triggers phrases: in the middle part of every window (a string of the length that
counts as a repeat) the smallest hash is the trigger, and the bytes around it are the window's
phrase. Equal windows have equal phrases, wherever they stand. Neighbouring windows with one
trigger form a run, and runs whose phrase occurs once hold no repeat. Of the others, runs that
recur as a whole are settled at once. Where equal phrases stand in different surroundings, at the
ends of shared passages, runs are split into blocks, and those blocks that stay open into single
windows. A full suffix order would rank every byte of the corpus; since strings need only be told
equal or not up to the window's length, hashes of phrases and windows stand in for ranks, and no
group is ever sorted or gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfold.llm.batches import add_columns, slices
from clickfold.session import checkpoint_root

WINDOW = 400
GRAM = 8        # bytes that the rolling hash covers
BLOCK = 16      # windows in a block, when open runs are split
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_PLACE = np.uint64(0xFFFFFFFF)
_SPANS = {"phrase": "long", "content": "long", "key": "long", "start": "int", "size": "int", "times": "int"}


@lru_cache(maxsize=8)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


class Hashes:
    """Hashes of any part of some bytes (at least ``GRAM`` of them), from running sums over their grams."""

    def __init__(self, data: np.ndarray):
        n = len(data) - GRAM + 1
        grams = np.ndarray(n, "<u8", data, strides=(1,)) * np.uint64(0xBF58476D1CE4E5B9)
        grams ^= grams >> np.uint64(32)
        grams *= np.uint64(0x94D049BB133111EB)
        self.grams = grams ^ (grams >> np.uint64(29))
        self.room = 1 << n.bit_length()
        self.sums = []
        for base in _BASES:
            sums = np.zeros(n + 1, np.uint64)
            np.cumsum(self.grams * _powers(base, self.room)[:n], out=sums[1:])
            self.sums.append(sums)

    def of(self, start: np.ndarray, end: np.ndarray, which: int) -> np.ndarray:
        undo = _powers(pow(_BASES[which], -1, 1 << 64), self.room)
        value = (self.sums[which][end - GRAM + 1] - self.sums[which][start]) * undo[start]
        return (value ^ (value >> np.uint64(31))).view(np.int64)


def _margin(window: int) -> int:
    """Bytes of a phrase on either side of its trigger."""
    return 3 * window // 10


def triggers(grams: np.ndarray, window: int) -> np.ndarray:
    """Where each window's trigger stands; of equal hashes the first counts."""
    margin = _margin(window)
    middle, width = window - 2 * margin - GRAM + 1, 1
    least = grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64)
    while 2 * width <= middle:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = middle - width
    least = np.minimum(least[:len(least) - rest], least[rest:])
    return (least[margin:margin + len(grams) + GRAM - window] & _PLACE).astype(np.int64)


def runs(data: np.ndarray, ends: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(phrase, content, text, first window, windows) of each run in texts that stand one after the other."""
    if len(data) < window:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    hashes = Hashes(data)
    trigger = triggers(hashes.grams, window)
    new = np.ones(len(trigger), bool)
    new[1:] = trigger[1:] != trigger[:-1]
    begins = np.append(0, ends[:-1])
    for edge in begins, np.maximum(ends - window + 1, begins):  # no run goes on past a text's last window
        new[edge[edge < len(new)]] = True
    start = np.flatnonzero(new)
    size = np.diff(start, append=len(new))
    text = np.searchsorted(ends, start, side="right")
    inside = start + window <= ends[text]
    start, size, text = start[inside], size[inside], text[inside]
    phrase = trigger[start] - _margin(window)
    return (hashes.of(phrase, phrase + 2 * _margin(window) + GRAM, 0),
            hashes.of(start, start + size - 1 + window, 1), text, start, size)


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 of all texts in a row, and where each ends."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]], ends[1:] - ends[0]


def _spans(*columns: np.ndarray) -> pa.RecordBatch:
    kinds = [pa.int64() if kind == "long" else pa.int32() for kind in _SPANS.values()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=list(_SPANS))


_SPAN_TYPES = ", ".join(f"{name} {kind}" for name, kind in _SPANS.items())


def _key() -> Column:
    """Tells rows apart; only rows that repeat both id and text share it."""
    return F.xxhash64("doc_id", "text")


def _parse(docs: DataFrame, window: int) -> DataFrame:
    """Runs of all documents. Runs that recur among a few neighbouring documents share a row that counts their
    ``times``; a row with 0 says of a stretch that it is a repeat in any case."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1 << 18):
                if not part.num_rows:
                    continue
                data, ends = _joined(part.column("text"))
                phrase, content, text, start, size = runs(data, ends, window)
                _, at, group, times = np.unique(content ^ phrase * 3, return_index=True, return_inverse=True, return_counts=True)
                again = np.flatnonzero(times[group] > 1)
                apart = (np.diff(again) > 1) | (np.diff(text[again]) > 0)  # runs side by side make one row
                opens, closes = again[np.append(True, apart)[:len(again)]], again[np.append(apart, True)[:len(again)]]
                rows = np.concatenate([at, opens])
                sizes = np.concatenate([size[at], start[closes] + size[closes] - start[opens]])
                times = np.concatenate([times, np.zeros(len(opens), np.int64)])
                begins = np.append(0, ends[:-1])[text[rows]]
                yield _spans(phrase[rows], content[rows], part.column("key").to_numpy()[text[rows]], start[rows] - begins, sizes, times)

    return docs.select(_key().alias("key"), "text").mapInArrow(parse, _SPAN_TYPES)


def _packed(docs: DataFrame) -> DataFrame:
    """Documents with compressed texts, for joins that must move them."""
    def pack(texts: pa.Array) -> pa.Array:
        return pa.array([pa.compress((t or "").encode("utf-8", "replace"), "zstd", asbytes=True) if t else b"" for t in texts.to_pylist()], pa.binary())

    keyed = docs.select("doc_id", "text", _key().alias("key"), F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"))
    return add_columns(keyed, "text", {"packed": ("binary", pack)}).drop("text")


def _unpack(packed: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, size, "zstd", asbytes=True) if size else b"", np.uint8)


def _with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """The packed texts that hold any of the spans (key, start, size), with these."""
    grouped = spans.groupBy("key").agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    return texts.select("key", "packed", "n_bytes").join(grouped, "key")


def _split(texts: DataFrame, window: int, step: int) -> DataFrame:
    """The spans of the texts in blocks of up to ``step`` windows. A block's phrase is what all windows share
    that stand so far from their trigger."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1 << 20):
                for row in part.to_pylist():
                    hashes = Hashes(_unpack(row["packed"], row["n_bytes"]))
                    at = np.concatenate([np.arange(r["start"], r["start"] + r["size"]) for r in row["spans"]])
                    trigger = triggers(hashes.grams, window)[at]
                    block = (trigger - at) // step
                    new = np.ones(len(at), bool)
                    new[1:] = (np.diff(at) != 1) | (np.diff(trigger) != 0) | (np.diff(block) != 0)
                    first = np.flatnonzero(new)
                    start, size, last = at[first], np.diff(first, append=len(at)), (trigger - block * step)[first]
                    yield _spans(hashes.of(last, last - step + 1 + window, 0), hashes.of(start, start + size - 1 + window, 1),
                                 np.full(len(start), row["key"]), start, size, np.ones(len(start), np.int64))

    return texts.mapInArrow(split, _SPAN_TYPES)


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(key, start, size): runs of windows of ``window`` bytes that occur elsewhere too, by document key."""
    checkpoint_root(docs.sparkSession)
    found = _runs_known_elsewhere(docs, window)
    contents = _contents(found).checkpoint()
    texts = _with_spans(_packed(docs), _open_spans(contents)).checkpoint()  # few of all texts; they serve twice
    blocks = _split(texts, window, BLOCK).checkpoint()
    block_contents = _contents(blocks).checkpoint()
    singles = _split(_with_spans(texts, _open_spans(block_contents)), window, 1).checkpoint()
    return (found.where("times = 0").select("key", "start", "size")
            .union(_whole_repeats(found, contents))
            .union(_whole_repeats(blocks, block_contents))
            .union(_whole_repeats(singles, _contents(singles))).checkpoint())


def _runs_known_elsewhere(docs: DataFrame, window: int) -> DataFrame:
    """The runs whose phrase occurs at least twice."""
    parsed = _parse(docs, window)
    again = parsed.where("times > 0").groupBy("phrase").agg(F.sum("times").alias("n")).where("n > 1").select("phrase")
    return parsed.join(again, "phrase", "left_semi").checkpoint()


def _contents(spans: DataFrame) -> DataFrame:
    """How often each span's bytes occur, with one place of them."""
    return spans.where("times > 0").groupBy("phrase", "content", "size").agg(
        F.sum("times").alias("n"), F.min(F.struct("key", "start")).alias("one"))


def _whole_repeats(spans: DataFrame, contents: DataFrame) -> DataFrame:
    """The places of spans that recur as a whole."""
    return (spans.where("times > 0").join(contents.where("n > 1"), ["phrase", "content", "size"], "left_semi")
            .select("key", "start", "size"))


def _open_spans(contents: DataFrame) -> DataFrame:
    """Spans that share their phrase, but not all around it, with others."""
    mixed = (contents.groupBy("phrase").agg(F.count("*").alias("kinds"), F.min("n").alias("least"))
             .where("kinds > 1 and least = 1").select("phrase"))
    return contents.join(mixed, "phrase", "left_semi").select("one.key", "one.start", "size")


def cut_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each row: ``kept`` is the text's UTF-8 without repeated bytes.

    A byte goes if some string of ``window`` bytes around it also starts elsewhere, in any
    document or the same one. Null texts are empty; texts shorter than the window stay whole.
    Rows that repeat an id and a text are copies like any others.
    """
    spans = repeated_windows(docs, window).groupBy("key").agg(F.collect_list(F.struct("start", "size")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1 << 20):
                rows = []
                for row in part.to_pylist():
                    data = _unpack(row["packed"], row["n_bytes"])
                    edge = np.zeros(len(data) + 1, np.int64)
                    for r in row["runs"] or ():
                        edge[r["start"]] += 1
                        edge[r["start"] + r["size"] + window - 1] -= 1
                    gone = np.cumsum(edge)[:-1] > 0
                    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                    rows.append((row["doc_id"], len(data), int(gone.sum()), spans, data[~gone].tobytes()))
                columns = zip(*rows) if rows else [()] * 5
                kinds = [part.column("doc_id").type, pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (_packed(docs).join(spans, "key", "left").select("doc_id", "packed", "n_bytes", "runs")
            .mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"))


def repeat_report(docs: DataFrame) -> DataFrame:
    """How much of each document repeats text from elsewhere, and a digest of what is left."""
    return cut_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
