"""Byte-pair encoding and decoding with a merge automaton.

A byte-pair encoding is accepted exactly when every token may stand after the one before
it, so the encodings of all texts form a regular language. :class:`MergeAutomaton`
builds its automaton one merge at a time. It starts as a single loop that accepts any
bytes. The gadget of merge ``u v -> w`` cuts the ``v`` arc out of the state that ``u``
enters and adds a ``w`` arc wherever a ``u`` arc is left; ``w`` enters the state that ``v``
entered. States are copied lazily: a state's row holds the arcs that have been asked for,
each resolved once from the gadgets that shaped it.

Encoding follows the one accepted path over a pre-split word. Decoding emits the bytes
that label the arcs.
"""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.llm.batches import add_columns

WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_WORDS = 600_000
CACHED_BYTES = 64


def byte_letters() -> dict[str, int]:
    """The printable stand-in of each byte in byte-level vocabularies, with the byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class MergeAutomaton:
    """Encoder and decoder for one byte-level vocabulary (the text of its JSON file)."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        letters = byte_letters()
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in ids.items():
            if token not in self.special:
                self.labels[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.labels[i] = token.encode()
        self.born = [-1] * len(self.labels)      # the merge that made a token; -1 for bytes
        self.parts = [(-1, -1)] * len(self.labels)
        self.cuts: dict[tuple[int, int], int] = {}
        for k, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._add_gadget(k, ids[left], ids[right], ids[left + right])
        self._build_trie(i for t, i in ids.items() if t not in self.special)
        self.rows: dict[int, bool] = {}
        self.words: dict[str, tuple[int, ...]] = {}
        self.find = regex.compile(WORDS).findall
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None

    def _add_gadget(self, k: int, u: int, v: int, w: int) -> None:
        self.cuts[u, v] = k
        self.parts[w] = (u, v)
        self.born[w] = k

    def _build_trie(self, tokens) -> None:
        self.goto: dict[int, int] = {}
        self.ends = [-1]
        for token in tokens:
            node = 0
            for byte in self.labels[token]:
                step = node << 8 | byte
                if step not in self.goto:
                    self.goto[step] = len(self.ends)
                    self.ends.append(-1)
                node = self.goto[step]
            self.ends[node] = token

    def follows(self, before: int, token: int) -> bool:
        """Whether the state entered by ``before`` has an arc ``token``."""
        arc = before << 32 | token
        known = self.rows.get(arc)
        if known is None:
            if len(self.rows) > 2_000_000:
                self.rows.clear()
            known = self.rows[arc] = self._resolve(before, token)
        return known

    def _resolve(self, before: int, token: int) -> bool:
        at = len(self.cuts)  # how many gadgets are in place
        while True:
            if self.cuts.get((before, token), at) < at:
                return False
            if self.born[before] > self.born[token]:
                at, before = self.born[before], self.parts[before][1]
            elif self.born[token] >= 0:
                at, token = self.born[token] + 1, self.parts[token][0]
            else:
                return True

    def word_ids(self, word: bytes) -> tuple[int, ...]:
        """Labels of the accepted path over one pre-split word."""
        n, goto, ends = len(word), self.goto, self.ends
        last = [-1] * (n + 1)  # the arc that ends the accepted path of each prefix
        for start in range(n):
            node, before = 0, last[start]
            for end in range(start, n):
                node = goto.get(node << 8 | word[end], -1)
                if node < 0:
                    break
                token = ends[node]
                if token >= 0 and last[end + 1] < 0 and (start == 0 or self.follows(before, token)):
                    last[end + 1] = token
        path, at = [], n
        while at:
            path.append(last[at])
            at -= len(self.labels[last[at]])
        return tuple(reversed(path))

    def _known(self, word: str) -> tuple[int, ...]:
        found = self.word_ids(word.encode("utf-8", "replace"))
        if len(word) <= CACHED_BYTES:
            if len(self.words) >= CACHED_WORDS:
                self.words.clear()
            self.words[word] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; special tokens written out in it keep their own id."""
        if self.split_special and any(s in text for s in self.special):
            parts = [np.array([self.special[p]], np.int32) if p in self.special else self._plain(p)
                     for p in self.split_special(text) if p]
            return np.concatenate(parts)
        return self._plain(text)

    def _plain(self, text: str) -> np.ndarray:
        words, known, new = self.find(text), self.words.get, self._known
        return np.fromiter(chain.from_iterable([known(w) or new(w) for w in words]), np.int32)

    def decode(self, ids) -> str:
        return b"".join([self.labels[i] for i in ids]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def automaton(vocabulary: str) -> MergeAutomaton:
    """One automaton per vocabulary and process."""
    return MergeAutomaton(vocabulary)


def read_vocabulary(path: str) -> str:
    """The vocabulary file's text; its size is that of the vocabulary, so tasks may carry it."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary_path: str, text: str = "text", out: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in ``out`` (array of int).

    A null text counts as empty and gets no ids. All other columns pass through; a column
    that is already named ``out`` is replaced. Rows are independent, so nothing is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def encode(texts: pa.Array) -> pa.Array:
        encoder = automaton(shared.value)
        ids = [encoder.encode(t or "") for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate(ids) if ids else np.empty(0, np.int32))

    return add_columns(docs, text, {out: ("array<int>", encode)})


def decode_tokens(docs: DataFrame, vocabulary_path: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """``docs`` with the text that the token ids in column ``ids`` spell; null ids spell ''."""
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def decode(lists: pa.Array) -> pa.Array:
        decoder = automaton(shared.value)
        ends = lists.offsets.to_numpy()
        flat = lists.values.to_numpy(zero_copy_only=False)
        return pa.array([decoder.decode(flat[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:])], pa.string())

    return add_columns(docs, ids, {out: ("string", decode)})


def round_trip(spark: SparkSession, docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Digests of each document's ids and of the text they decode to."""
    ids = encode_texts(docs.select("doc_id", "text"), vocabulary_path).drop("text")
    both = decode_tokens(ids, vocabulary_path)
    return both.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
