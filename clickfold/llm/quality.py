"""Quality verdicts from how far a document's histograms lie from its language's.

Every text gets a histogram of character classes and one of common words. A document is kept when
both are near the reference of its own language, by Jensen-Shannon distance. Short texts have
noisy histograms, so a histogram counts only from a minimum size on. Plain counts (length,
repeated word runs) reject what no histogram is needed for, and decide alone where a document's
language has no reference. References are fixed, so a verdict depends on nothing but the document.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.llm.batches import add_columns, unused_name

#: The most common words of each language, in order.
COMMON_WORDS = {
    "en": "the of and to in a is that it for on are as with was by this be at or from have not",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an",
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se il",
    "es": "de la que el en y los se del las un por con no una su para es al lo como más o",
}
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED = 0.5
MIN_CHARS, MIN_COMMON = 200, 120          # sizes from which the histograms count
MAX_CHAR_DISTANCE, MAX_WORD_DISTANCE = 0.25, 0.31
#: By Zipf's law the n-th word of a language makes up about this share divided by n.
FIRST_WORD_SHARE = 0.06
#: Shares of lower-case letters, capitals, digits, white space, punctuation within a sentence and at its end,
#: symbols, letters beyond ASCII and control characters in plain prose of a Latin script.
CHAR_SHARES = (0.75, 0.025, 0.005, 0.165, 0.025, 0.005, 0.001, 0.024, 0)

_WORDS = list(dict.fromkeys(w for words in COMMON_WORDS.values() for w in words.split()))
_SPELLED = [(i, (w + end).encode()) for i, w in enumerate(_WORDS) for end in ("", ",", ".")]


def _byte_classes() -> np.ndarray:
    """The class of each byte; bytes inside a character share the last, unused class."""
    groups = [range(97, 123), range(65, 91), range(48, 58), [9, 10, 11, 12, 13, 32], b".,;:'\"()-", b"!?",
              SYMBOLS.encode(), range(192, 256)]
    classes = np.full(256, len(groups), np.int64)
    for i, group in enumerate(groups):
        classes[list(group)] = i
    classes[128:192] = len(groups) + 1
    return classes


_CLASSES = _byte_classes()
_N_CLASSES = 9


def word_reference(lang: str) -> np.ndarray:
    """Expected histogram of common words in one language, all other words last."""
    shares = np.zeros(len(_WORDS) + 1)
    for rank, word in enumerate(COMMON_WORDS[lang].split(), 1):
        shares[_WORDS.index(word)] = FIRST_WORD_SHARE / rank
    shares[-1] = 1 - shares.sum()
    return shares


def histograms(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Counts of character classes, and of common words with all other words last."""
    chars = np.bincount(_CLASSES, np.bincount(np.frombuffer(data, np.uint8), minlength=256))[:_N_CLASSES]
    found = Counter(data.lower().split())
    words = np.zeros(len(_WORDS) + 1)
    for i, spelled in _SPELLED:
        if spelled in found:
            words[i] += found[spelled]
    words[-1] = found.total() - words.sum()
    return chars, words


def distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance (0 to 1) of two histograms with at least one count."""
    p, q = p / p.sum(), q / q.sum()
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        gap = np.nansum(p * np.log2(p / m)) + np.nansum(q * np.log2(q / m))
    return float(np.sqrt(max(gap, 0) / 2))


def repeated_words(words: list[bytes]) -> int:
    """How many words stand in a three-word window that the text holds twice or more."""
    n = len(words)
    if n < 4:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, n)
    pairs = ids[:-1] * len(known) + ids[1:]
    if len(known) > 2_000_000:  # a window's number would not fit 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(known) + ids[2:]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    start = np.isin(windows, twice)
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[shift:n - 2 + shift] |= start
    return int(covered.sum())


_CHARS = np.array(CHAR_SHARES)
_REFERENCES = [word_reference(lang) for lang in COMMON_WORDS]

MEASURES = {"n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
            "n_repeat_words": pa.int64(), "base_failed": pa.bool_(), "char_distance": pa.float64(),
            "word_distances": pa.list_(pa.float64())}
_MEASURE_TYPE = ("struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long, "
                 "base_failed: boolean, char_distance: double, word_distances: array<double>>")


def measure(text: str) -> tuple:
    """The values of ``MEASURES`` for one text; a histogram of too few counts has distance 0 from all."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or repeated > MAX_REPEATED * len(words)
    chars, common = histograms(data)
    char_distance = distance(chars, _CHARS) if len(text) >= MIN_CHARS else 0.0
    word_distances = [distance(common, r) if len(words) >= MIN_COMMON else 0.0 for r in _REFERENCES]
    return (len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, failed, char_distance, word_distances)


def assess(docs: DataFrame, out: str = "quality") -> DataFrame:
    """``docs`` (columns text, lang) with a struct of counts, distances and the verdict ``kept``.

    Documents stay where they are; nothing is shuffled. A null text counts as empty and is not kept.
    Where a document has no language, or one without a list of common words, the plain
    counts decide alone and the distances are null. An own column called ``out`` is replaced.
    """
    def column(texts: pa.Array) -> pa.Array:
        rows = [measure(t or "") for t in texts.to_pylist()]
        columns = zip(*rows) if rows else [()] * len(MEASURES)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, MEASURES.values())], list(MEASURES))

    measured = add_columns(docs, "text", {out: (_MEASURE_TYPE, column)})
    place = F.array_position(F.array(*map(F.lit, COMMON_WORDS)), F.col("lang"))
    char_distance = F.when(place > 0, F.col(out)["char_distance"])
    word_distance = F.when(place > 0, F.get(F.col(out)["word_distances"], (place - 1).cast("int")))
    far = F.coalesce((char_distance > MAX_CHAR_DISTANCE) | (word_distance > MAX_WORD_DISTANCE), F.lit(False))
    counts = [F.col(out)[name].alias(name) for name in list(MEASURES)[:-2]]
    return measured.withColumn(out, F.struct(*counts, char_distance.alias("char_distance"), word_distance.alias("word_distance"),
                                             (~F.col(out)["base_failed"] & ~far).alias("kept")))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents whose verdict is to keep them, with their own columns."""
    verdict = unused_name(docs, "quality")
    return assess(docs, verdict).where(F.col(verdict)["kept"]).drop(verdict)


def verdicts(docs: DataFrame) -> DataFrame:
    """Counts and verdict of each document."""
    return assess(docs.select("doc_id", "text", "lang")).select("doc_id", "quality.*")
