"""Spelling variants: words of a corpus that differ by one edit, led by the most frequent form.

Words within one edit agree outside some piece of the word, so each word enters one sorted list
for every piece left out. A list is scanned with the rows of a banded edit matrix: words that
share a prefix form a range of the list, their common rows are computed once, and a
range whose shared prefix is already more than one edit away from a word is skipped for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfold.session import checkpoint_root

LETTERS = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
DOMINANCE = 2
#: Letters in one list beyond which its words are dealt by smaller pieces.
LIST_LETTERS = 1 << 20
SLICE_CELLS = 1 << 20


def text_words(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for every run of letters in ``text``, with A to Z in lower case; null texts have none."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(f"({LETTERS})"))).alias("word"))


def count_words(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of the words (one row for each occurrence) that are long and frequent enough."""
    return (words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def list_keys(word: str, pieces: int) -> Column:
    """Keys of the sorted lists a word enters: its length as the shorter and as the longer of a pair,
    and the letters outside each of ``pieces`` pieces."""
    length = F.char_length(word)

    def without_pieces(shorter: Column) -> Column:
        def without(piece: Column) -> Column:
            start, end = F.floor(shorter * piece / pieces), F.floor(shorter * (piece + 1) / pieces)
            rest = F.concat(F.substring(word, F.lit(1), start), F.lit(" "),
                            F.substring(word, end + 1 + length - shorter, length))
            return F.when(start < end, F.xxhash64(shorter, piece, rest))

        return F.transform(F.sequence(F.lit(0), F.lit(pieces - 1)), without)

    return F.array_compact(F.concat(without_pieces(length), without_pieces(length - 1)))


def scan_lists(codes: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows in one list that are one edit apart, each pair once.

    ``codes`` holds one word a row, padded with zeros, sorted within each list; ``lists``
    numbers the lists. All words of all lists move one letter further at a time.
    """
    count, width = codes.shape
    words = np.pad(codes, ((0, 0), (1, 3)))  # column j + 1 holds letter j
    lengths = (codes != 0).sum(axis=1)
    differ = codes[1:] != codes[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), width)  # letters shared with the word before
    shared = np.concatenate([[-1], np.where(lists[1:] == lists[:-1], shared, -1)])

    heads = np.append(np.flatnonzero(shared < 0), count)
    at = np.repeat(np.arange(len(heads) - 1), np.diff(heads))
    low, high, word = heads[at], heads[at + 1], np.arange(count)
    # The band of the edit matrix: the range's prefix against one letter less of the word, as many, one more.
    less, even, more = (np.full(count, n, np.int8) for n in (2, 0, 1))
    left, right = [], []
    for depth in range(width + 1):
        ends = lengths[low] == depth
        gap = lengths[word] - depth
        edits = np.select([gap == -1, gap == 0, gap == 1], [less, even, more], 9)
        found = ends & (edits == 1) & (low > word)
        left.append(word[found])
        right.append(low[found])
        if depth == width:
            break
        low = low + ends  # the word that ended is done; the others of its range go on
        starts = np.append(np.flatnonzero(shared <= depth), count)
        first, last = np.searchsorted(starts, low), np.searchsorted(starts, high)
        # After an ended word, the next one starts a range of its own, as it is longer.
        times = np.maximum(last - first, 0)
        parent = np.repeat(np.arange(len(low)), times)
        place = first[parent] + np.arange(len(parent)) - np.repeat(np.cumsum(times) - times, times)
        low, high, word = starts[place], starts[place + 1], word[parent]
        letter = words[low, depth + 1]
        below = np.minimum(less[parent] + (letter != words[word, depth]), even[parent] + 1)
        level = np.minimum(np.minimum(even[parent] + (letter != words[word, depth + 1]), more[parent] + 1), below + 1)
        above = np.minimum(more[parent] + (letter != words[word, depth + 2]), level + 1)
        # Skip ranges more than one edit away, and those with no later word to pair with.
        live = (np.minimum(np.minimum(below, level), above) <= 1) & (high - 1 > word)
        low, high, word = low[live], high[live], word[live]
        less, even, more = (row[live].astype(np.int8) for row in (below, level, above))
        if not len(low):
            break
    return np.concatenate(left), np.concatenate(right)


def _near_in_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words among rows (list, word, n) sorted by list and word, in slices of whole lists."""
    def near(rows: pa.Table) -> pa.RecordBatch:
        texts = np.array([w.encode("latin-1") for w in rows["word"].to_pylist()])
        codes = texts.view(np.uint8).reshape(len(texts), -1)
        a, b = scan_lists(codes, rows["list"].to_numpy())
        one, other = pa.array(np.concatenate([a, b])), pa.array(np.concatenate([b, a]))
        return pa.RecordBatch.from_arrays(
            [rows["word"].take(one).combine_chunks(), rows["word"].take(other).combine_chunks(),
             rows["n"].take(other).combine_chunks()], names=["word", "near", "near_n"])

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        lists = rows["list"].to_numpy()
        cuts = 1 + np.flatnonzero(lists[1:] != lists[:-1])
        if len(cuts):
            widest = 1 + np.maximum.accumulate(rows["length"].to_numpy())
            start = 0
            for cut, after in zip(cuts, [*cuts[1:], None]):
                if after is None or (after - start) * widest[after - 1] > SLICE_CELLS:
                    yield near(rows.slice(start, cut - start))
                    start = cut
            rows = rows.slice(start)
        held = rows
    if held is not None and held.num_rows:
        yield near(held)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near, near_n) for all words of ``vocabulary`` (word, n) that are one edit apart, both ways.

    One edit is an inserted, deleted or replaced letter. Words must be distinct and made of Latin-1
    letters. A list too long for one task is left, and its words are dealt anew by smaller pieces.
    """
    checkpoint_root(vocabulary.sparkSession)
    rest, pieces, found = vocabulary.select("word", "n"), 2, None
    while True:
        lists = rest.select(F.explode(list_keys("word", pieces)).alias("list"), "word", "n", F.char_length("word").alias("length"))
        sizes = lists.groupBy("list").agg(F.count("*").alias("words"), F.sum("length").alias("letters")).where("words > 1")
        crowded = sizes.where((F.col("letters") > LIST_LETTERS) & (F.lit(pieces) < F.col("letters") / F.col("words"))).select("list").checkpoint()
        last = crowded.isEmpty()
        quiet = lists if last else lists.join(crowded, "list", "left_anti")
        pairs = (quiet.repartition("list").sortWithinPartitions("list", "word")
                 .mapInArrow(_near_in_lists, "word string, near string, near_n long"))
        found = pairs if found is None else found.union(pairs)
        if last:
            return found.distinct()
        rest = lists.join(crowded, "list", "left_semi").select("word", "n").distinct().checkpoint()
        pieces *= 2


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) of every row (word, form): where forms lead in the end. They must not run in circles."""
    checkpoint_root(forms.sparkSession)
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ahead = reached.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                            F.col("further").isNotNull().alias("moved")).checkpoint()
        reached = ahead.drop("moved")
        if ahead.where("moved").isEmpty():
            return reached


def group_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                   dominance: int = DOMINANCE) -> DataFrame:
    """Frequent words with the more usual form that each one is a variant of.

    ``words`` has one row for each occurrence (column word); nulls are left out. A word's form is
    the most frequent word one edit away (ties: the first in code-point order), if it is at
    least ``dominance`` times as frequent. Returns word, form (null: none), root (the last of the
    chain of forms, or the word itself), n (occurrences), n_near (words one edit away) and form_n.
    """
    checkpoint_root(words.sparkSession)
    vocabulary = count_words(words, min_length, min_count).checkpoint()
    best = (near_words(vocabulary).groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")))
    judged = (vocabulary.join(best, "word", "left")
              .select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                      F.when(-F.col("best.rank") >= dominance * F.col("n"), F.col("best")).alias("best"))
              .select("word", "n", "n_near", F.col("best.near").alias("form"), (-F.col("best.rank")).alias("form_n"))
              .checkpoint())
    roots = follow_forms(judged.where("form is not null"))
    return (judged.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Spelling variants among all words of the documents' texts."""
    return group_variants(text_words(docs))
