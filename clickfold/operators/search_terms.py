"""Word frequencies of shop search texts: the word cloud as a table.

Texts are lower-cased with Unicode rules and split into maximal runs of letters,
combining marks and decimal digits, so Vietnamese words keep their diacritics and
emoji or punctuation never form words. Words are counted with a map-side partial
aggregation, so a very common word is combined within each task before the
shuffle; the top k is taken with Spark's bounded top-k operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"

# Common English function words left out of the word cloud.
DEFAULT_STOP_WORDS = frozenset("""
a about above after again against all am an and any are as at be because been before being below
between both but by can could did do does doing down during each few for from further had has have
having he her here hers herself him himself his how i if in into is it its itself just me more most
my myself no nor not now of off on once only or other our ours ourselves out over own same she should
so some such than that the their theirs them themselves then there these they this those through to
too under until up very was we were what when where which while who whom why will with you your yours
yourself yourselves
""".split())

DEFAULT_TOP_K = 20


def search_words(texts: DataFrame, column: str = "search_text") -> DataFrame:
    """One row per word occurrence of the text column."""
    words = F.regexp_extract_all(F.lower(F.col(column)), F.lit(WORD_PATTERN), 0)
    return texts.where(F.col(column).isNotNull()).select(F.explode(words).alias("word"))


def search_term_counts(texts: DataFrame, stop_words=DEFAULT_STOP_WORDS, k: int = DEFAULT_TOP_K,
                       column: str = "search_text") -> DataFrame:
    """The k most frequent words (ties by word, code point order) with their counts."""
    words = search_words(texts, column)
    if stop_words:
        words = words.where(~F.col("word").isin(sorted(stop_words)))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.orderBy(F.col("occurrences").desc(), F.col("word").asc()).limit(k)
