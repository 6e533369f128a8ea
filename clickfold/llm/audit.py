"""How filters interact: what each one removes, for every order in which they can run.

Each document is reduced to a mask of the filters it fails, and documents with equal masks are
counted together. A recursive query then grows every order of filters from its prefixes: it
extends a prefix by each unused letter and carries the bits applied so far, which is all that
is needed to tell what a step does to the documents behind a mask.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickfold.session import checkpoint_root

FILTERS = "ABCDE"
MIN_WORDS = 50
WHITE_SPACE = r"[\x20\x09-\x0D]+"

# One row for each filter, prefix of an order that ends in it, and mask of failed filters.
STEPS = """
WITH RECURSIVE letters AS (
    SELECT substr('{filters}', id + 1, 1) AS letter, shiftleft(1, id) AS bit
    FROM (SELECT CAST(id AS INT) AS id FROM range({count}))
), prefixes(prefix, before, applied, bit, mask) AS (
    SELECT '', 0, 0, 0, CAST(id AS INT) FROM range({masks})
    UNION ALL
    SELECT concat(prefix, l.letter), applied, applied | l.bit, l.bit, mask
    FROM prefixes JOIN letters l ON applied & l.bit = 0
)
SELECT prefix, bit, mask,
       mask & applied = 0 AS kept,
       mask & bit != 0 AND mask & before = 0 AS removed,
       mask & bit != 0 AND mask & before != 0 AS redundant
FROM prefixes WHERE prefix != ''
"""


def _bit(letter: str, fails: Column) -> Column:
    return F.when(fails, F.lit(1 << FILTERS.index(letter))).otherwise(F.lit(0))


def text_failures(text: str = "text") -> Column:
    """Bits of the filters that a text fails on its own: A to D."""
    held = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(held, WHITE_SPACE), "")
    capitals = F.regexp_count(held, F.lit("[A-Z]"))
    return (_bit("A", F.size(words) < MIN_WORDS)
            + _bit("B", 100 * F.size(F.array_distinct(words)) < 65 * F.size(words))
            + _bit("C", 100 * capitals > 5 * F.char_length(held))
            + _bit("D", held.rlike("[#$%&*|]")))


def filter_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by ``part`` (their source) and ``mask`` (bits of the filters they fail).

    ``docs`` has doc_id, text and source; ``labels`` has doc_id, quality and toxic. A fails texts
    under 50 words, B those of which less than 65 % are distinct words, C those with over 5 %
    capitals, D those with one of ``#$%&*|``, and E copies of a text under a smaller doc_id. A
    null text is empty and a null source is ''. Of rows that repeat an id and a text, all but one
    count as copies; rows without an id are copies whenever another row has their text. Labels
    that repeat an id count once, as good or toxic if any of them says so. Returns part, mask,
    documents, good and toxic.
    """
    checkpoint_root(docs.sparkSession)
    marks = (labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic")))
    held = F.coalesce("text", F.lit(""))
    rows = (docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text_failures().alias("mask"),
                        F.struct(F.xxhash64(held).alias("a"), F.md5(held).alias("b")).alias("name"))
            .join(marks, "doc_id", "left")
            .select(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "part", "mask",
                             F.coalesce(F.col("quality") == 1, F.lit(False)).alias("good"),
                             F.coalesce(F.col("toxic") == 1, F.lit(False)).alias("toxic")).alias("row"), "name")
            .checkpoint())
    # All rows count as copies, then the first of each text moves from the copies to the others.
    copy = F.lit(1 << FILTERS.index("E"))
    moved = F.inline(F.array(*[F.struct(e.alias("e"), F.lit(n).alias("n")) for e, n in ((copy, -1), (F.lit(0), 1))]))
    moves = (rows.select("row.*", copy.alias("e"), F.lit(1).alias("n"))
             .union(rows.groupBy("name").agg(F.min("row").alias("row")).select("row.*", moved)))
    count = {"documents": F.col("n"), "good": F.when(F.col("good"), F.col("n")).otherwise(0),
             "toxic": F.when(F.col("toxic"), F.col("n")).otherwise(0)}
    return (moves.groupBy("part", (F.col("mask") + F.col("e")).alias("mask"))
            .agg(*[F.sum(n).alias(name) for name, n in count.items()]).where("documents > 0"))


def audit_orders(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every step of every order of ``filters`` does to the documents counted in ``cells``.

    ``cells`` has part, mask (bit i: fails filter i), documents, good and toxic. Returns for each
    part, order and step: the documents kept after it, those it removes, those that fail its filter
    but went earlier (``redundant``) or fail nothing else (``unique_fails``), good and toxic ones
    that it removes, and ``shapley``, what its filter removes summed over all orders. A part
    has all its steps, with zeros where nothing happens; without cells there are no rows.
    """
    spark = cells.sparkSession
    checkpoint_root(spark)
    steps = spark.sql(STEPS.format(filters=filters, count=len(filters), masks=1 << len(filters))).checkpoint()

    def total(column: str, when: str) -> Column:
        return F.sum(F.when(F.expr(when), F.col(column)).otherwise(0))

    levels = (cells.join(F.broadcast(steps), "mask").groupBy("part", "prefix")
              .agg(total("documents", "kept").alias("kept"), total("documents", "removed").alias("removed"),
                   total("documents", "redundant").alias("redundant"), total("documents", "mask = bit").alias("unique_fails"),
                   total("good", "removed").alias("good_lost"), total("toxic", "removed").alias("toxic_lost")))
    orders = (steps.where(F.length("prefix") == len(filters)).select(F.col("prefix").alias("filter_order")).distinct()
              .select("filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))
              .withColumn("prefix", F.expr("substr(filter_order, 1, step)")))
    everywhere = Window.partitionBy("part", F.substring("prefix", -1, 1))
    return (levels.join(F.broadcast(orders), "prefix")
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                    "toxic_lost", F.sum("removed").over(everywhere).alias("shapley")))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every order of the five text filters, step by step, for each source of documents."""
    return audit_orders(filter_cells(docs, labels))
