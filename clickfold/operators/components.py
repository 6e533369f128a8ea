"""Connected components of a link table, in rounds of distributed joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.operators.hot_keys import join_per_key
from clickfold.session import checkpoint_root


def _state(edges: DataFrame) -> tuple:
    """Number of links and a checksum, which stay the same once nothing changes."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) of every node in ``links`` (columns a, b); the root is the smallest node reachable.

    Nodes may be of any type that has an order. Each round hangs the larger neighbours of a node, and
    then its smaller ones, under the smallest neighbour, so chains shorten to about half. Rounds are cut
    by checkpoints in the shared folder. A node with very many links is one row per link
    throughout, joined where the rows lie. Roots are listed too; null ends are ignored.
    """
    checkpoint_root(links.sparkSession)
    edges = (links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct().checkpoint())
    state = _state(edges)
    while True:
        both = edges.union(edges.select("v", "u"))
        larger = F.count_if(F.col("v") > F.col("u")).alias("held")
        lowest = both.groupBy("u").agg(F.min("v").alias("m"), larger).select("u", F.least("u", "m").alias("m"), "held")
        hung = (join_per_key(both.where("v > u"), lowest, "u", "held", state[0])
                .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct().checkpoint())
        under = hung.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("held"))
        edges = (join_per_key(hung, under, "u", "held", state[0])
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
                 .union(under.select("u", "m")).distinct().checkpoint())
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select("v", "v").distinct())
