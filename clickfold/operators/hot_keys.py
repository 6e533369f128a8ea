"""Joins on keys that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.session import checkpoint_root

#: Rows of one key that a single task joins without trouble.
TASK_ROWS = 200_000
#: Fewer keys than this can each hold one in so many rows.
SHARE = 1000


def join_per_key(rows: DataFrame, facts: DataFrame, key: str | list[str], held: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``facts``, which has one row per ``key`` and, in ``held``, how many rows it meets.

    A plain shuffle join sends all rows of a key to one task. Here the few hot keys are joined
    where their rows lie, by a broadcast of fewer than ``SHARE`` facts, and only the rest is shuffled.
    ``total`` is the number of rows or more. ``held`` is left out of the result; null keys join nothing.
    """
    if total <= TASK_ROWS:
        return rows.join(facts.drop(held), key)
    checkpoint_root(facts.sparkSession)
    facts = facts.checkpoint()
    is_hot = F.col(held) > max(TASK_ROWS, total // SHARE)
    hot, cold = facts.where(is_hot).drop(held), facts.where(~is_hot).drop(held)
    if hot.isEmpty():
        return rows.join(cold, key)
    rest = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return rows.join(F.broadcast(hot), key).unionByName(rest.join(cold, key))
