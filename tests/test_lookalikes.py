"""Customers like a segment's members, found without shuffling pairs of segment and customer."""

import datetime as dt
import re
from decimal import Decimal

from clickfold.operators import lookalikes

RULES = ("segment_id string, gender_key string, min_price decimal(10,2), max_price decimal(10,2), min_date date, "
         "any_brand boolean, brand_names array<string>, any_category boolean, category_names array<string>")
FACT = ("user_id string, brand_name string, category string, gender string, price decimal(10,2), "
        "root_tstamp timestamp, interaction_date date")


def test_candidates_of_odd_rows(spark, monkeypatch):
    day, time = dt.date(2024, 5, 1), dt.datetime(2024, 5, 1, 12)
    rows = [("a", "N", "shoes", "female"), ("a", "N", "shoes", "female"), ("b", "N", "shoes", "male"), ("b", None, "shoes", "male"),
            ("c", None, None, "male"), ("d", "N", "jeans", None), (None, "N", "shoes", "male"), ("e", None, None, "female")]
    fact = spark.createDataFrame([(*r, Decimal(10), time, day) for r in rows], FACT)
    first = dt.date(2024, 1, 1)
    rules = spark.createDataFrame([(s, g, Decimal(0), Decimal(99), first, True, [], True, [])
                                   for s, g in (("women", "female"), ("nobody", "other"), (None, "female"))], RULES)
    expected = {("women", "c", 1, 0.707107), ("women", "b", 2, 0.5),
                # members of a segment without an id cannot be told from others
                (None, "a", 1, 0.707107), (None, "c", 2, 0.707107), (None, "e", 3, 0.707107), (None, "b", 4, 0.5)}
    found = lookalikes.find_lookalikes(fact, rules)
    assert {tuple(r) for r in found.collect()} == expected
    dealt = re.findall(r"hashpartitioning\(([^)]*)\)", found._jdf.queryExecution().executedPlan().toString())
    assert dealt and not any("segment_id" in keys and "user_id" in keys for keys in dealt)
    monkeypatch.setattr(lookalikes, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(lookalikes, "TASK_PAIRS", 1)
    assert {tuple(r) for r in lookalikes.find_lookalikes(fact, rules).collect()} == expected
