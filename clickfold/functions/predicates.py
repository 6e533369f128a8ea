"""Segment rule tests as column predicates, for filtering a fact by one segment.

Comparisons are exact and case-sensitive; only the gender parameter is lower-cased
(the fact keeps the product gender as stored). An empty brand or category list
means no restriction. Every test is NULL, and so fails, on a NULL fact value.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def gender_is(gender: str) -> Column:
    return F.col("gender") == F.lit(gender.lower())


def brand_in(brands: list[str]) -> Column:
    return F.col("brand_name").isin(list(brands)) if brands else F.lit(True)


def category_in(categories: list[str]) -> Column:
    return F.col("category").isin(list(categories)) if categories else F.lit(True)


def price_between(low, high) -> Column:
    """Inclusive price range."""
    return F.col("price").between(F.lit(Decimal(str(low))), F.lit(Decimal(str(high))))


def start_of_next_day(day: dt.date) -> dt.datetime:
    """The first instant (UTC) whose date is after ``day``."""
    after = day + dt.timedelta(days=1)
    return dt.datetime(after.year, after.month, after.day, tzinfo=dt.timezone.utc)


def interacted_after(day: dt.date) -> Column:
    """Events strictly after ``day``; also stated on the event time so the Parquet reader can skip."""
    return (F.col("root_tstamp") >= F.lit(start_of_next_day(day))) & (F.col("interaction_date") > F.lit(day))


def is_checkout() -> Column:
    return F.col("action") == "checkout"
