"""Customer value ratios as column expressions; a ratio with a zero denominator is 0."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def avg_order_value(revenue: Column, orders: Column) -> Column:
    return ratio(revenue, orders)


def purchase_frequency(orders: Column, customers: Column) -> Column:
    return ratio(orders, customers)


def customer_lifespan(year_orders: Column, customers: Column, factor: int = 20) -> Column:
    """Orders of the earliest year scaled by ``factor``, per customer."""
    return ratio(year_orders * F.lit(factor), customers)


def lifetime_value(aov: Column, frequency: Column, lifespan: Column) -> Column:
    return aov * frequency * lifespan


def conversion_rate(checkouts: Column, events: Column) -> Column:
    return ratio(checkouts, events)
