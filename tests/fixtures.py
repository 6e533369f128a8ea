"""A hand-built shop history with known answers (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from clickfold.schemas import BRAND, CATEGORY, ENTITY_SCHEMAS, SAVED_SEGMENT

UTC = dt.timezone.utc
VENDOR = "com.threadline"

# id, user, action, brand, category, gender, price, quantity, time (UTC), has location
EVENTS = [
    ("r1", "u1", "view", "Nike", "shoes", "female", "100.00", 1, "2023-03-05 02:00:00", True),
    ("r2", "u1", "add", "Nike", "shoes", "female", "100.00", 2, "2023-03-05 02:05:00", True),
    ("r3", "u1", "checkout", "Nike", "shoes", "female", "100.00", 2, "2023-03-05 18:00:00", True),
    ("r4", "u1", "checkout", "Levi's", "jeans", "female", "50.00", 1, "2023-03-05 18:00:00", True),
    ("r5", "u2", "checkout", "Nike", "shoes", "female", "200.00", 1, "2024-02-29 23:30:00", True),
    ("r6", "u3", "view", "Levi's", "jeans", "female", "50.00", 1, "2024-03-01 05:00:00", True),
    ("r7", "u3", "remove", "Nike", "shoes", "female", "100.00", 1, "2024-03-01 05:10:00", True),
    ("r8", "u4", "checkout", "Nike", "shoes", "female", "100.00", 1, "2022-01-01 12:00:00", True),
    ("r9", "u4", "checkout", "Nike", "shoes", "male", "100.00", 1, "2023-06-01 12:00:00", True),
    ("r10", "u4", "checkout", "Puma", "shoes", "female", "100.00", 1, "2023-06-01 12:00:00", True),
    ("r11", "u4", "checkout", "Nike", "shoes", "female", "200.01", 1, "2023-06-01 12:00:00", True),
    ("r12", "u4", "checkout", "Nike", "caps", "female", "100.00", 1, "2023-06-01 12:00:00", True),
    ("r13", "u5", "checkout", "Nike", "shoes", "female", "100.00", 1, "2023-06-01 12:00:00", False),
]

TARGETS = {"view": "none", "add": "cart", "remove": "cart", "checkout": "cart"}
LAST_NAMES = {"u1": "Tran", "u2": None, "u3": "Le", "u4": "Pham", "u5": "Vo"}


def _ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)


def _meta(root_id, ts, name):
    return (root_id, ts, VENDOR, name, "jsonschema", "1-0-0")


def entity_tables(spark) -> dict:
    rows = {name: [] for name in ("product_event", "product_entity", "user_entity", "device_context", "geo_context")}
    for rid, user, action, brand, cat, gender, price, qty, when, located in EVENTS:
        ts = _ts(when)
        rows["product_event"].append(_meta(rid, ts, "product_event") + (action, TARGETS[action]))
        rows["product_entity"].append(_meta(rid, ts, "product_entity") + (
            1, f"{brand} {cat}", True, gender, cat, qty, Decimal(price), "M", 4.5, 10, "2021-05-01", brand))
        rows["user_entity"].append(_meta(rid, ts, "user_entity") + (
            user, f"Name{user}", LAST_NAMES[user], f"{user}@example.com", f"{user} street", f"09{user}"))
        rows["device_context"].append(_meta(rid, ts, "device_context") + ("Desktop", "Chrome", "Linux"))
        if located:
            rows["geo_context"].append(_meta(rid, ts, "geolocation_context") + (21.02, 105.78))
    return {name: spark.createDataFrame(data, ENTITY_SCHEMAS[name]) for name, data in rows.items()}


def segment_tables(spark):
    brand = spark.createDataFrame([(1, "Nike"), (2, "Levi's"), (3, "Puma")], BRAND)
    category = spark.createDataFrame([(1000, "shoes"), (2000, "jeans"), (3000, "caps")], CATEGORY)
    segments = spark.createDataFrame([
        ("s1", "female shoes and jeans", "Female", Decimal("50.00"), Decimal("200.00"), dt.date(2022, 1, 1),
         [1, 2], [1000, 2000]),
        ("s2", "nothing matches", "Male", Decimal("1500.00"), Decimal("2000.00"), dt.date(2022, 1, 1), [], []),
    ], SAVED_SEGMENT)
    return segments, brand, category
