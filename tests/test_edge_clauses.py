"""Rare inputs that must keep their defined meaning. All values are made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from clickfold.functions.text import strict_date
from clickfold.operators import catalog, segments, store
from clickfold.schemas import BRAND, CATEGORY, SAVED_SEGMENT

URI = "iglu:com.threadline/{}/jsonschema/{}"


def envelope(event_id, quantity=1, price=2.5, version="1-0-0"):
    event = (URI.format("product_event", version), '{"action": "view", "target": "none"}')
    product = (URI.format("product_entity", version), f'{{"quantity": {quantity}, "price": {price}}}')
    user = (URI.format("user_entity", version), '{"user_id": "u"}')
    return event_id, dt.datetime(2024, 1, 1), event, [product, user]


def test_requests_with_huge_numbers_and_line_breaks(spark):
    urls = ["page=99999999999&price=99999999999", "page=2%0A&date=2020-10-28%0A", "page=3&price=7&date=2020-10-28"]
    rows = [(str(i), f"https://shop.example/shop?{u}") for i, u in enumerate(urls)]
    found = catalog.normalize_requests(spark.createDataFrame(rows, "request_id string, url string")).orderBy("request_id")
    assert [(r["page"], r["max_price"], r["date"]) for r in found.collect()] == [
        (2**31 - 1, 2**31 - 1, ""), (1, None, ""), (3, 7, "2020-10-28T00:00:00.000Z")]
    assert spark.range(1).select(strict_date(F.lit("2020-10-28\n"))).first()[0] is None


def test_store_gives_ids_and_passes_over_crashed_writes(spark, tmp_path):
    root = str(tmp_path / "store")
    store.init_segment_store(spark, root, spark.createDataFrame([(1, "b")], BRAND), spark.createDataFrame([(1000, "c")], CATEGORY))
    (tmp_path / "store" / "segment" / "v00000001").mkdir()
    blank = {f.name: None for f in SAVED_SEGMENT.fields} | {"segment_name": "new", "brand_ids": [1]}
    saved = store.create_segments(spark, root, spark.createDataFrame([blank], SAVED_SEGMENT)).collect()
    assert len(saved) == 1 and len(saved[0]["segment_id"]) == 36
    emptied = store.cascade_dimension_delete(spark.createDataFrame([blank | {"brand_ids": [1, None, 2]}], SAVED_SEGMENT), [1], [])
    assert emptied.first()["brand_ids"] == [None, 2]


def test_figures_near_a_half_are_rounded_once(spark):
    columns = "segment_id string, segment_name string, events long, customers long, orders long, revenue decimal(20,2), earliest_year_orders long"
    rows = [("a", "a", 10_000_000, 7, 4_250_001, Decimal("1.00"), 1), ("b", "b", 1000, 1, 8, Decimal("0.20"), 0),
            ("c", "c", 200, 3, 85, Decimal("99999999999.99"), 2), ("d", "d", 0, 0, 0, Decimal("0.00"), 0)]
    found = {r["segment_id"]: r for r in segments.rounded_kpis(spark.createDataFrame(rows, columns)).collect()}
    assert {k: r["conversion_percent"] for k, r in found.items()} == {"a": 43, "b": 1, "c": 42, "d": 0}
    assert found["a"]["lifetime_value"] == Decimal("0.41") and found["b"]["avg_order_value"] == Decimal("0.02")
    assert found["c"]["lifetime_value"] == Decimal("444444444444.40") and found["d"]["avg_order_value"] == 0
