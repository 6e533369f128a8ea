"""The hand-computed shop history: fact, segment figures and the shop funnel."""

from fractions import Fraction

import pytest

import fixtures
from clickfold.operators import reports, segments as seg
from clickfold.plans.product_fact import product_fact_from


@pytest.fixture(scope="module")
def fact(spark):
    return product_fact_from(fixtures.entity_tables(spark))


@pytest.fixture(scope="module")
def kpis(spark, fact):
    segments, brand, category = fixtures.segment_tables(spark)
    matched = seg.match_segments(fact, seg.segment_rules(segments, brand, category))
    return {r["segment_id"]: r for r in seg.segment_kpis(matched, segments).collect()}


def test_event_without_location_is_lost(fact):
    ids = {r["root_id_event"] for r in fact.collect()}
    assert len(ids) == 12 and "r13" not in ids


def test_calendar_columns(fact):
    rows = {r["root_id_event"]: r for r in fact.collect()}
    assert rows["r1"]["day_of_week"] == 1 and rows["r1"]["hour_of_day"] == 9
    assert rows["r3"]["hour_of_day"] == 25
    assert rows["r2"]["user_full_name"] == "Nameu1 Tran"
    assert rows["r5"]["user_full_name"] is None


def test_segment_figures(kpis):
    s1 = kpis["s1"]
    assert (s1["events"], s1["customers"], s1["buyers"], s1["orders"]) == (7, 3, 2, 3)
    assert float(s1["revenue"]) == 350.0
    assert s1["earliest_year_orders"] == 2
    assert s1["avg_order_value"] == pytest.approx(350 / 3)
    assert s1["purchase_frequency"] == pytest.approx(1.0)
    assert s1["customer_lifespan"] == pytest.approx(40 / 3)
    assert s1["lifetime_value"] == pytest.approx(float(Fraction(14000, 9)))
    assert s1["conversion_rate"] == pytest.approx(3 / 7)


def test_empty_segment_reports_zeros(kpis):
    s2 = kpis["s2"]
    assert (s2["events"], s2["customers"], s2["orders"], float(s2["revenue"])) == (0, 0, 0, 0.0)
    assert s2["lifetime_value"] == 0.0 and s2["conversion_rate"] == 0.0


def test_rounded_figures(spark, fact):
    segments, brand, category = fixtures.segment_tables(spark)
    matched = seg.match_segments(fact, seg.segment_rules(segments, brand, category))
    rounded = {r["segment_id"]: r for r in seg.rounded_kpis(seg.segment_kpis(matched, segments)).collect()}
    assert float(rounded["s1"]["lifetime_value"]) == 1555.56
    assert float(rounded["s1"]["avg_order_value"]) == 116.67
    assert rounded["s1"]["conversion_percent"] == 43


def test_shop_funnel(fact):
    stages = {r["stage"]: r["events"] for r in reports.shop_funnel(fact).collect()}
    assert stages == {1: 12, 2: 2, 3: 1, 4: 8}


def test_optional_contexts_keep_unlocated_events(spark):
    fact = product_fact_from(fixtures.entity_tables(spark), optional_contexts=True, with_quantity=True)
    rows = {r["root_id_event"]: r for r in fact.collect()}
    assert len(rows) == 13 and rows["r13"]["latitude"] is None and rows["r3"]["quantity"] == 2


def test_quantity_revenue(spark):
    segments, brand, category = fixtures.segment_tables(spark)
    fact = product_fact_from(fixtures.entity_tables(spark), with_quantity=True)
    matched = seg.match_segments(fact, seg.segment_rules(segments, brand, category))
    kpis = {r["segment_id"]: r for r in seg.segment_kpis(matched, segments, use_quantity=True).collect()}
    assert float(kpis["s1"]["revenue"]) == 450.0
