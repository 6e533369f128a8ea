"""Segment matching: both join strategies, and agreement with one-segment filters."""

import pytest
from pyspark.sql import functions as F

import expected
from clickfold import jobs
from clickfold.operators import segments as seg
from clickfold.sources.tables import read_table


@pytest.fixture(scope="module")
def parts(spark):
    table_dir = expected.data_dir("sf0.01")
    segments = read_table(spark, table_dir, "saved_segment")
    rules = seg.segment_rules(segments, read_table(spark, table_dir, "brand"),
                              read_table(spark, table_dir, "category"))
    return jobs.product_fact(spark, table_dir), segments, rules


def _pairs(df):
    return sorted(df.select("segment_id", "root_id_event", "user_id", "price").collect(), key=str)


def test_keyed_join_equals_broadcast_join(parts):
    fact, _, rules = parts
    assert _pairs(seg.match_segments(fact, rules)) == _pairs(seg.match_segments(fact, rules, broadcast_limit=0))


def test_match_equals_one_segment_filter(spark, parts):
    fact, segments, rules = parts
    matched = seg.match_segments(fact, rules)
    listed = {r["segment_id"]: r for r in rules.collect()}
    raw = {r["segment_id"]: r for r in segments.collect()}
    for segment_id in ["cb8819e5-47d4-4aa1-8661-0000e0000000", "7", "bfdb2590-ffd5-45fe-afeb-0000e0000002"]:
        rule, saved = listed[segment_id], raw[segment_id]
        brands = [] if rule["any_brand"] else rule["brand_names"]
        categories = [] if rule["any_category"] else rule["category_names"]
        alone = seg.segment_events(fact, saved["gender"], brands, categories, saved["min_price"],
                                   saved["max_price"], saved["min_date"])
        if brands == [] and not rule["any_brand"]:
            alone = alone.where(F.lit(False))
        assert (matched.where(F.col("segment_id") == segment_id).count() == alone.count())


def test_reach_estimates_within_tolerance(spark, parts):
    fact, segments, rules = parts
    matched = seg.match_segments(fact, rules)
    exact = {r["segment_id"]: r for r in seg.segment_kpis(matched, segments).collect()}
    for r in seg.segment_reach_approx(matched, segments).collect():
        for field in ("customers", "buyers"):
            truth = exact[r["segment_id"]][field]
            if truth < 1000:
                assert r[field] == truth
            else:
                assert abs(r[field] - truth) <= 0.05 * truth


def test_keyed_join_equals_broadcast_join_on_odd_rows(spark):
    table_dir = expected.data_dir("odd")
    segments = read_table(spark, table_dir, "saved_segment")
    rules = seg.segment_rules(segments, read_table(spark, table_dir, "brand"), read_table(spark, table_dir, "category"))
    fact = jobs.product_fact(spark, table_dir)
    broadcast = _pairs(seg.match_segments(fact, rules))
    assert broadcast and broadcast == _pairs(seg.match_segments(fact, rules, broadcast_limit=0))
