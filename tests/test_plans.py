"""Physical plans: no Python evaluation, broadcast segment matching, pruned and filtered scans."""

import re

import pytest

import expected
from clickfold import jobs

PLANNED = ["segment_kpis", "segment_report", "match_segments", "segment_reach_approx", "shop_funnel",
           "checkout_breakdowns", "hour_density", "hex_density", "search_term_counts", "normalize_requests",
           "cart_state", "wishlist_state", "validate_envelopes", "product_entities", "fact_join_coverage_report"]


def _plan(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", PLANNED)
def test_no_python_evaluation(spark, capsys, job):
    plan = _plan(getattr(jobs, job)(spark, expected.data_dir("sf0.001")), capsys)
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas", plan)


def test_segments_are_broadcast_and_scans_pruned(spark, capsys):
    plan = _plan(jobs.match_segments(spark, expected.data_dir("sf0.001")), capsys)
    assert "BroadcastHashJoin" in plan and "BroadcastNestedLoopJoin" not in plan
    entity_scan = re.search(r"Location: [^\n]*product_entity.parquet\]\n(?:.*\n){0,2}ReadSchema: ([^\n]*)", plan)
    assert entity_scan and "quantity" not in entity_scan.group(1) and "is_in_stock" not in entity_scan.group(1)


def test_literal_segment_filters_reach_the_scan(spark, capsys):
    plan = _plan(jobs.segment_events(spark, expected.data_dir("sf0.001")), capsys)
    pushed = re.search(r"product_entity.parquet\]\nPushedFilters: \[([^\n]*)\]", plan)
    assert pushed and "EqualTo(gender,female)" in pushed.group(1) and "In(brand_name" in pushed.group(1)
    events = re.search(r"product_event.parquet\]\nPushedFilters: \[([^\n]*)\]", plan)
    assert events and "GreaterThanOrEqual(root_tstamp" in events.group(1)


def test_matching_a_written_fact_prunes_date_partitions(spark, capsys, tmp_path):
    from clickfold.operators import segments as seg
    from clickfold.plans.product_fact import read_product_fact, write_product_fact
    from clickfold.sources.tables import read_table

    table_dir = expected.data_dir("sf0.001")
    path = str(tmp_path / "fact")
    write_product_fact(jobs.product_fact(spark, table_dir), path, show=False)
    capsys.readouterr()
    rules = seg.segment_rules(*(read_table(spark, table_dir, n) for n in ("saved_segment", "brand", "category")))
    plan = _plan(seg.match_segments(read_product_fact(spark, path), rules), capsys)
    assert re.search(r"PartitionFilters: \[[^\]]*interaction_date", plan)


def test_bucketed_entities_join_without_shuffle(spark, capsys, tmp_path):
    import uuid

    from clickfold.plans.layout import PRODUCT_SIDE, write_bucketed
    from clickfold.plans.product_fact import product_fact_from
    from clickfold.sources.tables import product_inputs

    table_dir = expected.data_dir("sf0.001")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        bucketed = write_bucketed(spark, product_inputs(spark, table_dir), str(tmp_path / "entities"),
                                  f"t{uuid.uuid4().hex[:8]}", buckets=4)
        assert set(bucketed) == set(PRODUCT_SIDE)
        fact = product_fact_from(bucketed)
        plan = _plan(fact, capsys)
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert expected.spark_rows(fact) == expected.spark_rows(jobs.product_fact(spark, table_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


BATCH_REPORTS = [
    "product_fact", "fact_join_coverage_report", "segment_kpis", "segment_kpis_rounded", "match_segments",
    "segment_events", "segment_customers", "segment_checkouts_by_year", "segment_action_counts", "segment_report",
    "segment_funnel", "segment_reach_approx", "segment_hourly_actions", "segment_daily_kpis",
    "segment_monthly_customers", "repeat_buyers", "segment_kpis_by_quantity", "action_counts", "shop_funnel",
    "funnel_percent", "gender_counts", "gender_share", "checkouts_by_rating", "checkout_breakdowns", "hourly_actions",
    "hourly_pivot", "hour_histogram", "hour_density", "event_locations", "hex_density", "search_term_counts",
    "list_segments", "describe_segments", "resolve_segment_names", "validate_segments", "check_segment_store",
    "cascade_dimension_delete", "segment_stats", "product_entities", "product_display_fields", "normalize_requests",
    "search_catalog", "log_searches", "cart_state", "cart_totals", "wishlist_state", "wishlist_membership",
    "validate_envelopes", "to_envelopes",
]


@pytest.mark.parametrize("job", BATCH_REPORTS)
def test_no_cross_joins(spark, capsys, job):
    plan = _plan(getattr(jobs, job)(spark, expected.data_dir("sf0.001")), capsys)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
