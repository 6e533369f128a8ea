"""Laws the reports obey on real tables, and a generated round trip for URL parsing."""

from urllib.parse import quote_plus

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import expected
from clickfold import jobs
from clickfold.operators import catalog, reports
from clickfold.operators.ranking import group_row_number


def test_report_totals_add_up(spark):
    fact = jobs.product_fact(spark, expected.data_dir("sf0.01"))
    rows = fact.count()
    stages = {r["stage"]: r["events"] for r in reports.shop_funnel(fact).collect()}
    assert stages[1] == rows
    pivot = reports.hourly_pivot(fact).agg(*[F.sum(a).alias(a) for a in reports.PIVOT_ACTIONS]).first()
    assert sum(pivot) == fact.where(F.col("action").isin(*reports.PIVOT_ACTIONS)).count()
    located = fact.where(F.col("action").isin(*reports.DEFAULT_MAP_ACTIONS)
                         & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).count()
    assert reports.hex_density(fact).agg(F.sum("points")).first()[0] == located
    kpis = {r["segment_id"]: r["events"] for r in jobs.segment_kpis(spark, expected.data_dir("sf0.01")).collect()}
    hourly = jobs.segment_hourly_actions(spark, expected.data_dir("sf0.01")).groupBy("segment_id").agg(F.sum("events").alias("n"))
    for r in hourly.collect():
        assert kpis[r["segment_id"]] == r["n"]


def test_results_do_not_depend_on_partitioning(spark):
    table_dir = expected.data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((expected.spark_rows(jobs.segment_kpis(spark, table_dir)),
                            expected.spark_rows(jobs.search_catalog(spark, table_dir)),
                            expected.spark_rows(jobs.wishlist_membership(spark, table_dir))))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_row_number_with_null_groups(spark):
    df = spark.createDataFrame([(None, 3), (None, 1), ("a", 2), ("a", 1), (None, 2)], "g string, x int")
    got = {(r["g"], r["x"], r["rn"]) for r in
           group_row_number(df, ["g"], [F.col("x")], out="rn", partitions=2).collect()}
    assert got == {(None, 1, 1), (None, 2, 2), (None, 3, 3), ("a", 1, 1), ("a", 2, 2)}


keys = st.sampled_from(["brand", "category", "gender", "order", "search", "price", "page", "date", "x"])
values = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(keys, values), max_size=6))
def test_query_string_round_trip(spark, pairs):
    # generated query strings for the test: every key and value percent-encoded
    url = "https://shop.example/shop?" + "&".join(f"{quote_plus(k)}={quote_plus(v)}" for k, v in pairs)
    df = spark.createDataFrame([("r", None, None, url)],
                               "request_id string, user_id string, request_tstamp timestamp, url string")
    got = catalog.normalize_requests(df).first()
    last = dict(pairs)
    assert got["brand"] == last.get("brand", "all")
    assert got["search"] == last.get("search", "")
    assert got["sort_order"] == last.get("order", "")
    assert got["price"] == last.get("price", "all")


def test_results_do_not_depend_on_session_zone(spark):
    from clickfold.streaming.hourly import hourly_counts
    from clickfold.sources.tables import read_table

    table_dir = expected.data_dir("sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")

    def run():
        return (expected.spark_rows(jobs.product_fact(spark, table_dir)),
                expected.spark_rows(hourly_counts(read_table(spark, table_dir, "product_event"))),
                expected.spark_rows(jobs.segment_daily_kpis(spark, table_dir)))
    try:
        utc = run()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
        assert run() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
