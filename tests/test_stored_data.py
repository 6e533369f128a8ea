"""Wishlists, erasure, questions in SQL, local calendars and search envelopes."""

import datetime as dt
import json

import expected
from pyspark.sql import functions as F

from clickfold import jobs
from clickfold.operators.wishlists import apply_wishlist_changes
from clickfold.plans.erasure import erase_users
from clickfold.plans.product_fact import in_time_zone
from clickfold.schemas import PRODUCT_DOC, SHOP_ACTION, USER_DOC
from clickfold.sources.sql import query_facts
from clickfold.sources.tables import read_table, read_tables


def test_add_remove_and_add_again(spark):
    # made-up users, actions and products for the test
    def action(number, minute, user, kind, product, size=None):
        return (number, dt.datetime(2024, 1, 1, 12, minute, tzinfo=dt.timezone.utc), user, kind, "wishlist", product, None, size, None)

    users = spark.createDataFrame([("u1", *[None] * 5, [(1, "Old", None, "S"), (2, "Kept", None, "M"), (1, "Old", None, "L")]),
                                   ("u2", *[None] * 5, None), ("u3", *[None] * 5, [(3, "Own", None, None)] * 2)], USER_DOC)
    actions = spark.createDataFrame([
        action(4, 9, "u1", "add", 1, ""), action(3, 5, "u1", "remove", 1), action(2, 5, "u1", "add", 1, "XL"), action(5, 9, "u1", "add", 2, "XS"),
        action(6, 1, "u2", "add", 1, "M"), action(7, 1, "u2", "add", 1, "M"), action(8, 2, "u2", "add", 99), action(9, 3, "gone", "add", 1)], SHOP_ACTION)
    docs = spark.createDataFrame([(1, "Tee", *[None] * 11, ["S", "M"], None), (2, "Cap", *[None] * 11, [], None)], PRODUCT_DOC)
    found = {r["id"]: [(e["id"], e["title"], e["selectedSize"]) for e in r["userWishlist"]] for r in apply_wishlist_changes(users, actions, docs).collect()}
    assert found == {"u1": [(2, "Kept", "M"), (1, "Tee", "S"), (2, "Cap", "XS")], "u2": [(1, "Tee", "M")] * 2, "u3": [(3, "Own", None)] * 2}


def test_erasing_twice_removes_nothing_more(spark, tmp_path):
    table_dir = expected.data_dir("odd")
    names = ["product_event", "product_entity", "user_entity", "device_context", "geo_context", "search_context", "tracker_payload",
             "payload_device", "shop_request", "shop_action", "user_doc"]
    tables = read_tables(spark, table_dir, *names) | {"product_fact": jobs.product_fact(spark, table_dir), "search_fact": jobs.search_fact(spark, table_dir)}
    users = ["100", read_table(spark, table_dir, "user_doc").first()["id"], "nobody"]
    first = {r["table_name"]: r for r in erase_users(spark, tables, users, str(tmp_path / "one")).collect()}
    assert len(first) == 13 and all(r["rows_before"] == r["rows_removed"] + r["rows_left"] for r in first.values())
    left = {name: spark.read.schema(df.schema).parquet(f"{tmp_path}/one/{name}.parquet") for name, df in tables.items()}
    again = {r["table_name"]: r for r in erase_users(spark, left, users, str(tmp_path / "two")).collect()}
    assert all(r["rows_removed"] == 0 and r["rows_left"] == first[n]["rows_left"] for n, r in again.items())
    requests = tables["shop_request"]
    assert expected.spark_rows(left["shop_request"]) == expected.spark_rows(requests.where(~F.coalesce(F.col("user_id").isin(users), F.lit(False))))


def test_values_never_become_statements(spark, tmp_path):
    tricky = "x' OR '1'='1'; DROP VIEW things --"  # made-up injection text
    spark.createDataFrame([(1, tricky), (2, "plain")], "id int, name string").write.parquet(str(tmp_path / "things"))
    spark.range(5).createOrReplaceTempView("things")
    facts = {"things": str(tmp_path / "things")}
    assert [r["id"] for r in query_facts(spark, facts, "SELECT id FROM things WHERE name = :name", name=tricky).collect()] == [1]
    listed = "SELECT id FROM things WHERE array_contains(:names, name) ORDER BY id"
    assert [r["id"] for r in query_facts(spark, facts, listed, names=[tricky, "plain"]).collect()] == [1, 2]
    assert spark.table("things").count() == 5


def test_question_without_categories(spark):
    table_dir = expected.data_dir("sf0.001")
    asked = jobs.query_facts(spark, table_dir, categories=[], since=dt.date(2023, 6, 1))
    searches = jobs.search_fact(spark, table_dir).where("user_id is not null and root_tstamp >= timestamp'2023-06-02 00:00:00Z'")
    bought = jobs.product_fact(spark, table_dir).where("action = 'checkout' and interaction_date > date'2023-06-01'")
    want = searches.join(bought, "user_id", "left_anti").groupBy("user_id").agg(F.count("*"), F.max("root_tstamp"))
    assert expected.spark_rows(asked) == expected.spark_rows(want)


def test_calendar_over_a_clock_change(spark):
    moments = ["2024-03-31 00:59:00Z", "2024-03-31 01:00:00Z", "2024-10-27 00:30:00Z", "2024-10-27 01:30:00Z", "2024-12-31 23:30:00Z"]
    frame = spark.createDataFrame([(m,) for m in moments], "text string").select(F.col("text").cast("timestamp").alias("root_tstamp"))
    rows = in_time_zone(frame, "Europe/Berlin").orderBy("root_tstamp").collect()
    assert [r["hour_of_day"] for r in rows] == [1, 3, 2, 2, 0]
    assert (rows[4]["interaction_date"], rows[4]["year"], rows[4]["day_of_week"]) == (dt.date(2025, 1, 1), 2025, 4)
