"""Segment store: idempotent creation, atomic snapshots, create and delete batches."""

import datetime as dt
from decimal import Decimal

import expected
from clickfold.operators import store
from clickfold.schemas import SAVED_SEGMENT
from clickfold.sources.tables import read_table


def _store(spark, tmp_path):
    table_dir = expected.data_dir("sf0.01")
    root = str(tmp_path / "store")
    dims = store.init_segment_store(spark, root, read_table(spark, table_dir, "brand"),
                                    read_table(spark, table_dir, "category"))
    return root, dims


def test_init_is_idempotent(spark, tmp_path):
    root, dims = _store(spark, tmp_path)
    first = sorted(dims.collect())
    again = store.init_segment_store(spark, root, spark.createDataFrame([(99, "Other")], "brand_id bigint, brand_name string"),
                                     spark.createDataFrame([], "category_id bigint, name string"))
    assert sorted(again.collect()) == first
    assert any(r["name"] == "Veloura®" for r in first) and any(r["name"] == "O'Malley Knit" for r in first)
    assert store.read_segments(spark, root).count() == 0


def test_create_then_delete(spark, tmp_path):
    root, _ = _store(spark, tmp_path)
    # made-up segment definitions for the test, including odd rows
    batch = spark.createDataFrame([
        ("a", "Spring", None, None, None, None, [5, 3, 3], [2000]),
        ("b", "Spring", "Male", Decimal("10"), Decimal("20"), dt.date(2023, 1, 1), [1], []),
        ("c", "", "Male", Decimal("10"), Decimal("20"), dt.date(2023, 1, 1), [1], []),
        ("d", "Unknown brand", "Male", Decimal("10"), Decimal("20"), dt.date(2023, 1, 1), [999], []),
        ("e", "Summer", "Female", Decimal("1"), Decimal("2"), dt.date(2024, 1, 1), None, [1000]),
    ], SAVED_SEGMENT)
    created = {r["segment_id"]: r for r in store.create_segments(spark, root, batch).collect()}
    assert sorted(created) == ["a", "e"]
    assert created["a"]["gender"] == "Female" and created["a"]["max_price"] == Decimal("1000.00")
    assert created["a"]["brand_ids"] == [3, 5] and created["a"]["min_date"] == dt.date(2022, 1, 1)
    # a second batch with a taken name is rejected, a new name accepted
    more = spark.createDataFrame([("f", "Summer", "Male", Decimal("1"), Decimal("2"), dt.date(2024, 1, 1), [], []),
                                  ("g", "Autumn", "Male", Decimal("1"), Decimal("2"), dt.date(2024, 1, 1), [], [])],
                                 SAVED_SEGMENT)
    assert sorted(r["segment_id"] for r in store.create_segments(spark, root, more).collect()) == ["a", "e", "g"]
    # an id that is already stored is rejected even with a fresh name
    again = spark.createDataFrame([("a", "Winter", "Male", Decimal("1"), Decimal("2"), dt.date(2024, 1, 1), [], [])],
                                  SAVED_SEGMENT)
    assert store.create_segments(spark, root, again).where("segment_name = 'Winter'").count() == 0
    left = store.delete_segments(spark, root, ["e", "missing"])
    assert sorted(r["segment_id"] for r in left.collect()) == ["a", "g"]


def test_half_written_snapshot_is_invisible(spark, tmp_path):
    root, _ = _store(spark, tmp_path)
    # a snapshot folder without its completion marker, as a failed writer leaves it
    broken = tmp_path / "store" / "segment" / "v00000009"
    broken.mkdir(parents=True)
    (broken / "part-0.parquet").write_bytes(b"not a parquet file")
    assert store.read_segments(spark, root).count() == 0


def test_validation_reasons(spark):
    batch = spark.createDataFrame([("1", "x"), ("2", ""), ("3", "x"), ("0", "x "), ("4", "   ")],
                                  "segment_id string, segment_name string")
    got = {r["segment_id"]: r["reason"] for r in store.validate_segments(batch).collect()}
    assert got == {"1": None, "2": "empty_name", "3": "duplicate_name", "0": None, "4": None}


def test_definition_without_id_gets_a_uuid(spark):
    import re

    table_dir = expected.data_dir("sf0.001")
    # a made-up definition without an id, for the test
    batch = spark.createDataFrame([(None, "New", None, None, None, None, [1], [1000])], SAVED_SEGMENT)
    row = store.prepare_definitions(batch, read_table(spark, table_dir, "brand"),
                                    read_table(spark, table_dir, "category")).first()
    assert re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", row["segment_id"])
    assert row["gender"] == "Female" and row["min_date"] == dt.date(2022, 1, 1)
