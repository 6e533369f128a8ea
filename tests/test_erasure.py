"""Rows of erased users are told apart exactly, and the others are not moved for it."""

import pytest
from pyspark.sql import functions as F

from clickfold.plans import erasure


@pytest.mark.parametrize("most_bits", [erasure.MOST_BITS, 1 << 12])  # the smaller one is nearly full
def test_mark_rows(spark, monkeypatch, most_bits):
    monkeypatch.setattr(erasure, "MOST_BITS", most_bits)
    table = spark.range(20_000).select(F.col("id").cast("string").alias("root_id"), "id").union(
        spark.createDataFrame([(None, -1), ("7", -2), ("8", -3)], "root_id string, id long"))
    ids = spark.range(7, 20_000, 5).select(F.col("id").cast("string").alias("root_id"))
    bitmap = erasure.hash_bitmap(ids)
    marked = erasure.mark_rows(table, "root_id", ids, bitmap)
    assert marked.columns == ["root_id", "id", "_gone"]
    gone = {r["id"] for r in marked.where("_gone").collect()}
    assert gone == set(range(7, 20_000, 5)) | {-2}
    assert marked.count() == 20_003
    if most_bits > 1 << 12:
        few = table.join(F.broadcast(bitmap[0]), erasure._place("root_id", bitmap[1])[0] == F.col("_part"))
        word, bit = erasure._place("root_id", bitmap[1])[1:]
        assert few.where(F.getbit(F.get("_words", word), bit) == 1).count() < 5_000  # 4,000 rows and few false ones
