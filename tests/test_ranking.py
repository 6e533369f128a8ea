"""Distributed group numbering and as-of lookups agree with plain window functions."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickfold.operators.ranking import group_previous_value, group_row_number


def _skewed(spark):
    # One hot group holds a third of the rows; the rest are spread over many small groups.
    hot = spark.range(0, 3000).select(F.lit("hot").alias("g"), (F.col("id") * 7 % 1000).alias("x"), "id")
    cold = spark.range(3000, 9000).select((F.col("id") % 97).cast("string").alias("g"),
                                           (F.col("id") % 13).alias("x"), "id")
    return hot.unionByName(cold).withColumn("v", F.when(F.col("id") % 5 == 0, F.col("id")))


def test_row_number_matches_window(spark):
    df = _skewed(spark)
    got = group_row_number(df, ["g"], [F.col("x"), F.col("id")], out="rn", partitions=7)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy("x", "id")))
    assert sorted(got.select("id", "rn").collect()) == sorted(want.select("id", "rn").collect())


def test_previous_value_matches_window(spark):
    df = _skewed(spark)
    got = group_previous_value(df, ["g"], [F.col("x"), F.col("id")], "v", "prev", partitions=7)
    w = Window.partitionBy("g").orderBy("x", "id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("prev", F.last("v", ignorenulls=True).over(w))
    assert sorted(got.select("id", "prev").collect()) == sorted(want.select("id", "prev").collect())


rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 5),
                          st.one_of(st.none(), st.integers(0, 9))), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(rows)
def test_generated_groups_match_brute_force(spark, data):
    df = spark.createDataFrame([(g, x, i, v) for i, (g, x, v) in enumerate(data)], "g string, x int, id int, v int")
    numbered = {r["id"]: r["rn"] for r in group_row_number(df, ["g"], [F.col("x"), F.col("id")], "rn", 3).collect()}
    previous = {r["id"]: r["p"] for r in group_previous_value(df, ["g"], [F.col("x"), F.col("id")], "v", "p", 3).collect()}
    ordered = sorted(((g, x, i, v) for i, (g, x, v) in enumerate(data)), key=lambda t: (t[0], t[1], t[2]))
    last, count, group = None, 0, None
    for g, x, i, v in ordered:
        if g != group:
            group, count, last = g, 0, None
        count += 1
        assert numbered[i] == count and previous[i] == last
        if v is not None:
            last = v
