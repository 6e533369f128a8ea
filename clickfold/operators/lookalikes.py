"""Customers outside a saved segment whose shopping is most like that of its members."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickfold.operators.segments import match_segments
from clickfold.session import checkpoint_root

TOP = 100
#: All that profiles and the rules of segments look at.
FACT_COLUMNS = ["user_id", "brand_name", "category", "gender", "price", "root_tstamp", "interaction_date"]
#: Rows of segment profiles that are broadcast at most, some 10 MB.
BROADCAST_ROWS = 100_000
#: Profile rows times segments that one task compares.
TASK_PAIRS = 5_000_000


def shopping_profiles(fact: DataFrame) -> DataFrame:
    """(user_id, brand_name, category, weight): each user's row counts, scaled to Euclidean length 1."""
    counts = fact.where("user_id is not null").groupBy("user_id", "brand_name", "category").agg(F.count("*").cast("double").alias("n"))
    length = F.sqrt(F.sum(F.col("n") * F.col("n")).over(Window.partitionBy("user_id")))
    return counts.select("user_id", "brand_name", "category", (F.col("n") / length).alias("weight"))


def find_lookalikes(fact: DataFrame, rules: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` users most similar to each segment's members: segment_id, user_id, rank and similarity.

    Similarity is the cosine between a user's profile over brands and categories and the sum of the
    members' profiles, to six decimals; users with none are left out, ties go to the smaller user_id.
    Segments are compared with brands and categories, never with users' single events, so the
    work grows with the number of users and not with their rows.
    """
    spark = fact.sparkSession
    checkpoint_root(spark)
    fact = fact.select(*FACT_COLUMNS).checkpoint()
    profiles = shopping_profiles(fact).checkpoint()
    members = (match_segments(fact, rules).where("user_id is not null").select("segment_id", "user_id").distinct().checkpoint())
    sums = members.join(profiles, "user_id").groupBy("segment_id", "brand_name", "category").agg(F.sum("weight").alias("total"))
    length = F.sqrt(F.sum(F.col("total") * F.col("total")).over(Window.partitionBy("segment_id")))
    segments = sums.select("segment_id", F.col("brand_name").alias("brand"), F.col("category").alias("kind"),
                           (F.col("total") / length).alias("share")).checkpoint()
    same = F.col("brand_name").eqNullSafe(F.col("brand")) & F.col("category").eqNullSafe(F.col("kind"))
    size = segments.agg(F.count("*").alias("rows"), F.count_distinct("segment_id").alias("segments")).first()
    # Dealt by user, a profile meets all segments where it lies, and only the best pairs are shuffled.
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), profiles.count() * size["segments"] // TASK_PAIRS)
    member_of = members.groupBy("user_id").agg(F.collect_set("segment_id").alias("member_of"))
    users = profiles.repartition(parts, "user_id").join(member_of, "user_id", "left")
    is_member = F.coalesce(F.array_contains("member_of", F.col("segment_id")), F.lit(False))
    similar = (users.join(F.broadcast(segments) if size["rows"] <= BROADCAST_ROWS else segments, same).where(~is_member)
               .groupBy("segment_id", "user_id").agg(F.round(F.sum(F.col("weight") * F.col("share")), 6).alias("similarity"))
               .where("similarity > 0"))
    best = Window.partitionBy("segment_id").orderBy(F.desc("similarity"), "user_id")
    return similar.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("segment_id", "user_id", "rank", "similarity")
