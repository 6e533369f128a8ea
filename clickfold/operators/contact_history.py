"""The history of every user's contact data: which name, address, email and phone held when.

The history is a stored table beside the distinct contact rows it comes from, both in buckets of
users. Most newly landed rows only confirm what is known. They are kept, as a later row may
split the period they lie in, but only users for whom something changed get a new history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfold.functions.calendar import utc_date
from clickfold.operators.customers import clean_email
from clickfold.plans.partitions import replace_partitions
from clickfold.plans.product_fact import by_date_for_write
from clickfold.session import checkpoint_root
from clickfold.sources.tables import path_exists

CONTACT = ["user_name", "user_last_name", "email", "address", "phone"]
BUCKETS = 64
_TEXTS = ", ".join(f"{c} string" for c in CONTACT)
ROWS = f"user_id string, root_tstamp timestamp, root_id string, {_TEXTS}, bucket int"
HISTORY = f"user_id string, {_TEXTS}, valid_from timestamp, valid_to timestamp, bucket int"


def contact_rows(user_entity: DataFrame) -> DataFrame:
    """What each distinct row says of a user's contact data; rows without a user or a time say nothing."""
    return (user_entity.where("user_id is not null and root_tstamp is not null")
            .withColumn("email", clean_email(F.col("email")))
            .select("user_id", "root_tstamp", "root_id", *CONTACT).distinct())


def instants(rows: DataFrame) -> DataFrame:
    """(user_id, root_tstamp, contact): of rows with the same instant the greatest one counts."""
    greatest = F.max(F.struct("root_id", "email", "address", "phone", "user_name", "user_last_name"))
    return (rows.groupBy("user_id", "root_tstamp").agg(greatest.alias("row"))
            .select("user_id", "root_tstamp", F.struct(*[F.col("row")[c].alias(c) for c in CONTACT]).alias("contact")))


def changes(rows: DataFrame, *ties: str) -> DataFrame:
    """The rows whose contact differs from that of the user's row before; ``ties`` order rows of one instant.

    Rows are first compared within a day, so that a shared account with a large part of all rows is
    spread over tasks and only its changes and one row a day meet in one.
    """
    def differs(*by: Column | str) -> Column:
        before = F.lag("contact").over(Window.partitionBy("user_id", *by).orderBy("root_tstamp", *ties))
        return ~F.col("contact").eqNullSafe(before)

    in_day = rows.withColumn("changed", differs(utc_date(F.col("root_tstamp")))).where("changed")
    return in_day.withColumn("changed", differs()).where("changed").drop("changed")


def periods(rows: DataFrame) -> DataFrame:
    """One row per longest run of equal contact data: user_id, the contact data, valid_from and valid_to.

    ``rows`` is what :func:`contact_rows` gives. valid_to is the start of the next period, NULL for the last.
    """
    following = F.lead("root_tstamp").over(Window.partitionBy("user_id").orderBy("root_tstamp"))
    return changes(instants(rows)).select("user_id", "contact.*", F.col("root_tstamp").alias("valid_from"), following.alias("valid_to"))


def _changed_users(new: DataFrame, history: DataFrame) -> DataFrame:
    """Users of whom a new row says something else than the history does for its instant."""
    known = history.select("user_id", F.col("valid_from").alias("root_tstamp"), F.struct(*CONTACT).alias("contact"), F.lit(False).alias("new"))
    merged = known.union(instants(new).withColumn("new", F.lit(True)))
    return changes(merged, "new").where("new").select("user_id").distinct()


def update_history(spark: SparkSession, landed: DataFrame, root: str, buckets: int = BUCKETS) -> DataFrame:
    """Bring the history stored under ``root`` up to date with newly landed rows and return it.

    ``landed`` has the columns of user_entity. Its rows may be late or repeat stored ones; landing
    rows in any batches gives the history of landing them at once. A run that broke off can be
    repeated. ``buckets`` must stay the same for the life of a history.
    """
    checkpoint_root(spark)
    rows_path, history_path = f"{root}/rows", f"{root}/history"
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int").alias("bucket")
    new = contact_rows(landed).select("*", bucket).checkpoint()
    if path_exists(spark, history_path):
        history = spark.read.schema(HISTORY).parquet(history_path)
        known = history.join(new.select("bucket", "user_id").distinct(), ["bucket", "user_id"], "left_semi")
        users = _changed_users(new, known).select("user_id", bucket).checkpoint()
    else:
        history = spark.createDataFrame([], HISTORY)
        users = new.select("user_id", "bucket").distinct().checkpoint()
    by_date_for_write(new, "bucket").write.mode("append").partitionBy("bucket").parquet(rows_path)
    stored = spark.read.schema(ROWS).parquet(rows_path)
    touched = users.select("bucket").distinct()
    fresh = periods(stored.join(users, ["bucket", "user_id"], "left_semi")).select("*", bucket)
    kept = history.join(touched, "bucket", "left_semi").join(users, "user_id", "left_anti").select(fresh.columns)
    replace_partitions(by_date_for_write(kept.union(fresh), "bucket").checkpoint(), history_path, "bucket", touched)
    return spark.read.schema(HISTORY).parquet(history_path).drop("bucket")
