"""Row numbers within groups that may be arbitrarily large.

``Window.partitionBy(group)`` places every row of a group in one task, which breaks
down when one group holds a large share of the table. Here rows are range-
partitioned on (group, order), so a big group spans many balanced partitions;
each partition counts its rows per group, the counts of earlier partitions give
each (partition, group) an offset, and a row's number is its offset plus its
position inside the partition. The sorted, tagged rows are checkpointed to the
shared checkpoint folder so the ids used for counting and for numbering are the
same rows even if a task is rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickfold.session import checkpoint_root


def group_row_number(df: DataFrame, group_cols: list[str], order_cols: list[Column],
                     out: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1-based row number within each group in ``order_cols`` order.

    ``order_cols`` must make the order total (end with a unique column); they are
    evaluated into helper columns so range partitioning and sorting agree.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols]
    helpers = [f"_o{i}" for i in range(len(order_cols))]
    with_order = df.select("*", *[c.alias(h) for c, h in zip(order_cols, helpers)])
    ordered = keys + [F.col(h) for h in helpers]
    tagged = (with_order.repartitionByRange(n_parts, *ordered)
              .sortWithinPartitions(*ordered)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = tagged.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_n"),
                                                     F.min("_mid").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *group_cols, "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    t, o = tagged.alias("t"), offsets.alias("o")
    cond = [F.col("t._pid") == F.col("o._pid")]
    cond += [F.col(f"t.{c}").eqNullSafe(F.col(f"o.{c}")) for c in group_cols]
    number = (F.col("o._offset") + F.col("t._mid") - F.col("o._first") + 1).cast("long")
    return (t.join(o, cond)
            .select("t.*", number.alias(out))
            .drop("_pid", "_mid", *helpers))


def group_previous_value(df: DataFrame, group_cols: list[str], order_cols: list[Column], value: str,
                         out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out`` = the latest non-NULL ``value`` of an earlier row in the same group.

    An as-of lookup ("what was the last state before this row") without a window
    over whole groups: rows are range-partitioned on (group, order), each partition
    resolves what it can locally, and the last value of every earlier partition of
    the group is carried in through a small per-(partition, group) table.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols]
    helpers = [f"_o{i}" for i in range(len(order_cols))]
    ordered = keys + [F.col(h) for h in helpers]
    tagged = (df.select("*", *[c.alias(h) for c, h in zip(order_cols, helpers)])
              .repartitionByRange(n_parts, *ordered)
              .sortWithinPartitions(*ordered)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    inside = (Window.partitionBy("_pid", *group_cols).orderBy(*helpers)
              .rowsBetween(Window.unboundedPreceding, -1))
    local = tagged.withColumn("_local", F.last(value, ignorenulls=True).over(inside))
    tails = (tagged.where(F.col(value).isNotNull())
             .groupBy("_pid", *group_cols)
             .agg(F.max_by(value, F.struct(*helpers)).alias("_tail")))
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = (tagged.select("_pid", *group_cols).distinct()
             .join(tails, ["_pid", *group_cols], "left")
             .select("_pid", *group_cols, F.last("_tail", ignorenulls=True).over(earlier).alias("_carry")))
    l, c = local.alias("l"), carry.alias("c")
    cond = [F.col("l._pid") == F.col("c._pid")] + [F.col(f"l.{g}").eqNullSafe(F.col(f"c.{g}")) for g in group_cols]
    return (l.join(c, cond, "left")
            .select("l.*", F.coalesce(F.col("l._local"), F.col("c._carry")).alias(out))
            .drop("_pid", "_local", *helpers))
