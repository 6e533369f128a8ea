"""The product fact: one wide row per tracked product event.

The daily job joins five entity tables that share the event id ``root_id``:
product_event (action, target and time), product_entity (the product as shown),
user_entity (who), device_context and geo_context. All joins are inner, so an event
missing from any table yields no fact row and repeated rows multiply; that is the
fact's definition, kept on purpose (see :func:`fact_join_coverage` for the report
that explains lost and multiplied events).

Plan shape: every input is projected to the columns it contributes, and all four
joins use the same key, so each table is hash-partitioned on ``root_id`` exactly once
and the join chain runs without further exchanges. AQE splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.functions.calendar import HOUR_OFFSET, calendar_columns
from clickfold.functions.text import full_name, strict_date
from clickfold.plans.fact_schema import PRODUCT_FACT_SCHEMA
from clickfold.schemas import PRODUCT_FACT_COLUMNS
from clickfold.sources.tables import preview, write_table


KEYS = ("root_id",)


def project_geo(geo: DataFrame, keys=KEYS) -> DataFrame:
    """Event id and coordinates."""
    return geo.select(*keys, "latitude", "longitude")


def project_device(device: DataFrame, keys=KEYS) -> DataFrame:
    """Event id and the device, browser and operating system names."""
    return device.select(*keys, "device_name", "agent_name", "operating_system_name")


def project_event(event: DataFrame, hour_offset: int = HOUR_OFFSET, keys=KEYS) -> DataFrame:
    """Event id, time, action and target, plus the UTC calendar columns."""
    ts = F.col("root_tstamp")
    extra = [] if "root_tstamp" in keys else ["root_tstamp"]
    return (event.select(*keys, *extra, "action", "target")
            .withColumns(calendar_columns(ts, hour_offset)))


def project_product(product: DataFrame, keys=KEYS, with_quantity: bool = False) -> DataFrame:
    """The ten product attributes of the fact; the production date parsed strictly.

    ``with_quantity`` also keeps the cart line quantity, which the standard fact
    leaves out (each checkout row then counts as one unit).
    """
    extra = ["quantity"] if with_quantity else []
    return product.select(
        *keys, "product_id", "brand_name", "category", "gender", "price", "product_name",
        strict_date(F.col("production_date")).alias("production_date"),
        "rating", "size", "total_reviews", *extra,
    )


def project_user(user: DataFrame, keys=KEYS) -> DataFrame:
    """Event id, contact fields and the full name (NULL when a name part is NULL)."""
    return user.select(
        *keys, "user_id", "address", "email", "phone",
        full_name(F.col("user_name"), F.col("user_last_name")).alias("user_full_name"),
    )


def build_product_fact(product_event: DataFrame, product_entity: DataFrame, user_entity: DataFrame,
                       device_context: DataFrame, geo_context: DataFrame,
                       hour_offset: int = HOUR_OFFSET, keys=KEYS, optional_contexts: bool = False,
                       with_quantity: bool = False) -> DataFrame:
    """Join the five entity tables into the 30-column product fact (lazy).

    ``keys`` are the join columns: the event id, or the event id and event time
    (all entity rows of one tracked event carry its time), which lets a streaming
    join drop state once a watermark passes. ``optional_contexts`` keeps events
    that lack a device or location row (left joins, NULL columns) instead of
    dropping them; ``with_quantity`` appends the cart line quantity column.
    """
    keys = list(keys)
    context_join = "left" if optional_contexts else "inner"
    joined = (project_user(user_entity, keys)
              .join(project_product(product_entity, keys, with_quantity), keys)
              .join(project_event(product_event, hour_offset, keys), keys)
              .join(project_device(device_context, keys), keys, context_join)
              .join(project_geo(geo_context, keys), keys, context_join))
    extra = ["quantity"] if with_quantity else []
    return joined.withColumnRenamed("root_id", "root_id_event").select(*PRODUCT_FACT_COLUMNS, *extra)


def in_time_zone(fact: DataFrame, zone: str) -> DataFrame:
    """The fact with all calendar columns on the clocks of ``zone``, daylight saving included.

    hour_of_day then wraps at midnight (0 to 23), and the weekday and date follow it.
    """
    return fact.withColumns(calendar_columns(F.from_utc_timestamp("root_tstamp", zone), 0))


def product_fact_from(tables: dict[str, DataFrame], hour_offset: int = HOUR_OFFSET, keys=KEYS,
                      **options) -> DataFrame:
    return build_product_fact(tables["product_event"], tables["product_entity"], tables["user_entity"],
                              tables["device_context"], tables["geo_context"], hour_offset, keys, **options)


def by_date_for_write(fact: DataFrame, date: str = "interaction_date") -> DataFrame:
    """Rebalance rows on their date before a date-partitioned write.

    Without it every task of the join writes one file per date it holds, so the
    file count grows with tasks times dates. The rebalance puts each date in one
    shuffle partition, and AQE splits an unusually large date over several tasks.
    The partition count is the session's shuffle partitions, so small inputs are
    still written by many tasks in parallel instead of being coalesced into one.
    """
    partitions = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return fact.hint("rebalance", partitions, date)


def write_product_fact(fact: DataFrame, path: str, show: bool = True) -> DataFrame:
    """Write the fact partitioned by interaction_date and return the written table.

    An existing table is never replaced. The preview (five rows and the schema) is
    printed from the written table, which reads a few rows of one file instead of
    computing the joins a second time.
    """
    write_table(by_date_for_write(fact), path, mode="errorifexists", partition_by=["interaction_date"])
    written = read_product_fact(fact.sparkSession, path)
    if show:
        preview(written)
    return written


def read_product_fact(spark: SparkSession, path: str) -> DataFrame:
    """Read a written fact back in the fact's column order and types."""
    return spark.read.schema(PRODUCT_FACT_SCHEMA).parquet(path).select(*PRODUCT_FACT_COLUMNS)


def fact_join_coverage(product_event: DataFrame, product_entity: DataFrame, user_entity: DataFrame,
                       device_context: DataFrame, geo_context: DataFrame) -> DataFrame:
    """Per event id of product_event or product_entity: which inputs hold it and its fact row count.

    The five id columns are unioned and counted in one aggregation, so the report
    costs one shuffle of event ids, with map-side partial counts.
    """
    sources = [("e", product_event), ("p", product_entity), ("u", user_entity),
               ("d", device_context), ("g", geo_context)]
    ids = None
    for tag, df in sources:
        part = df.select("root_id", F.lit(tag).alias("src"))
        ids = part if ids is None else ids.unionByName(part)
    counts = ids.groupBy("root_id").agg(
        *[F.count_if(F.col("src") == tag).alias(f"n_{tag}") for tag, _ in sources])
    fact_rows = F.lit(1).cast("long")
    for tag, _ in sources:
        fact_rows = fact_rows * F.col(f"n_{tag}")
    return (counts.where((F.col("n_e") > 0) | (F.col("n_p") > 0))
            .select(
                "root_id",
                (F.col("n_e") > 0).alias("has_event"),
                (F.col("n_p") > 0).alias("has_product"),
                (F.col("n_u") > 0).alias("has_user"),
                (F.col("n_d") > 0).alias("has_device"),
                (F.col("n_g") > 0).alias("has_geo"),
                fact_rows.alias("fact_rows"),
            ))
