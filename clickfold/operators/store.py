"""The saved-segment store and its dimensions.

A segment is held as one row (header fields plus ``brand_ids`` and
``category_ids`` arrays), so creating or deleting a segment together with its
members is a single row change. The store is a folder of numbered snapshots:

    <root>/segment/v00000001/   one complete Parquet table per change
    <root>/brand/, <root>/category/

A change writes the whole new table as the next snapshot; Spark's commit marks it
complete with ``_SUCCESS`` only after every file is in place, and readers take the
newest complete snapshot. Readers therefore never see a half-written batch, and a
failed write leaves the previous snapshot current. The design assumes a single
writer per store. Dimension tables are created once and never overwritten.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.functions.text import join_names
from clickfold.operators.segments import list_segments
from clickfold.session import checkpoint_root
from clickfold.schemas import BRAND, CATEGORY, SAVED_SEGMENT

SEGMENT_COLUMNS = [f.name for f in SAVED_SEGMENT.fields]

# Defaults of the segment form for fields left empty.
DEFAULT_GENDER = "Female"
DEFAULT_MIN_PRICE = Decimal("0.00")
DEFAULT_MAX_PRICE = Decimal("1000.00")
DEFAULT_MIN_DATE = dt.date(2022, 1, 1)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def _snapshots(spark: SparkSession, root: str, complete: bool = True) -> list[int]:
    """Numbers of the complete segment snapshots (or of all that were begun), ascending."""
    base = f"{root}/segment"
    fs, jpath = _fs(spark, base)
    if not fs.exists(jpath):
        return []
    done = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if name.startswith("v") and name[1:].isdigit() and (not complete or fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))):
            done.append(int(name[1:]))
    return sorted(done)


def _snapshot_path(root: str, number: int) -> str:
    return f"{root}/segment/v{number:08d}"


def read_segments(spark: SparkSession, root: str) -> DataFrame:
    """The current (newest complete) segment snapshot."""
    versions = _snapshots(spark, root)
    if not versions:
        raise FileNotFoundError(f"no segment store at {root}")
    return spark.read.schema(SAVED_SEGMENT).parquet(_snapshot_path(root, versions[-1]))


def write_snapshot(spark: SparkSession, root: str, segments: DataFrame) -> DataFrame:
    """Write ``segments`` as the next snapshot and return the store read back."""
    begun = _snapshots(spark, root, complete=False)  # a crashed write keeps its number
    number = (begun[-1] + 1) if begun else 1
    segments.select(*SEGMENT_COLUMNS).write.mode("errorifexists").parquet(_snapshot_path(root, number))
    return read_segments(spark, root)


def init_segment_store(spark: SparkSession, root: str, brand: DataFrame, category: DataFrame) -> DataFrame:
    """Create an empty segment table and load both dimensions, each only if absent.

    Returns the stored dimensions as (dimension, id, name). A second run finds
    everything in place and changes nothing.
    """
    if not _snapshots(spark, root):
        spark.createDataFrame([], SAVED_SEGMENT).write.mode("errorifexists").parquet(_snapshot_path(root, 0))
    brand.select("brand_id", "brand_name").write.mode("ignore").parquet(f"{root}/brand")
    category.select("category_id", "name").write.mode("ignore").parquet(f"{root}/category")
    return stored_dimensions(spark, root)


def seed_brands(spark: SparkSession, rows: list[tuple[int, str]]) -> DataFrame:
    """A brand dimension from (brand_id, brand_name) pairs."""
    return spark.createDataFrame(rows, BRAND)


def seed_categories(spark: SparkSession, rows: list[tuple[int, str]]) -> DataFrame:
    """A category dimension from (category_id, name) pairs."""
    return spark.createDataFrame(rows, CATEGORY)


def read_brand(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(BRAND).parquet(f"{root}/brand")


def read_category(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(CATEGORY).parquet(f"{root}/category")


def stored_dimensions(spark: SparkSession, root: str) -> DataFrame:
    brands = read_brand(spark, root).select(F.lit("brand").alias("dimension"),
                                            F.col("brand_id").alias("id"), F.col("brand_name").alias("name"))
    categories = read_category(spark, root).select(F.lit("category").alias("dimension"),
                                                   F.col("category_id").alias("id"), "name")
    return brands.unionByName(categories)


DESCRIBE_FIELDS = ("Gender", "Brands", "Categories", "Min price", "Max price", "Interaction date since")


def describe_segments(listed: DataFrame) -> DataFrame:
    """Six (field, value) rows per segment, as the side panel shows them."""
    values = [
        F.col("gender"),
        join_names(F.col("brand_names")),
        join_names(F.col("category_names")),
        F.col("min_price").cast("string"),
        F.col("max_price").cast("string"),
        F.date_format("min_date", "yyyy-MM-dd"),
    ]
    pairs = F.array(*[F.struct(F.lit(name).alias("field"), value.alias("value"))
                      for name, value in zip(DESCRIBE_FIELDS, values)])
    return listed.select("segment_id", F.inline(pairs))


def resolve_names(names: DataFrame, brand: DataFrame, category: DataFrame) -> DataFrame:
    """Turn (dimension, name) rows into dimension ids; unknown names get a NULL id.

    Names match exactly (case, spaces and accents matter); the dimensions are small
    and fixed, and the names are deduplicated before the lookup.
    """
    lookup = (brand.select(F.lit("brand").alias("dimension"), F.col("brand_name").alias("name"),
                           F.col("brand_id").alias("id"))
              .unionByName(category.select(F.lit("category").alias("dimension"), "name",
                                           F.col("category_id").alias("id")))
              .groupBy("dimension", "name").agg(F.min("id").alias("id")))
    return (names.select("dimension", "name").distinct()
            .join(lookup, ["dimension", "name"], "left")
            .select("dimension", "name", "id", F.col("id").isNotNull().alias("known")))


def searched_names(search_context: DataFrame) -> DataFrame:
    """Distinct brand and category names that shop searches filtered on (not 'all')."""
    pairs = F.array(F.struct(F.lit("brand").alias("dimension"), F.col("brand").alias("name")),
                    F.struct(F.lit("category").alias("dimension"), F.col("category").alias("name")))
    return (search_context.select(F.inline(pairs))
            .where(F.col("name").isNotNull() & (F.col("name") != "all"))
            .distinct())


def validate_segments(new: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Check new definitions in ascending segment_id order against earlier ones and the store.

    'empty_name' for a zero-length name (names of spaces are allowed), else
    'duplicate_name' when an earlier definition or a saved segment has exactly the
    same name. Earlier duplicates are found by comparing each row with the first id
    of its name (a partial-aggregated minimum), so a very common name never lands
    in one window partition.
    """
    first = new.groupBy("segment_name").agg(F.min("segment_id").alias("first_id"))
    checked = new.join(first, "segment_name", "left")
    taken = F.lit(False)
    if existing is not None:
        names = existing.select(F.col("segment_name").alias("taken_name")).distinct()
        checked = checked.join(names, F.col("segment_name") == F.col("taken_name"), "left")
        taken = F.col("taken_name").isNotNull()
    reason = (F.when(F.length("segment_name") == 0, F.lit("empty_name"))
              .when(taken | (F.col("segment_id") > F.col("first_id")), F.lit("duplicate_name")))
    return checked.select("segment_id", reason.isNull().alias("accepted"), reason.alias("reason"))


def _unknown_members(segments: DataFrame, ids: str, dimension: DataFrame, dim_id: str) -> DataFrame:
    members = segments.select("segment_id", F.explode(ids).alias("member_id")).distinct()
    known = dimension.select(F.col(dim_id).alias("member_id"))
    return members.join(known, "member_id", "left_anti")


def _normalized_ids(ids: Column) -> Column:
    return F.coalesce(F.array_sort(F.array_distinct(ids)), F.array().cast("array<bigint>"))


def prepare_definitions(definitions: DataFrame, brand: DataFrame, category: DataFrame) -> DataFrame:
    """Apply the form defaults, sort and deduplicate members, and drop definitions
    that name a brand or category id missing from the dimensions."""
    bad = (_unknown_members(definitions, "brand_ids", brand, "brand_id")
           .unionByName(_unknown_members(definitions, "category_ids", category, "category_id"))
           .select("segment_id").distinct())
    return (definitions.join(bad, "segment_id", "left_anti")
            .select(F.coalesce("segment_id", F.uuid()).alias("segment_id"),
                    "segment_name",
                    F.coalesce("gender", F.lit(DEFAULT_GENDER)).alias("gender"),
                    F.coalesce("min_price", F.lit(DEFAULT_MIN_PRICE)).cast("decimal(10,2)").alias("min_price"),
                    F.coalesce("max_price", F.lit(DEFAULT_MAX_PRICE)).cast("decimal(10,2)").alias("max_price"),
                    F.coalesce("min_date", F.lit(DEFAULT_MIN_DATE)).alias("min_date"),
                    _normalized_ids(F.col("brand_ids")).alias("brand_ids"),
                    _normalized_ids(F.col("category_ids")).alias("category_ids")))


def create_segments(spark: SparkSession, root: str, definitions: DataFrame) -> DataFrame:
    """Validate a batch of definitions and add the accepted ones to the store in one snapshot.

    Besides the name checks, a definition whose id is already stored, or that
    repeats an id within the batch, is rejected, so segment ids stay a key.
    """
    checkpoint_root(spark)
    current = read_segments(spark, root)
    # written once, so that every later step sees the same new ids
    definitions = definitions.withColumn("segment_id", F.coalesce("segment_id", F.uuid())).checkpoint()
    verdicts = validate_segments(definitions, current)
    repeated = definitions.groupBy("segment_id").count().where(F.col("count") > 1).select("segment_id")
    accepted = (definitions.join(verdicts.where("accepted").select("segment_id"), "segment_id", "left_semi")
                .join(current.select("segment_id"), "segment_id", "left_anti")
                .join(repeated, "segment_id", "left_anti"))
    ready = prepare_definitions(accepted, read_brand(spark, root), read_category(spark, root))
    return write_snapshot(spark, root, current.unionByName(ready))


def delete_segments(spark: SparkSession, root: str, segment_ids: Iterable[str]) -> DataFrame:
    """Remove the listed segments (and so their members) in one snapshot; unknown ids are ignored."""
    doomed = sorted(set(segment_ids))
    current = read_segments(spark, root)
    kept = current.where(~F.col("segment_id").isin(doomed)) if doomed else current
    return write_snapshot(spark, root, kept)


def check_segment_store(segments: DataFrame, brand: DataFrame, category: DataFrame) -> DataFrame:
    """Integrity violations: duplicate ids, NULL names, unknown and repeated members."""
    no_member = F.lit(None).cast("bigint").alias("member_id")
    duplicate = (segments.groupBy("segment_id").count().where(F.col("count") > 1)
                 .select("segment_id", F.lit("duplicate_id").alias("kind"), no_member))
    null_name = segments.where(F.col("segment_name").isNull()).select(
        "segment_id", F.lit("null_name").alias("kind"), no_member)
    parts = [duplicate, null_name]
    for ids, dim, dim_id, label in (("brand_ids", brand, "brand_id", "brand"),
                                    ("category_ids", category, "category_id", "category")):
        unknown = _unknown_members(segments, ids, dim, dim_id).select(
            "segment_id", F.lit(f"unknown_{label}").alias("kind"), "member_id")
        repeated = (segments.select("segment_id", F.explode(ids).alias("member_id"))
                    .groupBy("segment_id", "member_id").count().where(F.col("count") > 1)
                    .select("segment_id", F.lit(f"repeated_{label}").alias("kind"), "member_id"))
        parts += [unknown, repeated]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


def cascade_dimension_delete(segments: DataFrame, brand_ids: Iterable[int], category_ids: Iterable[int]) -> DataFrame:
    """Drop deleted brand and category ids from every segment and flag emptied lists.

    A list that had members and has none left would silently widen the segment
    to all brands or categories, so such segments are flagged ``emptied``.
    """
    gone_b = sorted(set(brand_ids))
    gone_c = sorted(set(category_ids))

    def remaining(col: str, gone: list[int]) -> Column:
        if not gone:
            return F.col(col)
        return F.filter(col, lambda x: x.isNull() | ~x.isin(gone))

    kept = segments.select("segment_id", F.col("brand_ids").alias("b0"), F.col("category_ids").alias("c0"),
                           remaining("brand_ids", gone_b).alias("brand_ids"),
                           remaining("category_ids", gone_c).alias("category_ids"))

    def emptied(before: str, after: str) -> Column:
        return F.coalesce((F.size(before) > 0) & (F.size(after) == 0), F.lit(False))

    return kept.select("segment_id", "brand_ids", "category_ids",
                       (emptied("b0", "brand_ids") | emptied("c0", "category_ids")).alias("emptied"))


def segment_stats(segments: DataFrame) -> DataFrame:
    """Number of segments and the highest all-digit segment id (0 if none)."""
    numeric = F.when(F.col("segment_id").rlike(r"^[0-9]+\z"), F.col("segment_id").try_cast("bigint"))
    return segments.agg(F.count(F.lit(1)).alias("segments"),
                        F.coalesce(F.max(numeric), F.lit(0).cast("bigint")).alias("max_numeric_id"))


__all__ = [
    "init_segment_store", "read_segments", "write_snapshot", "stored_dimensions", "list_segments",
    "describe_segments", "resolve_names", "searched_names", "validate_segments", "prepare_definitions",
    "create_segments", "delete_segments", "check_segment_store", "cascade_dimension_delete", "segment_stats",
]
