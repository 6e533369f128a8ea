"""Saved segments: rule matching and per-segment figures.

A saved segment is a predicate over product fact rows: the product gender (the
stored value lower-cased), a brand list and a category list (given as dimension
ids; an empty or missing list means no restriction), an inclusive price range and
an exclusive start date. Any NULL test fails.

Every segment is applied to the fact in one pass instead of one query per segment.
The rule table is small (one row per saved segment), so it is broadcast after its
row count is checked; each fact row is then tested only against the segments of
its own gender, inside the scan stage, with no shuffle of the fact. Above the
limit, rules are exploded into (gender, brand, category) keys and joined with a
regular shuffle join on those keys.

Per-segment figures first collapse matched rows to one row per segment, contact
tuple, user and year with map-side partial aggregation, so a hot user or a segment
holding most of the fact never funnels raw rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfold.functions.metrics import ratio
from clickfold.functions.predicates import (
    brand_in, category_in, gender_is, interacted_after, price_between,
)
from clickfold.schemas import PRODUCT_FACT_COLUMNS

# Largest rule table joined by broadcast (rules, and brand plus category names listed
# over all rules); beyond either bound the keyed shuffle join is used.
BROADCAST_RULE_LIMIT = 50_000
BROADCAST_NAME_LIMIT = 2_000_000
# Customer lifespan is the earliest year's orders scaled by this factor, per customer.
LIFESPAN_FACTOR = 20
# Theta sketches keep every hash below 2**14 distinct values, so small counts are exact.
THETA_LG_ENTRIES = 14

CONTACT_COLUMNS = ["user_full_name", "email", "phone", "address"]


def member_names(segments: DataFrame, ids_column: str, dimension: DataFrame, dim_id: str,
                 dim_name: str, out: str) -> DataFrame:
    """Sorted distinct names of the listed member ids, per segment; unknown ids are skipped."""
    members = segments.select("segment_id", F.explode(ids_column).alias("member_id"))
    names = dimension.select(F.col(dim_id).alias("member_id"), F.col(dim_name).alias("member_name"))
    return (members.join(names, "member_id")
            .groupBy("segment_id")
            .agg(F.sort_array(F.collect_set("member_name")).alias(out)))


def list_segments(segments: DataFrame, brand: DataFrame, category: DataFrame) -> DataFrame:
    """Every saved segment with its brand and category ids turned into sorted names."""
    brands = member_names(segments, "brand_ids", brand, "brand_id", "brand_name", "brand_names")
    categories = member_names(segments, "category_ids", category, "category_id", "name", "category_names")
    empty = F.array().cast("array<string>")
    return (segments.join(brands, "segment_id", "left").join(categories, "segment_id", "left")
            .select("segment_id", "segment_name", "gender", "min_price", "max_price", "min_date",
                    F.coalesce("brand_names", empty).alias("brand_names"),
                    F.coalesce("category_names", empty).alias("category_names")))


def _unrestricted(ids: Column) -> Column:
    return ids.isNull() | (F.size(ids) == 0)


def segment_rules(segments: DataFrame, brand: DataFrame, category: DataFrame) -> DataFrame:
    """One matching rule per saved segment: lower-cased gender key, bounds and name lists."""
    listed = list_segments(segments, brand, category)
    flags = segments.select("segment_id",
                            _unrestricted(F.col("brand_ids")).alias("any_brand"),
                            _unrestricted(F.col("category_ids")).alias("any_category"))
    return (listed.join(flags, "segment_id")
            .select("segment_id", F.lower("gender").alias("gender_key"), "min_price", "max_price",
                    "min_date", "any_brand", "brand_names", "any_category", "category_names"))


def _bounds_filter(fact: DataFrame, rules: DataFrame) -> tuple[DataFrame, int, int]:
    """Prefilter the fact with the union of all rules' price and date bounds.

    The bounds are literals by the time the plan runs, so Catalyst pushes them
    through the fact joins into the Parquet scans. Also returns the rule count and
    the number of names the rules list, which bound the size of a broadcast.
    """
    stats = rules.agg(F.count(F.lit(1)).alias("n"), F.min("min_price").alias("lo"),
                      F.max("max_price").alias("hi"), F.min("min_date").alias("since"),
                      F.sum(F.size("brand_names") + F.size("category_names")).alias("names")).first()
    n, names = int(stats["n"] or 0), int(stats["names"] or 0)
    if not n or stats["lo"] is None or stats["hi"] is None or stats["since"] is None:
        return fact.where(F.lit(False)), n, names
    narrowed = fact.where(
        F.col("gender").isNotNull()
        & F.col("price").between(F.lit(stats["lo"]), F.lit(stats["hi"]))
        & interacted_after(stats["since"]))
    return narrowed, n, names


def match_segments(fact: DataFrame, rules: DataFrame, broadcast_limit: int = BROADCAST_RULE_LIMIT,
                   name_limit: int = BROADCAST_NAME_LIMIT) -> DataFrame:
    """Fact rows paired with every segment whose rule they satisfy (fact columns + segment_id).

    Columns beyond the standard fact (such as quantity) are carried along; those that no rule tests may be missing.
    """
    narrowed, n_rules, n_names = _bounds_filter(fact, rules)
    kept = ([c for c in PRODUCT_FACT_COLUMNS if c in fact.columns]
            + [c for c in fact.columns if c not in PRODUCT_FACT_COLUMNS])
    if n_rules <= broadcast_limit and n_names <= name_limit:
        f = narrowed.alias("f")
        r = F.broadcast(rules).alias("r")
        cond = ((F.col("f.gender") == F.col("r.gender_key"))
                & (F.col("r.any_brand") | F.array_contains(F.col("r.brand_names"), F.col("f.brand_name")))
                & (F.col("r.any_category")
                   | F.array_contains(F.col("r.category_names"), F.col("f.category")))
                & F.col("f.price").between(F.col("r.min_price"), F.col("r.max_price"))
                & (F.col("f.interaction_date") > F.col("r.min_date")))
        return (f.join(r, cond, "inner")
                .select(*[F.col(f"f.{c}") for c in kept], F.col("r.segment_id")))
    return _match_by_keys(narrowed, rules, kept)


def _match_by_keys(fact: DataFrame, rules: DataFrame, kept: list[str]) -> DataFrame:
    """Shuffle-join form of the match for very large rule tables.

    Each rule becomes one key row per (brand, category) name pair, with an "any"
    flag in place of an unrestricted list; each fact row offers its four possible
    keys (specific or any, for brand and for category). A rule and a row meet on
    exactly one key, so every match appears once.
    """
    wildcard = F.array(F.lit(None).cast("string"))
    keyed_rules = (rules
                   .withColumn("bkey", F.explode(F.when(F.col("any_brand"), wildcard)
                                                 .otherwise(F.col("brand_names"))))
                   .withColumn("ckey", F.explode(F.when(F.col("any_category"), wildcard)
                                                 .otherwise(F.col("category_names"))))
                   .select("segment_id", "gender_key", "min_price", "max_price", "min_date",
                           F.col("any_brand").alias("bany"), F.coalesce("bkey", F.lit("")).alias("bkey"),
                           F.col("any_category").alias("cany"), F.coalesce("ckey", F.lit("")).alias("ckey")))
    b, c = F.col("brand_name"), F.col("category")
    variants = F.array(
        F.struct(F.lit(False).alias("bany"), b.alias("bkey"), F.lit(False).alias("cany"), c.alias("ckey")),
        F.struct(F.lit(True).alias("bany"), F.lit("").alias("bkey"), F.lit(False).alias("cany"), c.alias("ckey")),
        F.struct(F.lit(False).alias("bany"), b.alias("bkey"), F.lit(True).alias("cany"), F.lit("").alias("ckey")),
        F.struct(F.lit(True).alias("bany"), F.lit("").alias("bkey"), F.lit(True).alias("cany"), F.lit("").alias("ckey")),
    )
    keyed_fact = fact.select("*", F.inline(variants))
    f, r = keyed_fact.alias("f"), keyed_rules.alias("r")
    cond = ((F.col("f.gender") == F.col("r.gender_key")) & (F.col("f.bany") == F.col("r.bany"))
            & (F.col("f.bkey") == F.col("r.bkey")) & (F.col("f.cany") == F.col("r.cany"))
            & (F.col("f.ckey") == F.col("r.ckey"))
            & F.col("f.price").between(F.col("r.min_price"), F.col("r.max_price"))
            & (F.col("f.interaction_date") > F.col("r.min_date")))
    return (f.join(r, cond, "inner")
            .select(*[F.col(f"f.{col}") for col in kept], F.col("r.segment_id")))


def matched_pairs(matched: DataFrame) -> DataFrame:
    """The segment and fact-row pairs in their reported form."""
    return matched.select("segment_id", "root_id_event", "user_id", "action", "price", "interaction_date")


def segment_events(fact: DataFrame, gender: str, brands: list[str], categories: list[str],
                   min_price, max_price, since) -> DataFrame:
    """Fact rows of one segment given as literal parameters (pushed down to the scans).

    An empty brand or category list means no restriction; the gender parameter is
    lower-cased, the fact's gender is not.
    """
    return fact.where(gender_is(gender) & brand_in(brands) & category_in(categories)
                      & price_between(min_price, max_price) & interacted_after(since))


def segment_grain(matched: DataFrame, use_quantity: bool = False) -> DataFrame:
    """Matched rows collapsed per segment, contact tuple, user and year.

    Revenue sums the unit price of checkout rows; with ``use_quantity`` it sums
    price times the cart line quantity instead (the fact must carry quantity).
    """
    is_checkout = F.col("action") == "checkout"
    amount = (F.col("price") * F.coalesce(F.col("quantity"), F.lit(0))) if use_quantity else F.col("price")
    return (matched
            .groupBy("segment_id", *CONTACT_COLUMNS, "user_id", "year")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(is_checkout).alias("orders"),
                 F.sum(F.when(is_checkout, amount)).alias("revenue")))


def segment_kpis(matched: DataFrame, segments: DataFrame, lifespan_factor: int = LIFESPAN_FACTOR,
                 use_quantity: bool = False) -> DataFrame:
    """Customers, buyers, orders, revenue and the derived value ratios for every saved segment.

    A segment with no matched rows still gets a row, with every figure 0.
    """
    return kpis_from_grain(segment_grain(matched, use_quantity), segments, lifespan_factor)


def segment_daily_kpis(matched: DataFrame) -> DataFrame:
    """Per segment and interaction date: events, checkouts, checkout revenue and conversion.

    Days without matched rows are absent. The grouping keys are low in cardinality
    per segment, so partial aggregation shuffles one row per key and task.
    """
    is_checkout = F.col("action") == "checkout"
    return (matched.groupBy("segment_id", "interaction_date")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(is_checkout).alias("orders"),
                 F.coalesce(F.sum(F.when(is_checkout, F.col("price"))), F.lit(0))
                 .cast("decimal(20,2)").alias("revenue"))
            .withColumn("conversion_rate", ratio(F.col("orders"), F.col("events"))))


def segment_monthly_customers(matched: DataFrame) -> DataFrame:
    """Per segment and calendar month: distinct contact tuples and distinct buyers.

    Matched rows are first reduced per (segment, month, contact, user) with
    map-side combining; one grouping-sets pass then yields the distinct contacts
    and the distinct users of each month, counted per segment and month.
    """
    month = F.trunc("interaction_date", "month").alias("month")
    grain = (matched.groupBy("segment_id", month, *CONTACT_COLUMNS, "user_id")
             .agg(F.count_if(F.col("action") == "checkout").alias("orders")))
    per_set = (grain.groupingSets([["segment_id", "month", *CONTACT_COLUMNS], ["segment_id", "month", "user_id"]],
                                  "segment_id", "month", *CONTACT_COLUMNS, "user_id")
               .agg(F.sum("orders").alias("orders"),
                    (F.grouping("email") == 0).alias("is_contact"),
                    (F.grouping("user_id") == 0).alias("is_user")))
    return (per_set.groupBy("segment_id", "month")
            .agg(F.count_if(F.col("is_contact")).alias("customers"),
                 F.count_if(F.col("is_user") & F.col("user_id").isNotNull() & (F.col("orders") > 0)).alias("buyers")))


def repeat_buyers(matched: DataFrame, segments: DataFrame) -> DataFrame:
    """Per segment: buyers, and buyers with checkouts in more than one calendar month.

    Checkouts are first reduced to distinct (segment, user, month) with map-side
    combining, so a very active user adds one row per month, not per checkout.
    """
    months = (matched.where((F.col("action") == "checkout") & F.col("user_id").isNotNull())
              .select("segment_id", "user_id", F.trunc("interaction_date", "month").alias("month"))
              .distinct())
    per_user = months.groupBy("segment_id", "user_id").agg(F.count(F.lit(1)).alias("months"))
    counts = per_user.groupBy("segment_id").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("months") > 1).alias("repeat_buyers"))
    zero = F.lit(0).cast("long")
    return (segments.select("segment_id").join(counts, "segment_id", "left")
            .select("segment_id", F.coalesce("buyers", zero).alias("buyers"),
                    F.coalesce("repeat_buyers", zero).alias("repeat_buyers"),
                    ratio(F.coalesce("repeat_buyers", zero), F.coalesce("buyers", zero)).alias("repeat_share")))


def kpis_from_grain(grain: DataFrame, segments: DataFrame, lifespan_factor: int = LIFESPAN_FACTOR) -> DataFrame:
    """Segment KPIs from per (segment, contact, user, year) counts, which batch and
    streaming jobs both maintain.

    One grouping-sets aggregation gives, per segment, its yearly sums, its distinct
    contact tuples and its distinct users; one more aggregation per segment turns
    them into totals, distinct counts and the earliest year's orders. The plan is a
    single linear chain, so the fact and the match are computed once.
    """
    per_set = (grain.groupingSets([["segment_id", "year"], ["segment_id", *CONTACT_COLUMNS],
                                   ["segment_id", "user_id"]],
                                  "segment_id", "year", *CONTACT_COLUMNS, "user_id")
               .agg(F.sum("events").alias("events"), F.sum("orders").alias("orders"),
                    F.sum("revenue").alias("revenue"),
                    (F.grouping("year") == 0).alias("is_year"),
                    (F.grouping("email") == 0).alias("is_contact"),
                    (F.grouping("user_id") == 0).alias("is_user")))
    year_with_orders = F.col("is_year") & (F.col("orders") > 0)
    totals = per_set.groupBy("segment_id").agg(
        F.sum(F.when(F.col("is_year"), F.col("events"))).alias("events"),
        F.count_if(F.col("is_contact")).alias("customers"),
        F.count_if(F.col("is_user") & F.col("user_id").isNotNull() & (F.col("orders") > 0)).alias("buyers"),
        F.sum(F.when(F.col("is_year"), F.col("orders"))).alias("orders"),
        F.sum(F.when(F.col("is_year"), F.col("revenue"))).alias("revenue"),
        F.min_by(F.when(year_with_orders, F.col("orders")),
                 F.when(year_with_orders, F.col("year"))).alias("earliest_year_orders"))
    zero = F.lit(0).cast("long")
    base = (segments.select("segment_id", "segment_name")
            .join(totals, "segment_id", "left")
            .select("segment_id", "segment_name",
                    F.coalesce("events", zero).alias("events"),
                    F.coalesce("customers", zero).alias("customers"),
                    F.coalesce("buyers", zero).alias("buyers"),
                    F.coalesce("orders", zero).alias("orders"),
                    F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
                    F.coalesce("earliest_year_orders", zero).cast("long").alias("earliest_year_orders")))
    aov = ratio(F.col("revenue"), F.col("orders"))
    frequency = ratio(F.col("orders"), F.col("customers"))
    lifespan = ratio(F.col("earliest_year_orders") * F.lit(lifespan_factor), F.col("customers"))
    return (base
            .withColumn("avg_order_value", aov)
            .withColumn("purchase_frequency", frequency)
            .withColumn("customer_lifespan", lifespan)
            .withColumn("lifetime_value",
                        F.col("avg_order_value") * F.col("purchase_frequency") * F.col("customer_lifespan"))
            .withColumn("conversion_rate", ratio(F.col("orders"), F.col("events"))))


def _whole_ratio(num: Column, den: Column) -> Column:
    """num / den as the nearest whole number, halves to even, from whole numbers alone; 0 when den is 0."""
    num, den = num.cast("decimal(38,0)"), F.when(den > 0, den).cast("decimal(38,0)")
    rest = F.pmod(num, den)
    floor = ((num - rest) / den).cast("decimal(30,0)")
    up = (rest > den - rest) | ((rest == den - rest) & (F.pmod(floor, F.lit(2)) == 1))
    return F.coalesce(floor + up.cast("int"), F.lit(0))


def rounded_kpis(kpis: DataFrame) -> DataFrame:
    """Dashboard form: money to two places (halves to even), conversion as a whole percent.

    Each figure is rounded once, from whole cents and counts (lifetime value is
    revenue * 20 * earliest-year orders / customers squared), so neither binary float
    noise nor an earlier rounding moves a value that lies near a half.
    """
    cents = (F.col("revenue") * 100).cast("decimal(22,0)")
    customers = F.col("customers").cast("decimal(18,0)")

    def money(num: Column, den: Column) -> Column:
        return (_whole_ratio(num, den) / 100).cast("decimal(20,2)")

    return kpis.select(
        "segment_id", "segment_name", "customers", "revenue",
        money(cents * F.col("earliest_year_orders").cast("decimal(12,0)") * F.lit(LIFESPAN_FACTOR),
              customers * customers).alias("lifetime_value"),
        money(cents, F.col("orders")).alias("avg_order_value"),
        _whole_ratio(F.col("orders") * 100, F.col("events")).cast("int").alias("conversion_percent"))


def segment_customers(matched: DataFrame) -> DataFrame:
    """Distinct contact tuples of every segment; NULL fields are values, text compared exactly."""
    return matched.select("segment_id", *CONTACT_COLUMNS).distinct()


def segment_checkouts_by_year(matched: DataFrame) -> DataFrame:
    """Matched checkout rows per segment and UTC year."""
    return (matched.where(F.col("action") == "checkout")
            .groupBy("segment_id", "year").agg(F.count(F.lit(1)).alias("orders"))
            .select("segment_id", F.col("year").cast("int").alias("year"), "orders"))


def segment_action_counts(matched: DataFrame) -> DataFrame:
    """Matched rows per segment and action (NULL action its own group)."""
    return matched.groupBy("segment_id", "action").agg(F.count(F.lit(1)).alias("events"))


FUNNEL_STAGES = [
    (1, "Website visit", None),
    (2, "View product", "view"),
    (3, "Add to cart/wishlist", "add"),
    (4, "Checkout", "checkout"),
]


def _stage_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("s1")]
    aggs += [F.count_if(F.col("action") == action).alias(f"s{stage}")
             for stage, _, action in FUNNEL_STAGES if action]
    return df.groupBy(*keys).agg(*aggs)


def segment_funnel(matched: DataFrame, segments: DataFrame) -> DataFrame:
    """Four funnel stages per saved segment; missing stages are 0."""
    counts = _stage_counts(matched, ["segment_id"])
    stages = F.array(*[F.struct(F.lit(stage).alias("stage"),
                                F.coalesce(F.col(f"s{stage}"), F.lit(0).cast("long")).alias("events"))
                       for stage, _, _ in FUNNEL_STAGES])
    return (segments.select("segment_id").join(counts, "segment_id", "left")
            .select("segment_id", F.inline(stages)))


def segment_hourly_actions(matched: DataFrame) -> DataFrame:
    """Matched rows per segment, shifted hour and action."""
    return matched.groupBy("segment_id", "hour_of_day", "action").agg(F.count(F.lit(1)).alias("events"))


def segment_reach_approx(matched: DataFrame, segments: DataFrame,
                         lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """Approximate customers and buyers per segment from mergeable theta sketches.

    Each contact tuple is hashed from its JSON array form (so NULL positions are
    kept apart). Sketches merge across partitions, so the count needs no shuffle of
    distinct values; results are exact below 2**lg_entries distinct values.
    """
    contact = F.to_json(F.array(*CONTACT_COLUMNS))
    # sketches skip empty texts, so every id gets a character in front
    buyer = F.when(F.col("action") == "checkout", F.concat(F.lit("u"), F.col("user_id")))
    sketches = (matched
                .select("segment_id", contact.alias("contact"), buyer.alias("buyer"))
                .groupBy("segment_id")
                .agg(F.theta_sketch_agg("contact", lg_entries).alias("cs"),
                     F.theta_sketch_agg("buyer", lg_entries).alias("bs")))
    zero = F.lit(0).cast("long")
    estimates = sketches.select(
        "segment_id",
        F.theta_sketch_estimate("cs").cast("long").alias("customers"),
        F.theta_sketch_estimate("bs").cast("long").alias("buyers"))
    return (segments.select("segment_id").join(estimates, "segment_id", "left")
            .select("segment_id", F.coalesce("customers", zero).alias("customers"),
                    F.coalesce("buyers", zero).alias("buyers")))


def segment_report(listed: DataFrame, rounded: DataFrame) -> DataFrame:
    """Readable definition plus key figures, one row per saved segment."""
    return (listed.join(rounded.drop("segment_name"), "segment_id", "left")
            .select("segment_id", "segment_name", "gender", "min_price", "max_price", "min_date",
                    F.array_join("brand_names", ", ").alias("brands"),
                    F.array_join("category_names", ", ").alias("categories"),
                    "customers", "revenue", "lifetime_value", "avg_order_value", "conversion_percent"))
