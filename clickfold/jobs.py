"""Runnable reports: each function takes a session and the folder holding the tables.

These are the entry points a scheduler or notebook calls. Each reads the tables it
needs with declared schemas, composes the operators and returns a lazy DataFrame;
the caller decides whether to collect, show or write it. Jobs that must write
(fact tables, the segment store, streaming checkpoints) write under the session's
checkpoint folder (see :mod:`clickfold.session`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.operators import (
    attribution, clusters, contact_history, cross_selling, customers, emit, lookalikes, repairs, sessions, wishlists,
)
from clickfold.operators import baskets as bsk
from clickfold.operators import catalog as cat
from clickfold.operators import envelopes as env
from clickfold.operators import reports as rep
from clickfold.operators import search_terms as terms
from clickfold.operators import segments as seg
from clickfold.operators import store
from clickfold.plans import search_fact as sf
from clickfold.plans.erasure import erase_users as erase_from_tables
from clickfold.plans.product_fact import (
    fact_join_coverage, in_time_zone, product_fact_from, read_product_fact, write_product_fact,
)
from clickfold.plans.fact_schema import PRODUCT_FACT_SCHEMA
from clickfold.plans.refresh import event_dates, refresh_product_fact
from clickfold.plans.warehouse import daily_run, recover_envelopes as recover_into_warehouse
from clickfold.session import checkpoint_root, fresh_dir
from clickfold.streaming import facts as sfacts
from clickfold.streaming import hourly as shourly
from clickfold.streaming import ingest as singest
from clickfold.streaming import segment_kpis as skpis
from clickfold.sources import sql
from clickfold.sources.tables import product_inputs, read_table, read_tables, write_table
from clickfold.streaming.sources import read_stream


#: Session setting that names a stored product fact for the reports to read.
STORED_FACT = "clickfold.product_fact"


def product_fact(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 30-column product fact: the stored one that the session names, else built from the entity tables."""
    stored = spark.conf.get(STORED_FACT, None)
    return read_product_fact(spark, stored) if stored else built_product_fact(spark, table_dir)


def built_product_fact(spark: SparkSession, table_dir: str) -> DataFrame:
    """The product fact joined anew from the five entity tables (not written)."""
    return product_fact_from(product_inputs(spark, table_dir))


def _segment_tables(spark: SparkSession, table_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, table_dir, "saved_segment"), read_table(spark, table_dir, "brand"),
            read_table(spark, table_dir, "category"))


def _matched(spark: SparkSession, table_dir: str) -> tuple[DataFrame, DataFrame]:
    segments, brand, category = _segment_tables(spark, table_dir)
    rules = seg.segment_rules(segments, brand, category)
    return seg.match_segments(product_fact(spark, table_dir), rules), segments


def segment_kpis(spark: SparkSession, table_dir: str) -> DataFrame:
    """Flagship: customers, buyers, orders, revenue, order value, frequency, lifespan,
    lifetime value and conversion for every saved segment."""
    matched, segments = _matched(spark, table_dir)
    return seg.segment_kpis(matched, segments)


def segment_kpis_by_quantity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Segment KPIs with revenue counted as unit price times cart line quantity."""
    segments, brand, category = _segment_tables(spark, table_dir)
    fact = product_fact_from(product_inputs(spark, table_dir), with_quantity=True)
    matched = seg.match_segments(fact, seg.segment_rules(segments, brand, category))
    return seg.segment_kpis(matched, segments, use_quantity=True)


def segment_daily_kpis(spark: SparkSession, table_dir: str) -> DataFrame:
    """Daily events, orders, revenue and conversion of every saved segment."""
    matched, _ = _matched(spark, table_dir)
    return seg.segment_daily_kpis(matched)


def segment_monthly_customers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct customers and buyers of every saved segment per calendar month."""
    matched, _ = _matched(spark, table_dir)
    return seg.segment_monthly_customers(matched)


def repeat_buyers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per saved segment, buyers who check out in more than one calendar month."""
    matched, segments = _matched(spark, table_dir)
    return seg.repeat_buyers(matched, segments)


def segment_kpis_rounded(spark: SparkSession, table_dir: str) -> DataFrame:
    """Segment KPIs as the dashboard shows them: money to cents, conversion in whole percent."""
    return seg.rounded_kpis(segment_kpis(spark, table_dir))


def match_segments(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every (segment, fact row) pair where the row satisfies the segment's rule."""
    matched, _ = _matched(spark, table_dir)
    return seg.matched_pairs(matched)


def segment_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fact rows of one ad-hoc segment: women's products of three brands in two categories,
    priced 50 to 500, after 2022-06-30."""
    return seg.segment_events(product_fact(spark, table_dir), "Female",
                              ["Norrvik", "Caldera & Co", "O'Malley Knit"], ["jeans", "shoes"],
                              50, 500, dt.date(2022, 6, 30))


def segment_customers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct contact tuples of everyone with a matching event, per saved segment."""
    matched, _ = _matched(spark, table_dir)
    return seg.segment_customers(matched)


def segment_checkouts_by_year(spark: SparkSession, table_dir: str) -> DataFrame:
    """Checkout counts per saved segment and calendar year."""
    matched, _ = _matched(spark, table_dir)
    return seg.segment_checkouts_by_year(matched)


def segment_action_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Event counts per saved segment and action."""
    matched, _ = _matched(spark, table_dir)
    return seg.segment_action_counts(matched)


def segment_funnel(spark: SparkSession, table_dir: str) -> DataFrame:
    """The four-stage funnel per saved segment."""
    matched, segments = _matched(spark, table_dir)
    return seg.segment_funnel(matched, segments)


def segment_hourly_actions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hourly action counts per saved segment."""
    matched, _ = _matched(spark, table_dir)
    return seg.segment_hourly_actions(matched)


def segment_reach_approx(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sketch-based customer and buyer counts per saved segment."""
    matched, segments = _matched(spark, table_dir)
    return seg.segment_reach_approx(matched, segments)


def segment_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Readable definition and rounded key figures of every saved segment."""
    segments, brand, category = _segment_tables(spark, table_dir)
    listed = seg.list_segments(segments, brand, category)
    return seg.segment_report(listed, segment_kpis_rounded(spark, table_dir))


def fact_join_coverage_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which entity rows each product event has and how many fact rows it yields."""
    t = product_inputs(spark, table_dir)
    return fact_join_coverage(t["product_event"], t["product_entity"], t["user_entity"],
                              t["device_context"], t["geo_context"])


def build_product_fact(spark: SparkSession, table_dir: str) -> DataFrame:
    """Daily batch job: build the product fact, print a preview, write it partitioned by
    date to a new table (never replacing one) and return the table as written."""
    return write_product_fact(built_product_fact(spark, table_dir), fresh_dir(spark, "product_fact"))


def refresh_product_fact_all_dates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Refresh every date that holds product events into a fresh fact table and return it.

    A refresh of all dates into an empty table rebuilds the whole fact; scheduled
    runs pass only the dates that received new rows.
    """
    tables = product_inputs(spark, table_dir)
    path = fresh_dir(spark, "product_fact_refresh")
    return refresh_product_fact(spark, tables, path, event_dates(tables["product_event"]))


def build_search_fact(spark: SparkSession, table_dir: str) -> DataFrame:
    """Batch job: pair searches with their user context, write the search fact as a new
    table and return it as written."""
    fact = sf.build_search_fact(read_table(spark, table_dir, "user_entity"),
                                read_table(spark, table_dir, "search_context"))
    path = fresh_dir(spark, "search_fact")
    write_table(fact, path)
    return spark.read.schema(fact.schema).parquet(path)


def search_fact(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 16-column search fact (not written)."""
    return sf.build_search_fact(read_table(spark, table_dir, "user_entity"),
                                read_table(spark, table_dir, "search_context"))


def enrich_search_fact(spark: SparkSession, table_dir: str) -> DataFrame:
    """Search fact plus device and location, written as a new table and returned."""
    enriched = sf.enrich_search_fact(search_fact(spark, table_dir),
                                     read_table(spark, table_dir, "device_context"),
                                     read_table(spark, table_dir, "geo_context"))
    path = fresh_dir(spark, "search_fact_enriched")
    write_table(enriched, path)
    return spark.read.schema(enriched.schema).parquet(path)


def action_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Shop-wide fact rows per action."""
    return rep.action_counts(product_fact(spark, table_dir))


def shop_funnel(spark: SparkSession, table_dir: str) -> DataFrame:
    """Shop-wide four-stage funnel."""
    return rep.shop_funnel(product_fact(spark, table_dir))


def funnel_percent(spark: SparkSession, table_dir: str) -> DataFrame:
    """Funnel stages as percentages of the first stage."""
    return rep.funnel_percent(product_fact(spark, table_dir))


def gender_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fact rows per product gender."""
    return rep.gender_counts(product_fact(spark, table_dir))


def gender_share(spark: SparkSession, table_dir: str) -> DataFrame:
    """Male and female shares for the pie chart."""
    return rep.gender_share(product_fact(spark, table_dir))


def checkouts_by_rating(spark: SparkSession, table_dir: str) -> DataFrame:
    """Checkouts per product rating."""
    return rep.checkouts_by(product_fact(spark, table_dir), "rating")


def checkouts_by_device(spark: SparkSession, table_dir: str) -> DataFrame:
    """Checkouts per device type."""
    return rep.checkouts_by(product_fact(spark, table_dir), "device_name")


def checkouts_by_agent(spark: SparkSession, table_dir: str) -> DataFrame:
    """Checkouts per browser."""
    return rep.checkouts_by(product_fact(spark, table_dir), "agent_name")


def checkouts_by_os(spark: SparkSession, table_dir: str) -> DataFrame:
    """Checkouts per operating system."""
    return rep.checkouts_by(product_fact(spark, table_dir), "operating_system_name")


def checkout_breakdowns(spark: SparkSession, table_dir: str) -> DataFrame:
    """All four checkout breakdowns from one pass over the fact."""
    return rep.checkout_breakdowns(product_fact(spark, table_dir))


def hourly_actions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fact rows per shifted hour and action."""
    return rep.hourly_actions(product_fact(spark, table_dir))


def hourly_pivot(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hourly counts with one column per action."""
    return rep.hourly_pivot(product_fact(spark, table_dir))


def hour_histogram(spark: SparkSession, table_dir: str) -> DataFrame:
    """Histogram of checkout hours in bins of 0.1."""
    return rep.hour_histogram(product_fact(spark, table_dir), "checkout")


def hour_density(spark: SparkSession, table_dir: str) -> DataFrame:
    """Kernel density curve of checkout hours."""
    return rep.hour_density(product_fact(spark, table_dir), "checkout")


def event_locations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Coordinates of viewed, added, removed and checked-out products."""
    return rep.event_locations(product_fact(spark, table_dir))


def hex_density(spark: SparkSession, table_dir: str) -> DataFrame:
    """Located events per 200 m hexagon around the home city."""
    return rep.hex_density(product_fact(spark, table_dir))


def search_term_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 20 most frequent search words, English stop words left out."""
    return terms.search_term_counts(search_fact(spark, table_dir))


def _segment_store(spark: SparkSession, table_dir: str) -> str:
    """A new store under the checkpoint folder, with dimensions loaded and no segments."""
    root = fresh_dir(spark, "segment_store")
    store.init_segment_store(spark, root, read_table(spark, table_dir, "brand"),
                             read_table(spark, table_dir, "category"))
    return root


def init_segment_store(spark: SparkSession, table_dir: str) -> DataFrame:
    """Create a segment store with its brand and category dimensions; return the dimensions."""
    root = _segment_store(spark, table_dir)
    return store.init_segment_store(spark, root, read_table(spark, table_dir, "brand"),
                                    read_table(spark, table_dir, "category"))


def list_segments(spark: SparkSession, table_dir: str) -> DataFrame:
    """All saved segments with brand and category names, as the segment picker lists them."""
    return seg.list_segments(*_segment_tables(spark, table_dir))


def describe_segments(spark: SparkSession, table_dir: str) -> DataFrame:
    """The six field and value pairs describing each saved segment."""
    return store.describe_segments(seg.list_segments(*_segment_tables(spark, table_dir)))


def resolve_segment_names(spark: SparkSession, table_dir: str) -> DataFrame:
    """Brand and category names used in shop searches, resolved to dimension ids."""
    names = store.searched_names(read_table(spark, table_dir, "search_context"))
    return store.resolve_names(names, read_table(spark, table_dir, "brand"),
                               read_table(spark, table_dir, "category"))


def validate_segments(spark: SparkSession, table_dir: str) -> DataFrame:
    """Check the saved segments as a batch of new definitions (empty and repeated names)."""
    return store.validate_segments(read_table(spark, table_dir, "saved_segment"))


def create_segments(spark: SparkSession, table_dir: str) -> DataFrame:
    """Load the saved segments as one batch of definitions into a new, empty store."""
    root = _segment_store(spark, table_dir)
    return store.create_segments(spark, root, read_table(spark, table_dir, "saved_segment"))


# Segments removed by the delete job: the two old numeric ids and one id not in the store.
DELETED_SEGMENT_IDS = ("7", "12", "no-such-segment")


def delete_segments(spark: SparkSession, table_dir: str) -> DataFrame:
    """Copy the saved segments into a new store, then delete a batch of them atomically."""
    root = _segment_store(spark, table_dir)
    store.write_snapshot(spark, root, read_table(spark, table_dir, "saved_segment"))
    return store.delete_segments(spark, root, DELETED_SEGMENT_IDS)


def check_segment_store(spark: SparkSession, table_dir: str) -> DataFrame:
    """Integrity violations of the saved segments against the dimensions."""
    return store.check_segment_store(*_segment_tables(spark, table_dir))


# Dimension members removed by the cascade job.
DELETED_BRAND_IDS = (1, 5)
DELETED_CATEGORY_IDS = (4000,)


def cascade_dimension_delete(spark: SparkSession, table_dir: str) -> DataFrame:
    """Saved segments after deleting brands 1 and 5 and category 4000, with emptied lists flagged."""
    return store.cascade_dimension_delete(read_table(spark, table_dir, "saved_segment"),
                                          DELETED_BRAND_IDS, DELETED_CATEGORY_IDS)


def segment_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Number of saved segments and the highest numeric id."""
    return store.segment_stats(read_table(spark, table_dir, "saved_segment"))


def product_entities(spark: SparkSession, table_dir: str) -> DataFrame:
    """Catalog documents flattened to the tracked product fields."""
    return cat.product_entities(read_table(spark, table_dir, "product_doc"))


def product_display_fields(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stars, stock label, default size and size count per product."""
    return cat.display_fields(read_table(spark, table_dir, "product_doc"))


def normalize_requests(spark: SparkSession, table_dir: str) -> DataFrame:
    """Shop page URLs parsed into normalized search filters."""
    return cat.normalize_requests(read_table(spark, table_dir, "shop_request"))


def search_catalog(spark: SparkSession, table_dir: str) -> DataFrame:
    """The page of ten products every shop request shows."""
    return cat.search_catalog(normalize_requests(spark, table_dir), read_table(spark, table_dir, "product_doc"))


def log_searches(spark: SparkSession, table_dir: str) -> DataFrame:
    """The search-context record each shop request logs, with its page length."""
    normalized = normalize_requests(spark, table_dir)
    results = cat.search_catalog(normalized, read_table(spark, table_dir, "product_doc"))
    return cat.log_searches(normalized, results)


def _basket_events(spark: SparkSession, table_dir: str, target: str | None = None) -> DataFrame:
    """Cleaned events for replaying carts and wishlists.

    State replay reads the events twice (last reset per pair, then the additions
    after it). With a ``target`` (cart or wishlist), its small projected event set is
    therefore written once to the checkpoint folder.
    """
    checkpoint_root(spark)
    t = read_tables(spark, table_dir, "product_event", "product_entity", "user_entity")
    events = bsk.basket_events(t["product_event"], t["product_entity"], t["user_entity"], target)
    return events.checkpoint(eager=True) if target else events


def cart_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """Open cart lines of every user, replayed from cart events."""
    return bsk.cart_state(_basket_events(spark, table_dir, "cart"))


def cart_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Lines, items and value of every open cart."""
    return bsk.cart_totals(bsk.cart_state(_basket_events(spark, table_dir, "cart")))


def wishlist_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """Wishlist entries of every user, replayed from wishlist events."""
    return bsk.wishlist_state(_basket_events(spark, table_dir, "wishlist"))


def wishlist_membership(spark: SparkSession, table_dir: str) -> DataFrame:
    """For every product view, whether the product was on the viewer's wishlist."""
    return bsk.wishlist_membership(_basket_events(spark, table_dir))


def validate_envelopes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Verdict for every raw tracker envelope; the rejected ones are stored whole, with their reason.

    Envelopes are parsed once: one write stores all verdicts, and its ``is_valid=false`` part is the quarantine.
    """
    checked = env.with_reason(read_table(spark, table_dir, "tracker_payload")).withColumn("is_valid", F.col("reason").isNull())
    whole = [F.when(~F.col("is_valid"), F.col(c)).alias(c) for c in ("event", "context")]
    verdicts = checked.select("event_id", "collector_tstamp", "reason", *whole, "is_valid")
    path = fresh_dir(spark, "verdicts")
    write_table(verdicts, path, partition_by=["is_valid"])
    return spark.read.schema(verdicts.schema).parquet(path).select("event_id", "collector_tstamp", "is_valid", "reason")


def shred_envelopes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Land valid envelopes in per-schema entity tables; return the product entity rows."""
    payload = read_table(spark, table_dir, "tracker_payload")
    valid = env.with_reason(payload).where(F.col("reason").isNull()).drop("reason")
    root = fresh_dir(spark, "landed")
    env.land(valid, root)
    return spark.read.parquet(f"{root}/product_entity")


def to_envelopes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Tracker envelopes rebuilt from the product event, product, user and location tables."""
    t = read_tables(spark, table_dir, "product_event", "product_entity", "user_entity", "geo_context")
    return env.to_envelopes(t["product_event"], {k: t[k] for k in ("product_entity", "user_entity", "geo_context")})


def _await(*queries) -> None:
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def _stream_session(spark: SparkSession) -> SparkSession:
    """A session for starting streaming queries, sharing the caller's SparkContext.

    A streaming query fixes its number of state partitions when it first starts, and
    every stateful operator keeps one state store per partition. The child session
    sets that number to the cluster's default parallelism (its total task slots)
    rather than inheriting a batch shuffle setting, and leaves the caller's session
    settings untouched.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(spark.sparkContext.defaultParallelism))
    session.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    return session


def _stream_fact_into(spark: SparkSession, table_dir: str, root: str) -> str:
    out = f"{root}/fact"
    _await(sfacts.start_product_fact(sfacts.product_streams(spark, table_dir), out, f"{root}/checkpoints/fact"))
    return out


def stream_product_fact(spark: SparkSession, table_dir: str) -> DataFrame:
    """Run the streaming product fact over everything available and return the appended table."""
    root = fresh_dir(spark, "stream_product_fact")
    return read_product_fact(spark, _stream_fact_into(spark, table_dir, root))


def stream_hourly_actions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Run the hourly event counter over the product event stream and return its current counts."""
    root = fresh_dir(spark, "stream_hourly_actions")
    events = read_stream(_stream_session(spark), table_dir, "product_event")
    _await(shourly.start_hourly_actions(events, f"{root}/counts", f"{root}/checkpoint"))
    return shourly.read_hourly_actions(spark, f"{root}/counts")


def ingest_tracker_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """Validate, deduplicate and land the tracker envelope stream; return the landed events."""
    root = fresh_dir(spark, "ingest")
    payload = read_stream(_stream_session(spark), table_dir, "tracker_payload")
    _await(*singest.start_ingest(payload, root, f"{root}/checkpoints"))
    return singest.landed_events(spark, root)


def stream_segment_kpis(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stream the product fact, keep per-segment pre-aggregates current, and report the KPIs."""
    root = fresh_dir(spark, "stream_segment_kpis")
    fact_dir = _stream_fact_into(spark, table_dir, root)
    segments, brand, category = _segment_tables(spark, table_dir)
    rules = seg.segment_rules(segments, brand, category)
    fact_stream = spark.readStream.schema(PRODUCT_FACT_SCHEMA).parquet(fact_dir)
    _await(skpis.start_segment_grain(fact_stream, rules, f"{root}/grain", f"{root}/checkpoints/grain"))
    return skpis.read_segment_kpis(spark, f"{root}/grain", segments)


def user_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Visits of every user, with how far each one got from first view to checkout."""
    t = read_tables(spark, table_dir, "product_event", "search_context", "user_entity")
    return sessions.user_sessions(sessions.tracked_events(t["product_event"], t["search_context"], t["user_entity"]))


def unify_customers(spark: SparkSession, table_dir: str) -> DataFrame:
    """The customer behind every account, by shared emails and phones."""
    return customers.unify_customers(customers.contacts(read_table(spark, table_dir, "user_entity"),
                                                        read_table(spark, table_dir, "user_doc")))


def attribute_purchases(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every purchase with the search that led to it."""
    return attribution.attribute_purchases(product_fact(spark, table_dir), search_fact(spark, table_dir))


def bought_together(spark: SparkSession, table_dir: str) -> DataFrame:
    """For every product, the ten products most often bought with it."""
    return cross_selling.bought_together(product_fact(spark, table_dir))


def discover_segments(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cluster all buyers, store the model, and return the clusters that the stored model gives."""
    checkpoint_root(spark)
    buyers = clusters.buyer_measures(product_fact(spark, table_dir)).checkpoint()
    if buyers.isEmpty():
        return buyers.withColumn("cluster", F.lit(None).cast("int"))
    path = fresh_dir(spark, "buyer_clusters")
    clusters.fit_segments(buyers).save(path)
    return clusters.assign_segments(buyers, PipelineModel.load(path))


def warehouse_daily_run(spark: SparkSession, table_dir: str, root: str | None = None) -> DataFrame:
    """The daily run: land new envelopes, update the stored fact, report every saved segment from it.

    ``root`` is the warehouse folder of earlier runs; without one, a new warehouse is started.
    """
    fact = daily_run(spark, product_inputs(spark, table_dir), read_table(spark, table_dir, "tracker_payload"),
                     read_table(spark, table_dir, "payload_device"), root or fresh_dir(spark, "warehouse"))
    segments, brand, category = _segment_tables(spark, table_dir)
    return seg.segment_kpis(seg.match_segments(fact, seg.segment_rules(segments, brand, category)), segments)


def recover_envelopes(spark: SparkSession, table_dir: str, root: str | None = None) -> DataFrame:
    """Repair and land rejected envelopes with wrongly typed fields; return the recovered events.

    ``root`` is the warehouse folder of earlier runs; without one, a new warehouse is started.
    """
    return repairs.recovered_events(recover_into_warehouse(
        spark, product_inputs(spark, table_dir), read_table(spark, table_dir, "tracker_payload"),
        read_table(spark, table_dir, "payload_device"), root or fresh_dir(spark, "warehouse")))


def customer_history(spark: SparkSession, table_dir: str, root: str | None = None) -> DataFrame:
    """Every user's contact data over time. ``root`` is the folder of a stored history to bring up to date."""
    return contact_history.update_history(spark, read_table(spark, table_dir, "user_entity"), root or fresh_dir(spark, "customer_history"))


def find_lookalikes(spark: SparkSession, table_dir: str) -> DataFrame:
    """For every saved segment, the hundred customers outside it who shop most like its members."""
    checkpoint_root(spark)
    fact = product_fact(spark, table_dir).select(*PRODUCT_FACT_SCHEMA.names)
    return lookalikes.find_lookalikes(fact, seg.segment_rules(*_segment_tables(spark, table_dir)))


def apply_wishlist_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the user documents with all logged wishlist changes applied; return the new wishlists."""
    users = wishlists.apply_wishlist_changes(*read_tables(spark, table_dir, "user_doc", "shop_action", "product_doc").values())
    path = fresh_dir(spark, "user_doc")
    write_table(users, path)
    return spark.read.schema(users.schema).parquet(path).select(
        F.col("id").alias("user_id"), F.col("userWishlist").alias("wishlist"), F.size("userWishlist").alias("entries"))


def erase_users(spark: SparkSession, table_dir: str, users: tuple[str, ...] = ("100",)) -> DataFrame:
    """Write all tables and facts anew without the given users (the shared demo account); count the rows of each."""
    checkpoint_root(spark)
    tables = product_inputs(spark, table_dir) | read_tables(
        spark, table_dir, "search_context", "tracker_payload", "payload_device", "shop_request", "shop_action", "user_doc")
    facts = {"product_fact": product_fact(spark, table_dir), "search_fact": search_fact(spark, table_dir)}
    return erase_from_tables(spark, tables | facts, users, fresh_dir(spark, "erased"))


# Who searched some categories after a date, but bought nothing in them since?
SEARCHED_NOT_BOUGHT = """
WITH wanted AS (SELECT CAST(:categories AS ARRAY<STRING>) AS names),
buyers AS (
    SELECT DISTINCT user_id FROM product_fact, wanted
    WHERE action = 'checkout' AND interaction_date > :since AND (size(names) = 0 OR array_contains(names, category))
)
SELECT user_id, count(*) AS searches, max(root_tstamp) AS last_search
FROM search_fact s LEFT ANTI JOIN buyers USING (user_id), wanted
WHERE user_id IS NOT NULL AND to_date(to_utc_timestamp(root_tstamp, current_timezone())) > :since
  AND (size(names) = 0 OR array_contains(names, category))
GROUP BY user_id
"""


def query_facts(spark: SparkSession, table_dir: str, question: str = SEARCHED_NOT_BOUGHT, **values) -> DataFrame:
    """Ask the stored facts a question in SQL with named values; by default, who searched
    shoes, dresses or coats in 2024 but bought none of them."""
    if question == SEARCHED_NOT_BOUGHT:
        values = {"since": dt.date(2024, 1, 1), "categories": ["shoes", "dresses", "coats"]} | values
    stored = spark.conf.get(STORED_FACT, None)
    if not stored:
        stored = fresh_dir(spark, "product_fact")
        write_table(built_product_fact(spark, table_dir), stored)
    searches = fresh_dir(spark, "search_fact")
    write_table(search_fact(spark, table_dir), searches)
    return sql.query_facts(spark, {"product_fact": stored, "search_fact": searches}, question, **values)


def local_week_pattern(spark: SparkSession, table_dir: str, zone: str = "Asia/Ho_Chi_Minh") -> DataFrame:
    """When shoppers are active on their own clocks, per weekday and hour."""
    return rep.week_pattern(in_time_zone(product_fact(spark, table_dir), zone))


def emit_search_envelopes(spark: SparkSession, table_dir: str) -> DataFrame:
    """The tracker envelope that every shop page request sends."""
    return env.search_envelopes(read_table(spark, table_dir, "shop_request"), log_searches(spark, table_dir),
                                emit.user_entities(read_table(spark, table_dir, "user_doc")))


def emit_product_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """Tracked product events for the log of what visitors did on the shop pages."""
    return emit.emit_product_events(*read_tables(spark, table_dir, "shop_action", "product_doc", "user_doc").values())
