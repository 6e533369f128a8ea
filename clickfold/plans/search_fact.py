"""The search fact: each logged shop search paired with its user context.

Searches fire before the user has loaded on some pages, so user fields can all be
NULL; a search with no user row at all is dropped (inner join), while the enriched
form keeps every search and adds device and location when they exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.schemas import SEARCH_FACT_COLUMNS

ENRICHED_COLUMNS = SEARCH_FACT_COLUMNS + ["device_name", "agent_name", "operating_system_name",
                                          "latitude", "longitude"]


def build_search_fact(user_entity: DataFrame, search_context: DataFrame) -> DataFrame:
    """Inner join of user and search rows on the event id; schema columns and the user time dropped."""
    user = user_entity.select(F.col("root_id").alias("root_id_user"), "user_id", "user_name",
                              "user_last_name", "email", "address", "phone")
    search = search_context.select(F.col("root_id").alias("root_id_search"), "root_tstamp", "brand",
                                   "category", "gender", "max_price", "min_production_date",
                                   "search_text", "match_product")
    return (user.join(search, F.col("root_id_user") == F.col("root_id_search"), "inner")
            .select(*SEARCH_FACT_COLUMNS))


def enrich_search_fact(search_fact: DataFrame, device_context: DataFrame, geo_context: DataFrame) -> DataFrame:
    """Add device and coordinates by left joins on the search's event id; no search is dropped.

    Both joins use the search id as key, so the fact is partitioned once for both.
    """
    device = device_context.select(F.col("root_id").alias("root_id_search"), "device_name", "agent_name",
                                   "operating_system_name")
    geo = geo_context.select(F.col("root_id").alias("root_id_search"), "latitude", "longitude")
    return (search_fact.join(device, "root_id_search", "left")
            .join(geo, "root_id_search", "left")
            .select(*ENRICHED_COLUMNS))
