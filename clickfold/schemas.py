"""Declared schemas of every table the engine reads or writes.

Reading with a declared schema keeps the plan independent of file footers, lets
Parquet prune columns by name and makes type drift fail loudly instead of
silently changing results.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)

MONEY = DecimalType(10, 2)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Every entity table shares the event id, event time and the four parts of its schema URI.
ENTITY_KEY_FIELDS = (
    ("root_id", StringType()),
    ("root_tstamp", TimestampType()),
    ("schema_vendor", StringType()),
    ("schema_name", StringType()),
    ("schema_format", StringType()),
    ("schema_version", StringType()),
)

PRODUCT_EVENT_FIELDS = (("action", StringType()), ("target", StringType()))

PRODUCT_ENTITY_FIELDS = (
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("is_in_stock", BooleanType()),
    ("gender", StringType()),
    ("category", StringType()),
    ("quantity", IntegerType()),
    ("price", MONEY),
    ("size", StringType()),
    ("rating", DoubleType()),
    ("total_reviews", IntegerType()),
    ("production_date", StringType()),
    ("brand_name", StringType()),
)

USER_ENTITY_FIELDS = (
    ("user_id", StringType()),
    ("user_name", StringType()),
    ("user_last_name", StringType()),
    ("email", StringType()),
    ("address", StringType()),
    ("phone", StringType()),
)

DEVICE_CONTEXT_FIELDS = (
    ("device_name", StringType()),
    ("agent_name", StringType()),
    ("operating_system_name", StringType()),
)

GEO_CONTEXT_FIELDS = (("latitude", DoubleType()), ("longitude", DoubleType()))

SEARCH_CONTEXT_FIELDS = (
    ("brand", StringType()),
    ("category", StringType()),
    ("gender", StringType()),
    ("max_price", IntegerType()),
    ("min_production_date", StringType()),
    ("search_text", StringType()),
    ("match_product", IntegerType()),
)

ENTITY_FIELDS = {
    "product_event": PRODUCT_EVENT_FIELDS,
    "product_entity": PRODUCT_ENTITY_FIELDS,
    "user_entity": USER_ENTITY_FIELDS,
    "device_context": DEVICE_CONTEXT_FIELDS,
    "geo_context": GEO_CONTEXT_FIELDS,
    "search_context": SEARCH_CONTEXT_FIELDS,
}

ENTITY_SCHEMAS = {name: _struct(*ENTITY_KEY_FIELDS, *fields) for name, fields in ENTITY_FIELDS.items()}

ENVELOPE_PART = _struct(("schema", StringType()), ("data", StringType()))
TRACKER_PAYLOAD = _struct(
    ("event_id", StringType()),
    ("collector_tstamp", TimestampType()),
    ("event", ENVELOPE_PART),
    ("context", ArrayType(ENVELOPE_PART)),
)

PRODUCT_DOC = _struct(
    ("id", LongType()),
    ("name", StringType()),
    ("description", StringType()),
    ("brandName", StringType()),
    ("category", StringType()),
    ("gender", StringType()),
    ("isInStock", BooleanType()),
    ("rating", DoubleType()),
    ("totalReviewCount", IntegerType()),
    ("productionDate", StringType()),
    ("productCode", StringType()),
    ("imageUrl", StringType()),
    ("price", _struct(("current", _struct(("value", MONEY))))),
    ("availableSizes", ArrayType(StringType())),
    ("additionalImageUrls", ArrayType(StringType())),
)

SHOP_REQUEST = _struct(
    ("request_id", StringType()),
    ("user_id", StringType()),
    ("request_tstamp", TimestampType()),
    ("url", StringType()),
)

USER_DOC = _struct(
    ("id", StringType()),
    ("name", StringType()),
    ("lastname", StringType()),
    ("email", StringType()),
    ("adress", StringType()),
    ("phone", StringType()),
    ("userWishlist", ArrayType(_struct(("id", LongType()), ("title", StringType()), ("price", MONEY),
                                       ("selectedSize", StringType())))),
)

SHOP_ACTION = _struct(
    ("action_id", LongType()),
    ("action_tstamp", TimestampType()),
    ("user_id", StringType()),
    ("action", StringType()),
    ("target", StringType()),
    ("product_id", LongType()),
    ("amount", IntegerType()),
    ("selected_size", StringType()),
    ("cart", ArrayType(_struct(("id", LongType()), ("amount", IntegerType()), ("price", MONEY),
                               ("selectedSize", StringType())))),
)

PAYLOAD_DEVICE = _struct(
    ("event_id", StringType()),
    ("device_name", StringType()),
    ("agent_name", StringType()),
    ("operating_system_name", StringType()),
)

BRAND = _struct(("brand_id", LongType()), ("brand_name", StringType()))
CATEGORY = _struct(("category_id", LongType()), ("name", StringType()))

SAVED_SEGMENT = _struct(
    ("segment_id", StringType()),
    ("segment_name", StringType()),
    ("gender", StringType()),
    ("min_price", MONEY),
    ("max_price", MONEY),
    ("min_date", DateType()),
    ("brand_ids", ArrayType(LongType())),
    ("category_ids", ArrayType(LongType())),
)

TABLE_SCHEMAS = {
    **ENTITY_SCHEMAS,
    "tracker_payload": TRACKER_PAYLOAD,
    "product_doc": PRODUCT_DOC,
    "shop_request": SHOP_REQUEST,
    "user_doc": USER_DOC,
    "shop_action": SHOP_ACTION,
    "payload_device": PAYLOAD_DEVICE,
    "brand": BRAND,
    "category": CATEGORY,
    "saved_segment": SAVED_SEGMENT,
}

# The product fact, in the column order of the daily job.
PRODUCT_FACT_COLUMNS = [
    "user_id", "address", "email", "phone", "user_full_name",
    "product_id", "brand_name", "category", "gender", "price",
    "product_name", "production_date", "rating", "size", "total_reviews",
    "root_id_event", "root_tstamp", "action", "target", "interaction_date",
    "year", "month", "day_in_month", "day_of_week", "hour_of_day",
    "device_name", "agent_name", "operating_system_name", "latitude", "longitude",
]

SEARCH_FACT_COLUMNS = [
    "root_id_user", "user_id", "user_name", "user_last_name", "email", "address", "phone",
    "root_id_search", "root_tstamp", "brand", "category", "gender", "max_price",
    "min_production_date", "search_text", "match_product",
]
