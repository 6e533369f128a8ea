"""Schemas of the written fact tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType, DecimalType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampType,
)

_FACT_TYPES = {
    "user_id": StringType(), "address": StringType(), "email": StringType(), "phone": StringType(),
    "user_full_name": StringType(), "product_id": LongType(), "brand_name": StringType(),
    "category": StringType(), "gender": StringType(), "price": DecimalType(10, 2),
    "product_name": StringType(), "production_date": DateType(), "rating": DoubleType(),
    "size": StringType(), "total_reviews": IntegerType(), "root_id_event": StringType(),
    "root_tstamp": TimestampType(), "action": StringType(), "target": StringType(),
    "interaction_date": DateType(), "year": IntegerType(), "month": IntegerType(),
    "day_in_month": IntegerType(), "day_of_week": IntegerType(), "hour_of_day": IntegerType(),
    "device_name": StringType(), "agent_name": StringType(), "operating_system_name": StringType(),
    "latitude": DoubleType(), "longitude": DoubleType(),
}

PRODUCT_FACT_SCHEMA = StructType([StructField(k, v, True) for k, v in _FACT_TYPES.items()])
