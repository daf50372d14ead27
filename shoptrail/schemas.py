"""Schemas of the raw, clean and gold tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine fields of a raw event record, in producer order.
EVENT_FIELDS = (
    "timestamp",
    "user_id",
    "session_id",
    "event_type",
    "product_id",
    "quantity",
    "price",
    "category",
    "search_query",
)

# Fields a record must carry (non-null) to become a clean row.
REQUIRED_FIELDS = ("timestamp", "user_id", "session_id", "event_type")

# The five event types the producer emits.
EVENT_TYPES = ("page_view", "add_to_cart", "remove_from_cart", "purchase", "search")

# Cart and purchase events carry quantity and price.
PRICED_TYPES = ("add_to_cart", "remove_from_cart", "purchase")

# Event-time partition keys of the clean table, coarse to fine.
HOUR_KEYS = ("year", "month", "day", "hour")

# Landing-time partition keys of the raw table.
MINUTE_KEYS = ("year", "month", "day", "hour", "minute")

RAW_TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in EVENT_FIELDS])

BRONZE_TYPED_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("category", T.StringType()),
        T.StructField("search_query", T.StringType()),
    ]
)

CLEAN_DATA_SCHEMA = T.StructType(
    [
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("category", T.StringType()),
        T.StructField("search_query", T.StringType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)

CLEAN_SCHEMA = T.StructType(
    CLEAN_DATA_SCHEMA.fields + [T.StructField(k, T.StringType()) for k in HOUR_KEYS]
)

CLEAN_COLUMNS = tuple(CLEAN_SCHEMA.fieldNames())
