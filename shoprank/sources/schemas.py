"""Declared schemas of the raw inputs and of the tables the jobs hand over."""

from pyspark.sql.types import (ArrayType, DoubleType, FloatType,
                               IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

# Raw click log: epoch-millisecond time, visitor, event text, item, basket id.
SHOP_EVENTS = StructType([
    StructField("timestamp", LongType()),
    StructField("visitorid", LongType()),
    StructField("event", StringType()),
    StructField("itemid", LongType()),
    StructField("transactionid", LongType()),
])

# Raw item property log (both export files share it).
ITEM_PROPERTIES = StructType([
    StructField("timestamp", LongType()),
    StructField("itemid", LongType()),
    StructField("property", StringType()),
    StructField("value", StringType()),
])

CATEGORY_TREE = StructType([
    StructField("categoryid", LongType()),
    StructField("parentid", LongType()),
])

LIVE_EVENTS = StructType([
    StructField("event_id", LongType()),
    StructField("user_id", LongType()),
    StructField("item_id", LongType()),
    StructField("ts", TimestampType()),
])

RETURN_VIEWS = StructType([
    StructField("view_id", LongType()),
    StructField("user_id", LongType()),
    StructField("item_id", LongType()),
    StructField("ts", TimestampType()),
])

REC_REQUESTS = StructType([
    StructField("request_id", LongType()),
    StructField("ts", TimestampType()),
    StructField("user_id", LongType()),
    StructField("endpoint", StringType()),
    StructField("k", IntegerType()),
    StructField("status", IntegerType()),
    StructField("seconds", DoubleType()),
])

EMBEDDINGS = StructType([
    StructField("vec_id", LongType()),
    StructField("embedding", ArrayType(FloatType())),
])

# Ingested tables (ids renamed, purchase id filled).
EVENTS_TABLE = StructType([
    StructField("timestamp", LongType()),
    StructField("user_id", LongType()),
    StructField("event", StringType()),
    StructField("item_id", LongType()),
    StructField("transactionid", LongType()),
])

PROPERTIES_TABLE = StructType([
    StructField("timestamp", LongType()),
    StructField("item_id", LongType()),
    StructField("property", StringType()),
    StructField("value", StringType()),
])

# Featured events: the table the split, popularity and ranking jobs read.
FEATURED_EVENTS = StructType([
    StructField("timestamp", TimestampType()),
    StructField("user_id", LongType()),
    StructField("item_id", LongType()),
    StructField("available", IntegerType()),
    StructField("categoryid", LongType()),
    StructField("parentid", LongType()),
    StructField("istransaction", IntegerType()),
    StructField("day_of_week", IntegerType()),
    StructField("day", IntegerType()),
    StructField("hour", IntegerType()),
    StructField("rating", DoubleType()),
    StructField("target", IntegerType()),
])

RAW_TABLES = {
    "shop_events": SHOP_EVENTS,
    "member_events": SHOP_EVENTS,
    "return_views": RETURN_VIEWS,
    "item_properties_a": ITEM_PROPERTIES,
    "item_properties_b": ITEM_PROPERTIES,
    "category_tree": CATEGORY_TREE,
    "live_events": LIVE_EVENTS,
    "rec_requests": REC_REQUESTS,
    "embeddings": EMBEDDINGS,
}

__all__ = ["SHOP_EVENTS", "ITEM_PROPERTIES", "CATEGORY_TREE", "LIVE_EVENTS",
           "REC_REQUESTS", "EMBEDDINGS", "EVENTS_TABLE", "PROPERTIES_TABLE",
           "FEATURED_EVENTS", "RAW_TABLES"]
