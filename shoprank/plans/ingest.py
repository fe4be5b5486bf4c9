"""Extract stage: raw inputs read with declared schemas, ids renamed, written
as the events, property and category tables later stages read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprank.functions.columns import filled_purchase_id
from shoprank.sources.readers import RawTables
from shoprank.sources.tables import write_table


def conform_click_log(events: DataFrame) -> DataFrame:
    return events.select("timestamp", F.col("visitorid").alias("user_id"), "event",
                         F.col("itemid").alias("item_id"),
                         filled_purchase_id("transactionid").alias("transactionid"))


def conform_property_log(props: DataFrame) -> DataFrame:
    return props.select("timestamp", F.col("itemid").alias("item_id"), "property", "value")


def extract_events(raw: RawTables) -> DataFrame:
    return conform_click_log(raw.shop_events())


def extract_properties(raw: RawTables) -> DataFrame:
    return conform_property_log(raw.item_properties())


def extract_category_tree(raw: RawTables) -> DataFrame:
    return raw.category_tree().select("categoryid", "parentid")


def ingest_events(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return write_table(extract_events(RawTables(spark, data_dir)), "events", root)


def ingest_item_properties(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return write_table(extract_properties(RawTables(spark, data_dir)), "item_properties", root)


def ingest_category_tree(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return write_table(extract_category_tree(RawTables(spark, data_dir)), "category_tree", root)


# Reference SQL --------------------------------------------------------------

INGEST_EVENTS_SQL = """
SELECT "timestamp", visitorid AS user_id, event, itemid AS item_id,
       COALESCE(transactionid, 0) AS transactionid FROM shop_events
"""

INGEST_ITEM_PROPERTIES_SQL = """
SELECT "timestamp", itemid AS item_id, property, value FROM item_properties_a
UNION ALL SELECT "timestamp", itemid, property, value FROM item_properties_b
"""

INGEST_CATEGORY_TREE_SQL = "SELECT categoryid, parentid FROM category_tree"
