"""Featured events: raw click log + property log + category tree -> the event
table every later job reads.

Plan shape:
  property log --(one aggregation per item)--> latest availability / category
  click log    --(partial count per item)----> kept-event count -> rating
  item table = attributes x counts x category tree (item grain)
  events x item table: the only shuffle of the click log; AQE splits a hot item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprank.functions.columns import parse_integer
from shoprank.operators import catalog
from shoprank.operators.features import add_calendar, conform_events, item_rating
from shoprank.sources.exchange import read_csv_table, write_csv
from shoprank.sources.readers import RawTables
from shoprank.sources.schemas import FEATURED_EVENTS
from shoprank.sources.tables import materialize, table_path, write_table

FEATURED_COLUMNS = [f.name for f in FEATURED_EVENTS.fields]
TRANSFORMED_COLUMNS = ["timestamp", "user_id", "event", "item_id", "transactionid",
                       "istransaction", "target", "available", "categoryid", "parentid"]


def transformed_events(raw: RawTables) -> DataFrame:
    """Kept events (item has any property row) with flags, the item's latest
    availability text, category (unparsable -> 0) and parent category."""
    items = catalog.attach_parent_category(catalog.item_attributes(raw.item_properties()),
                                           raw.category_tree())
    events = conform_events(raw.shop_events())
    return events.join(items, "item_id", "inner").select(*TRANSFORMED_COLUMNS)


def item_table(raw: RawTables, selected_only: bool = False) -> DataFrame:
    """One row per catalogued item with kept events: availability (int, 0 if
    missing), category, parent (0 if missing) and popularity rating."""
    events = conform_events(raw.shop_events())
    attributes = catalog.item_attributes(raw.item_properties(), selected_only)
    counts = (events.where(F.col("item_id").isNotNull())
              .groupBy("item_id").agg(F.count(F.lit(1)).alias("rating_count"))
              .join(attributes, "item_id", "inner"))
    rated = item_rating(counts)
    with_parent = catalog.attach_parent_category(rated, raw.category_tree())
    return with_parent.select(
        "item_id",
        F.coalesce(parse_integer("available", "int"), F.lit(0)).alias("available"),
        "categoryid",
        F.coalesce("parentid", F.lit(0).cast("bigint")).alias("parentid"),
        "rating_count", "rating")


def featured_events(raw: RawTables, selected_only: bool = False) -> DataFrame:
    """The featured event table (duplicates kept), lazily but for its item table.  With `selected_only`,
    events of items without a selected property are left out.

    The item table is written first. Joined in the same step that aggregates it, a hot item's events
    would have to meet in one task; so, adaptive execution can split them."""
    events = conform_events(raw.shop_events()).drop("event", "transactionid")
    items = materialize(item_table(raw, selected_only).drop("rating_count"), "item-table")
    joined = events.join(items, "item_id", "inner")
    return add_calendar(joined).select(*FEATURED_COLUMNS)


def item_ratings(raw: RawTables) -> DataFrame:
    events = conform_events(raw.shop_events())
    counts = (catalog.keep_catalogued(events, catalog.catalogue_items(raw.item_properties()))
              .groupBy("item_id").agg(F.count(F.lit(1)).alias("rating_count")))
    return item_rating(counts).select("item_id", "rating_count", "rating")


# Jobs -----------------------------------------------------------------------

def transform_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retraining transform stage: write the transformed events and the cleaned
    item table; return the transformed events."""
    raw = RawTables(spark, data_dir)
    write_table(catalog.clean_property_log(raw.item_properties()), "clean_property_log")
    return write_table(transformed_events(raw), "transformed_events")


def prepare_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the featured events table."""
    return write_table(featured_events(RawTables(spark, data_dir)), "featured_events")


def clean_property_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cleaned item table (latest time per item, property, value)."""
    raw = RawTables(spark, data_dir)
    return write_table(catalog.clean_property_log(raw.item_properties()), "clean_property_log")


def build_item_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row per item with its latest value of the twelve
    selected properties."""
    raw = RawTables(spark, data_dir)
    return write_table(catalog.latest_properties(raw.item_properties()), "item_snapshot")


def item_rating_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-item kept-event count and its min-max scaled rating."""
    return item_ratings(RawTables(spark, data_dir))


def export_events_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the featured events as headed CSV and read them back with the
    declared schema."""
    path = table_path(spark, "featured_events_csv")
    write_csv(featured_events(RawTables(spark, data_dir)), path)
    return read_csv_table(spark, path, FEATURED_EVENTS)


# Reference SQL (DuckDB, tables registered as views under their names) --------

PROPERTY_LOG_SQL = """
SELECT * FROM item_properties_a UNION ALL SELECT * FROM item_properties_b
"""

ITEM_ATTRIBUTES_SQL = f"""
SELECT item_id, available,
       COALESCE(CASE WHEN regexp_full_match(category_text, '-?[0-9]+')
                     THEN TRY_CAST(category_text AS BIGINT) END, 0) AS categoryid
FROM (
  SELECT itemid AS item_id,
         max({{'t': "timestamp", 'v': value}}) FILTER (WHERE property = 'available' AND value IS NOT NULL).v AS available,
         max({{'t': "timestamp", 'v': value}}) FILTER (WHERE property = 'categoryid' AND value IS NOT NULL).v AS category_text
  FROM ({PROPERTY_LOG_SQL}) GROUP BY itemid
)
"""

EVENTS_SQL = """
SELECT date_trunc('minute', make_timestamp("timestamp" * 1000)) AS "timestamp",
       visitorid AS user_id, event, itemid AS item_id,
       COALESCE(transactionid, 0) AS transactionid,
       CASE WHEN COALESCE(transactionid, 0) <> 0 THEN 1 ELSE 0 END AS istransaction,
       CASE WHEN event = 'addtocart' THEN 1 ELSE 0 END AS target
FROM shop_events
"""

TRANSFORMED_EVENTS_SQL = f"""
SELECT e."timestamp", e.user_id, e.event, e.item_id, e.transactionid, e.istransaction, e.target,
       i.available, i.categoryid, t.parentid
FROM ({EVENTS_SQL}) e JOIN ({ITEM_ATTRIBUTES_SQL}) i USING (item_id)
LEFT JOIN category_tree t ON t.categoryid = i.categoryid
"""

ITEM_RATING_SQL = f"""
WITH counts AS (
  SELECT itemid AS item_id, count(*) AS rating_count FROM shop_events
  WHERE itemid IN (SELECT itemid FROM ({PROPERTY_LOG_SQL})) GROUP BY itemid
)
SELECT item_id, rating_count,
       CASE WHEN max(rating_count) OVER () = min(rating_count) OVER () THEN 0.0
            ELSE (rating_count - min(rating_count) OVER ())::DOUBLE
                 / (max(rating_count) OVER () - min(rating_count) OVER ()) END AS rating
FROM counts
"""

FEATURED_EVENTS_SQL = f"""
WITH kept AS ({TRANSFORMED_EVENTS_SQL}),
rated AS ({ITEM_RATING_SQL})
SELECT k."timestamp", k.user_id, k.item_id,
       COALESCE(CASE WHEN regexp_full_match(k.available, '-?[0-9]+')
                     THEN TRY_CAST(k.available AS INTEGER) END, 0) AS available,
       k.categoryid, COALESCE(k.parentid, 0) AS parentid, k.istransaction,
       CAST(isodow(k."timestamp") - 1 AS INTEGER) AS day_of_week,
       CAST(dayofmonth(k."timestamp") AS INTEGER) AS day,
       CAST(hour(k."timestamp") AS INTEGER) AS hour,
       r.rating, k.target
FROM kept k JOIN rated r USING (item_id)
"""

CLEAN_PROPERTY_LOG_SQL = f"""
SELECT itemid AS item_id, property, value,
       max(date_trunc('minute', make_timestamp("timestamp" * 1000))) AS "timestamp"
FROM ({PROPERTY_LOG_SQL}) GROUP BY itemid, property, value
"""

_SNAPSHOT_COLUMNS = ",\n".join(
    f"max({{'t': \"timestamp\", 'v': value}}) FILTER (WHERE property = '{n}').v AS p_{n}"
    for n in catalog.SELECTED_PROPERTIES)
_SELECTED_LIST = ", ".join(f"'{n}'" for n in catalog.SELECTED_PROPERTIES)

ITEM_SNAPSHOT_SQL = f"""
SELECT itemid AS item_id,
{_SNAPSHOT_COLUMNS}
FROM ({PROPERTY_LOG_SQL})
WHERE property IN ({_SELECTED_LIST}) AND value IS NOT NULL
GROUP BY itemid
"""
