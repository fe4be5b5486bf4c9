"""Profiling and data-quality reports over the raw inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoprank.operators import catalog, profiling
from shoprank.plans.featured import CLEAN_PROPERTY_LOG_SQL, PROPERTY_LOG_SQL
from shoprank.sources.readers import RawTables

PROFILED_TABLES = ("shop_events", "item_properties_a", "item_properties_b", "category_tree")
EVENT_COLUMNS = ["timestamp", "visitorid", "event", "itemid", "transactionid"]
PROPERTY_COLUMNS = ["timestamp", "itemid", "property", "value"]


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    parts = [profiling.profile_columns(raw.read(t), t) for t in PROFILED_TABLES]
    return reduce(DataFrame.unionByName, parts)


def rows_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    props = RawTables(spark, data_dir).item_properties(tag_source=True)
    return profiling.rows_with_nulls(props, PROPERTY_COLUMNS).select("source_file", *PROPERTY_COLUMNS)


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.copies_after_first(RawTables(spark, data_dir).shop_events(), EVENT_COLUMNS)


def repeated_property_values(spark: SparkSession, data_dir: str) -> DataFrame:
    props = catalog.conform_properties(RawTables(spark, data_dir).item_properties())
    return profiling.copies_after_first(props, ["item_id", "property", "value"])


def transaction_id_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    events = RawTables(spark, data_dir).shop_events()
    return profiling.values_by_presence(events, "event", "transactionid", "has_transaction_id")


def category_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.category_fanout(RawTables(spark, data_dir).category_tree())


def property_frequency(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    cleaned = catalog.clean_property_log(RawTables(spark, data_dir).item_properties())
    per_name = cleaned.groupBy("property").agg(F.count(F.lit(1)).alias("rows"))
    order = [F.col("rows").desc(), F.col("property").asc()]
    top = per_name.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def property_coverage(spark: SparkSession, data_dir: str,
                      names=catalog.SELECTED_PROPERTIES) -> DataFrame:
    props = RawTables(spark, data_dir).item_properties()
    per_item = props.groupBy("itemid").agg(
        F.max(F.col("property").isin(list(names)).cast("int")).alias("selected"))
    return per_item.agg(F.sum("selected").cast("bigint").alias("items_with_selected"),
                        F.count(F.lit(1)).alias("items_total"))


def busiest_item(props: DataFrame):
    """The item with the most property rows (ties to the smallest id), as a scalar."""
    counts = props.groupBy("itemid").agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.min_by("itemid", F.struct(-F.col("n"), F.col("itemid")))).scalar()


def item_property_values(spark: SparkSession, data_dir: str, item_id: int | None = None) -> DataFrame:
    """Distinct (property, value) pairs of one item; by default the item with
    the most property rows."""
    props = RawTables(spark, data_dir).item_properties()
    wanted = F.lit(item_id).cast("bigint") if item_id is not None else busiest_item(props)
    return props.where(F.col("itemid") == wanted).select("property", "value").distinct()


def orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose item has no property rows, against all events.  Events are
    counted per item first, so the join runs at item grain."""
    raw = RawTables(spark, data_dir)
    per_item = raw.shop_events().groupBy("itemid").agg(F.count(F.lit(1)).alias("n"))
    known = raw.item_properties().select("itemid").distinct().withColumn("known", F.lit(True))
    joined = per_item.join(known, "itemid", "left")
    totals = joined.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("events"),
                        F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("n"))), F.lit(0))
                        .cast("bigint").alias("orphan_events"))
    return totals.withColumn("orphan_share", F.coalesce(
        F.try_divide(F.col("orphan_events").cast("double"), F.col("events").cast("double")), F.lit(0.0)))


def conflicting_property_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.conflicting_values(RawTables(spark, data_dir).item_properties())


# Reference SQL --------------------------------------------------------------

def _profile_sql(table: str, columns: list[tuple[str, str, bool]]) -> str:
    parts = []
    for name, dtype, is_int in columns:
        mn = f'CAST(min("{name}") AS BIGINT)' if is_int else "CAST(NULL AS BIGINT)"
        mx = f'CAST(max("{name}") AS BIGINT)' if is_int else "CAST(NULL AS BIGINT)"
        parts.append(f"""SELECT '{table}' AS table_name, '{name}' AS column_name, '{dtype}' AS data_type,
       count(*) AS row_count, count("{name}") AS non_null, {mn} AS min_value, {mx} AS max_value FROM {table}""")
    return "\nUNION ALL\n".join(parts)


_EVENT_TYPES = [("timestamp", "bigint", True), ("visitorid", "bigint", True), ("event", "string", False),
                ("itemid", "bigint", True), ("transactionid", "bigint", True)]
_PROP_TYPES = [("timestamp", "bigint", True), ("itemid", "bigint", True), ("property", "string", False),
               ("value", "string", False)]

PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join([
    _profile_sql("shop_events", _EVENT_TYPES), _profile_sql("item_properties_a", _PROP_TYPES),
    _profile_sql("item_properties_b", _PROP_TYPES),
    _profile_sql("category_tree", [("categoryid", "bigint", True), ("parentid", "bigint", True)])])

ROWS_WITH_NULLS_SQL = """
SELECT 'a' AS source_file, * FROM item_properties_a
WHERE "timestamp" IS NULL OR itemid IS NULL OR property IS NULL OR value IS NULL
UNION ALL
SELECT 'b', * FROM item_properties_b
WHERE "timestamp" IS NULL OR itemid IS NULL OR property IS NULL OR value IS NULL
"""

DUPLICATE_EVENTS_SQL = """
SELECT "timestamp", visitorid, event, itemid, transactionid FROM (
  SELECT *, row_number() OVER (PARTITION BY "timestamp", visitorid, event, itemid, transactionid) AS copy
  FROM shop_events) WHERE copy > 1
"""

REPEATED_PROPERTY_VALUES_SQL = f"""
SELECT item_id, property, value FROM (
  SELECT itemid AS item_id, property, value,
         row_number() OVER (PARTITION BY itemid, property, value) AS copy
  FROM ({PROPERTY_LOG_SQL})) WHERE copy > 1
"""

TRANSACTION_ID_BY_EVENT_SQL = """
SELECT event, transactionid IS NOT NULL AS has_transaction_id, count(*) AS rows
FROM shop_events GROUP BY ALL
"""

CATEGORY_FANOUT_SQL = """
SELECT parentid, count(*) AS children FROM category_tree WHERE parentid IS NOT NULL GROUP BY parentid
"""

PROPERTY_FREQUENCY_SQL = f"""
SELECT property, count(*) AS rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, property) AS INTEGER) AS rank
FROM ({CLEAN_PROPERTY_LOG_SQL}) GROUP BY property ORDER BY rows DESC, property LIMIT 20
"""

PROPERTY_COVERAGE_SQL = f"""
SELECT count(DISTINCT itemid) FILTER (WHERE property IN ({", ".join(f"'{n}'" for n in catalog.SELECTED_PROPERTIES)}))
         AS items_with_selected,
       count(DISTINCT itemid) AS items_total
FROM ({PROPERTY_LOG_SQL})
"""

ITEM_PROPERTY_VALUES_SQL = f"""
WITH p AS ({PROPERTY_LOG_SQL}),
busiest AS (SELECT itemid FROM p GROUP BY itemid ORDER BY count(*) DESC, itemid LIMIT 1)
SELECT DISTINCT property, value FROM p WHERE itemid = (SELECT itemid FROM busiest)
"""

ORPHAN_EVENTS_SQL = f"""
SELECT count(*) AS events,
       count(*) FILTER (WHERE itemid IS NULL OR itemid NOT IN (SELECT itemid FROM ({PROPERTY_LOG_SQL})
                                                                WHERE itemid IS NOT NULL)) AS orphan_events,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE orphan_events / count(*) END AS orphan_share
FROM shop_events
"""

CONFLICTING_PROPERTY_VALUES_SQL = f"""
SELECT itemid AS item_id, property, "timestamp", count(DISTINCT value) AS value_count
FROM ({PROPERTY_LOG_SQL}) GROUP BY itemid, property, "timestamp" HAVING count(DISTINCT value) >= 2
"""
