"""Exploration reports over the click log and the featured events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprank.operators import explore, ranking
from shoprank.plans.featured import FEATURED_EVENTS_SQL, featured_events
from shoprank.sources.readers import RawTables


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir).shop_events()


def activity_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.activity_by(featured_events(RawTables(spark, data_dir)))


def event_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.class_distribution(_events(spark, data_dir), "event").select("event", "rows", "share")


def mean_events_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.mean_events_per_user(_events(spark, data_dir))


def cart_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    per = explore.per_user_counts(_events(spark, data_dir)).where(F.col("adds") > 0)
    return explore.count_distribution(per.select(F.col("adds").cast("bigint").alias("adds")), "adds")


def _conformed(events: DataFrame) -> DataFrame:
    return events.select(F.col("visitorid").alias("user_id"), F.col("itemid").alias("item_id"), "event")


def top_items_by_users(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return ranking.top_items_by_users(_conformed(_events(spark, data_dir)), n)


def top_cart_items_by_users(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    carts = _conformed(_events(spark, data_dir)).where(F.col("event") == "addtocart")
    return ranking.top_items_by_users(carts, n)


def top_items_by_rating(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Items with the highest rating; every row of an item carries the same
    rating, so one value per item is taken with a plain aggregate."""
    featured = featured_events(RawTables(spark, data_dir))
    top = ranking.top_items(featured, n, "rating", F.max("rating"))
    return top.select("item_id", "rating", "rank")


# Reference SQL --------------------------------------------------------------

ACTIVITY_BY_PERIOD_SQL = f"""
WITH f AS (SELECT * FROM ({FEATURED_EVENTS_SQL}) WHERE "timestamp" IS NOT NULL)
SELECT 'day_of_week' AS period, day_of_week AS value, count(*) AS events, count(DISTINCT user_id) AS users
FROM f GROUP BY day_of_week
UNION ALL SELECT 'day', day, count(*), count(DISTINCT user_id) FROM f GROUP BY day
UNION ALL SELECT 'hour', hour, count(*), count(DISTINCT user_id) FROM f GROUP BY hour
"""

EVENT_TYPE_DISTRIBUTION_SQL = """
SELECT event, count(*) AS rows,
       count(*) / (SELECT count(*) FROM shop_events WHERE event IS NOT NULL) AS share
FROM shop_events WHERE event IS NOT NULL GROUP BY event
"""

MEAN_EVENTS_PER_USER_SQL = """
WITH u AS (SELECT visitorid, count(*) AS events, count(*) FILTER (WHERE event = 'addtocart') AS adds
           FROM shop_events GROUP BY visitorid)
SELECT avg(events) AS mean_events, avg(adds) FILTER (WHERE adds > 0) AS mean_cart_adds FROM u
"""

CART_COUNT_DISTRIBUTION_SQL = """
WITH u AS (SELECT visitorid, count(*) AS x FROM shop_events WHERE event = 'addtocart' GROUP BY visitorid)
SELECT count(*) AS users, avg(x) AS mean, stddev_samp(x) AS std, min(x)::DOUBLE AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
       max(x)::DOUBLE AS max
FROM u
"""


def _top_users_sql(where: str) -> str:
    return f"""
SELECT itemid AS item_id, count(DISTINCT visitorid) AS users,
       CAST(row_number() OVER (ORDER BY count(DISTINCT visitorid) DESC, itemid) AS INTEGER) AS rank
FROM shop_events WHERE itemid IS NOT NULL {where}
GROUP BY itemid ORDER BY users DESC, item_id LIMIT 10
"""


TOP_ITEMS_BY_USERS_SQL = _top_users_sql("")
TOP_CART_ITEMS_BY_USERS_SQL = _top_users_sql("AND event = 'addtocart'")

TOP_ITEMS_BY_RATING_SQL = f"""
SELECT item_id, max(rating) AS rating,
       CAST(row_number() OVER (ORDER BY max(rating) DESC, item_id) AS INTEGER) AS rank
FROM ({FEATURED_EVENTS_SQL}) GROUP BY item_id ORDER BY rating DESC, item_id LIMIT 10
"""
