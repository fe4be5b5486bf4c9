"""Conversion reports: from views to cart adds and purchases, by week and by branch
of the category tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprank.functions.columns import is_event, is_transaction
from shoprank.plans.featured import TRANSFORMED_EVENTS_SQL, transformed_events
from shoprank.sources.readers import RawTables
from shoprank.sources.tables import materialize


def monday_of(epoch_ms: str) -> Column:
    """The Monday (UTC) of the week that holds a time in epoch milliseconds."""
    day = F.floor(F.col(epoch_ms) / 86_400_000).cast("int")
    return F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))


def weekly_cart_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart adds per view in each week, and how many visitors who fill a cart buy
    later. A purchase counts if it comes after the visitor's first cart add of the
    week, so each visitor's last purchase decides."""
    events = RawTables(spark, data_dir).shop_events().where(F.col("timestamp").isNotNull())
    time = F.col("timestamp")
    visits = (events.withColumn("week_start", monday_of("timestamp"))
              .groupBy("week_start", "visitorid")
              .agg(F.sum(is_event("event", "view")).alias("views"),
                   F.sum(is_event("event", "addtocart")).alias("cart_adds"),
                   F.min(F.when(F.col("event") == "addtocart", time)).alias("first_add")))
    bought = (events.where(is_transaction("transactionid") == 1)
              .groupBy("visitorid").agg(F.max("timestamp").alias("last_purchase")))
    cart = F.col("first_add").isNotNull() & F.col("visitorid").isNotNull()
    weeks = (visits.join(bought, "visitorid", "left").groupBy("week_start")
             .agg(F.sum("views").alias("views"), F.sum("cart_adds").alias("cart_adds"),
                  F.count_if(cart).alias("cart_users"),
                  F.count_if(cart & (F.col("last_purchase") > F.col("first_add"))).alias("buyers")))
    return weeks.select("week_start", "views", "cart_adds", F.try_divide("cart_adds", "views").alias("view_to_cart"),
                        "cart_users", "buyers", F.try_divide("buyers", "cart_users").alias("cart_to_purchase"))


def branches(tree: DataFrame) -> DataFrame:
    """(categoryid, branch): every category with each branch it lies in, its own included.

    Paths double in length each round, so a tree of depth d takes about log2(d)
    rounds; loops end because pairs are distinct.
    """
    ids = tree.where(F.col("categoryid").isNotNull()).select("categoryid").distinct()
    parents = tree.join(ids.withColumnRenamed("categoryid", "parentid"), "parentid", "left_semi")
    pairs = materialize(ids.select("categoryid", F.col("categoryid").alias("branch"))
                        .union(parents.where(F.col("categoryid").isNotNull()).select("categoryid", "parentid"))
                        .distinct(), "branches")
    known = pairs.count()
    while True:
        onward = pairs.select(F.col("categoryid").alias("via"), F.col("branch").alias("above"))
        pairs = materialize(pairs.join(onward, F.col("branch") == F.col("via"))
                            .select("categoryid", F.col("above").alias("branch")).distinct(), "branches")
        found = pairs.count()
        if found == known:
            return pairs
        known = found


def category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, cart adds and visitors of every category with all categories below it."""
    raw = RawTables(spark, data_dir)
    above = branches(raw.category_tree())
    visits = (transformed_events(raw).groupBy("categoryid", "user_id")
              .agg(F.sum(is_event("event", "view")).alias("views"), F.sum("target").alias("cart_adds")))
    per_branch = (visits.join(above, "categoryid").groupBy("branch", "user_id")
                  .agg(F.sum("views").alias("views"), F.sum("cart_adds").alias("cart_adds"))
                  .groupBy("branch").agg(F.sum("views").alias("views"), F.sum("cart_adds").alias("cart_adds"),
                                         F.count("user_id").alias("visitors")))
    none = F.lit(0).cast("bigint")
    return (above.groupBy("branch").agg(F.count(F.lit(1)).alias("categories")).join(per_branch, "branch", "left")
            .select(F.col("branch").alias("categoryid"), "categories",
                    *[F.coalesce(c, none).alias(c) for c in ("views", "cart_adds", "visitors")],
                    F.try_divide("cart_adds", "views").alias("view_to_cart")))


# Reference SQL --------------------------------------------------------------

WEEKLY_CART_CONVERSION_SQL = """
WITH e AS (SELECT *, CAST(date_trunc('week', make_timestamp("timestamp" * 1000)) AS DATE) AS week_start
           FROM shop_events WHERE "timestamp" IS NOT NULL),
totals AS (SELECT week_start, count(*) FILTER (WHERE event = 'view') AS views,
                  count(*) FILTER (WHERE event = 'addtocart') AS cart_adds FROM e GROUP BY week_start),
carts AS (SELECT week_start, visitorid, min("timestamp") AS first_add FROM e
          WHERE event = 'addtocart' AND visitorid IS NOT NULL GROUP BY ALL),
users AS (SELECT week_start, count(*) AS cart_users,
                 count(*) FILTER (WHERE EXISTS (SELECT 1 FROM e WHERE e.visitorid = carts.visitorid
                                  AND COALESCE(e.transactionid, 0) <> 0 AND e."timestamp" > first_add)) AS buyers
          FROM carts GROUP BY week_start)
SELECT week_start, views, cart_adds, cart_adds / nullif(views, 0) AS view_to_cart,
       COALESCE(cart_users, 0) AS cart_users, COALESCE(buyers, 0) AS buyers,
       buyers / nullif(cart_users, 0) AS cart_to_purchase
FROM totals LEFT JOIN users USING (week_start)
"""

CATEGORY_CONVERSION_SQL = f"""
WITH RECURSIVE above(categoryid, branch) AS (
  SELECT categoryid, categoryid FROM category_tree WHERE categoryid IS NOT NULL
  UNION SELECT a.categoryid, t.parentid FROM above a JOIN category_tree t ON t.categoryid = a.branch
        WHERE t.parentid IN (SELECT categoryid FROM category_tree)),
sizes AS (SELECT branch, count(*) AS categories FROM above GROUP BY branch),
visits AS (SELECT branch, count(*) FILTER (WHERE event = 'view') AS views, sum(target)::BIGINT AS cart_adds,
                  count(DISTINCT user_id) AS visitors
           FROM ({TRANSFORMED_EVENTS_SQL}) e JOIN above USING (categoryid) GROUP BY branch)
SELECT branch AS categoryid, categories, COALESCE(views, 0) AS views, COALESCE(cart_adds, 0) AS cart_adds,
       COALESCE(visitors, 0) AS visitors, cart_adds / nullif(views, 0) AS view_to_cart
FROM sizes LEFT JOIN visits USING (branch)
"""
