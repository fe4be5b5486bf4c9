"""Event flags, calendar parts, item popularity and per-user history features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprank.functions.columns import (filled_purchase_id, is_event, is_transaction,
                                        min_max_scaled, minute_time, weekday_monday0,
                                        whole_days_between)

USER_FEATURES = ("item_id_week", "item_viewed", "rating_avg", "rating_std")


def conform_events(events: DataFrame) -> DataFrame:
    """Raw click log to event rows: minute time, renamed ids, purchase and
    cart-add flags."""
    return events.select(
        minute_time("timestamp").alias("timestamp"),
        F.col("visitorid").alias("user_id"),
        F.col("event"),
        F.col("itemid").alias("item_id"),
        filled_purchase_id("transactionid").alias("transactionid"),
        is_transaction("transactionid").alias("istransaction"),
        is_event("event", "addtocart").alias("target"),
    )


def add_calendar(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """day_of_week (Monday 0), day of month and hour of the UTC time."""
    return df.withColumns({
        "day_of_week": weekday_monday0(ts).cast("int"),
        "day": F.dayofmonth(ts).cast("int"),
        "hour": F.hour(ts).cast("int"),
    })


def item_rating(item_counts: DataFrame, count_col: str = "rating_count") -> DataFrame:
    """Min-max scale per-item event counts to a rating in [0, 1].

    The smallest and largest counts are scalar subqueries over the item
    table, so no join or single-partition window is needed; all items get
    0 when every count is equal.
    """
    low = item_counts.agg(F.min(count_col)).scalar()
    high = item_counts.agg(F.max(count_col)).scalar()
    return item_counts.withColumn("rating", min_max_scaled(count_col, low, high))


def user_features(events: DataFrame) -> DataFrame:
    """Per-user history: span in weeks (whole days / 7), row count, mean and
    sample standard deviation of the ratings (NULL for a single row).

    One aggregation with map-side partial results, so a very active user
    costs no more than any other.
    """
    return (events.groupBy("user_id")
            .agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"),
                 F.count(F.lit(1)).alias("item_viewed"),
                 F.avg("rating").alias("rating_avg"),
                 F.stddev_samp("rating").alias("rating_std"))
            .select("user_id",
                    (whole_days_between("_first", "_last") / F.lit(7.0)).alias("item_id_week"),
                    "item_viewed", "rating_avg", "rating_std"))


def attach_user_features(rows: DataFrame, features: DataFrame) -> DataFrame:
    """Left-join user features; users without history (or NULL values) get 0."""
    joined = rows.join(features, "user_id", "left")
    return joined.withColumns({
        "item_id_week": F.coalesce("item_id_week", F.lit(0.0)),
        "item_viewed": F.coalesce("item_viewed", F.lit(0).cast("bigint")),
        "rating_avg": F.coalesce("rating_avg", F.lit(0.0)),
        "rating_std": F.coalesce("rating_std", F.lit(0.0)),
    })


__all__ = ["conform_events", "add_calendar", "item_rating", "user_features",
           "attach_user_features", "USER_FEATURES"]
