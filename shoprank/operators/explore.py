"""Exploratory aggregates behind the research's charts and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERIODS = ("day_of_week", "day", "hour")


def activity_by(events: DataFrame, periods=PERIODS) -> DataFrame:
    """Events and exact distinct users per value of each calendar period.

    Each row is expanded once per period and all periods are aggregated in one
    shuffle; distinct users are counted with Spark's two-phase distinct
    aggregation (by period, value and user first), so no group is collected.
    """
    rows = events.where(F.col("timestamp").isNotNull())
    expanded = rows.select("user_id", F.inline(F.array(*[
        F.struct(F.lit(p).alias("period"), F.col(p).cast("int").alias("value")) for p in periods])))
    return (expanded.groupBy("period", "value")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")))


def class_distribution(df: DataFrame, column: str) -> DataFrame:
    """Row count and share of each non-NULL value (a handful of classes)."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy()))


def per_user_counts(events: DataFrame, user: str = "visitorid", event: str = "event",
                    name: str = "addtocart") -> DataFrame:
    """Per user: all rows and rows whose event is exactly `name`."""
    return events.groupBy(user).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum((F.col(event) == F.lit(name)).cast("int")).alias("adds"))


def mean_events_per_user(events: DataFrame) -> DataFrame:
    per = per_user_counts(events)
    return per.agg(F.avg("events").alias("mean_events"),
                   F.avg(F.when(F.col("adds") > 0, F.col("adds"))).alias("mean_cart_adds"))


def exact_quantiles(values: DataFrame, column: str, probabilities) -> list:
    """Exact linearly interpolated quantiles (position p * (n - 1)) of an
    integer column, from its value histogram rather than from all values.

    The histogram has one row per distinct value, which for counts per user is
    small, so its running total is a window over a short table.  Returns one
    column expression (a scalar subquery) per probability.
    """
    hist = values.groupBy(column).agg(F.count(F.lit(1)).alias("_c"))
    cum = hist.withColumn("_cum", F.sum("_c").over(Window.orderBy(column)))
    n = hist.agg(F.sum("_c")).scalar()
    out = []
    for p in probabilities:
        pos = F.lit(float(p)) * (n - 1)
        lo = F.floor(pos)
        frac = pos - lo
        hi = F.least(lo + 1, n - 1)
        v = cum.agg(F.min(F.when(F.col("_cum") > lo, F.col(column))).alias("lo"),
                    F.min(F.when(F.col("_cum") > hi, F.col(column))).alias("hi"))
        pair = v.select(F.struct("lo", "hi")).scalar()
        out.append((pair["lo"] + frac * (pair["hi"] - pair["lo"])).cast("double"))
    return out


def count_distribution(counts: DataFrame, column: str) -> DataFrame:
    """users, mean, sample std, min, quartiles and max of a per-user count."""
    q25, q50, q75 = exact_quantiles(counts, column, (0.25, 0.5, 0.75))
    stats = counts.agg(F.count(F.lit(1)).alias("users"), F.avg(column).alias("mean"),
                       F.stddev_samp(column).alias("std"), F.min(column).cast("double").alias("min"),
                       F.max(column).cast("double").alias("max"))
    return stats.select("users", "mean", "std", "min", q25.alias("q25"), q50.alias("q50"),
                        q75.alias("q75"), "max")
