"""Time-based splits and the user sets derived from them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_at(df: DataFrame, cutoff, label: str = "split", names=("train", "test"),
             ts: str = "timestamp") -> DataFrame:
    """Label rows `names[0]` when ts < cutoff, else `names[1]` (NULL time
    included).  Give a time-zone-aware datetime; a naive one is read in the
    Python process's local zone."""
    cut = F.lit(cutoff) if isinstance(cutoff, datetime) else cutoff
    before = F.coalesce(F.col(ts) < cut, F.lit(False))
    return df.withColumn(label, F.when(before, F.lit(names[0])).otherwise(F.lit(names[1])))


def cutoff_before_latest(df: DataFrame, days: int, ts: str = "timestamp") -> Column:
    """The latest non-NULL time minus `days` exact 24-hour days, as a scalar subquery."""
    latest = df.agg(F.max(ts)).scalar()
    return latest - F.make_dt_interval(F.lit(days))


def split_last_days(df: DataFrame, days: int, label: str = "split",
                    names=("train", "test"), ts: str = "timestamp") -> DataFrame:
    return split_at(df, cutoff_before_latest(df, days, ts), label, names, ts)


def distinct_users(df: DataFrame) -> DataFrame:
    return df.select("user_id").distinct()


def cold_users(train: DataFrame, test: DataFrame) -> DataFrame:
    """Users with test rows and no train rows."""
    return distinct_users(test).join(distinct_users(train), "user_id", "left_anti")


def user_overlap(train: DataFrame, test: DataFrame) -> DataFrame:
    """Distinct users of train, of test and of both, in one pass over both."""
    tagged = (train.select("user_id", F.lit(1).alias("in_train"), F.lit(0).alias("in_test"))
              .unionByName(test.select("user_id", F.lit(0).alias("in_train"), F.lit(1).alias("in_test"))))
    per_user = tagged.groupBy("user_id").agg(F.max("in_train").alias("tr"), F.max("in_test").alias("te"))
    return per_user.agg(
        F.sum("tr").cast("bigint").alias("train_users"),
        F.sum("te").cast("bigint").alias("test_users"),
        F.sum(F.col("tr") * F.col("te")).cast("bigint").alias("common_users"))
