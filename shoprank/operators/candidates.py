"""Ranker training and scoring candidates, and class balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoprank.operators.encoding import encode
from shoprank.operators.features import attach_user_features, user_features

ENCODED = (("categoryid", "categoryid_enc"), ("parentid", "parentid_enc"))


def users_with_positive(labels: DataFrame) -> DataFrame:
    """All label-window rows of users with at least one cart add there."""
    positive = labels.where(F.col("target") == 1).select("user_id").distinct()
    return labels.join(positive, "user_id", "left_semi").select(*labels.columns)


def sample_negatives(labels: DataFrame, users: DataFrame, seed: int = 42) -> DataFrame:
    """One pseudo-random target-0 row per user in `users` (none if they have none).

    The pick is the row with the smallest seeded hash, found by an
    aggregation with map-side partial minima, so a user with millions of
    rows costs one small row per task instead of one huge group.
    """
    cols = labels.columns
    negatives = labels.where(F.col("target") == 0).join(users, "user_id", "left_semi")
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    picked = (negatives.groupBy("user_id")
              .agg(F.min(F.struct(h.alias("_h"), F.struct(*[F.col(c) for c in cols if c != "user_id"]).alias("_row"))).alias("_m")))
    return picked.select("user_id", *[F.col(f"_m._row.{c}").alias(c) for c in cols if c != "user_id"]).select(*cols)


def training_rows(labels: DataFrame, seed: int = 42) -> DataFrame:
    """Positives of the label window plus one sampled negative per positive user."""
    positives = labels.where(F.col("target") == 1)
    users = positives.select("user_id").distinct()
    return positives.unionByName(sample_negatives(labels, users, seed))


def ranking_rows(history: DataFrame, holdout: DataFrame) -> DataFrame:
    """History rows (train + label window) of users seen in the holdout."""
    return history.join(holdout.select("user_id").distinct(), "user_id", "left_semi").select(*history.columns)


def with_codes(rows: DataFrame, dictionaries: DataFrame) -> DataFrame:
    out = rows
    for column, name in ENCODED:
        out = encode(out, column, dictionaries, column, name)
    return out


def with_history(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Attach user features computed over `history` (0 where absent)."""
    return attach_user_features(rows, user_features(history))


def class_counts(df: DataFrame, label: str = "target") -> DataFrame:
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))


def class_distribution(df: DataFrame, label: str = "target") -> DataFrame:
    """Row count and share of each label value; the per-class table has one
    row per class, so the total is a window over a handful of rows."""
    counts = class_counts(df, label).where(F.col(label).isNotNull())
    total = F.sum("rows").over(Window.partitionBy())
    return counts.withColumn("share", F.col("rows") / total)


def balanced_weights(df: DataFrame, label: str = "target") -> DataFrame:
    """Weight per class = largest class count / own count."""
    counts = class_counts(df, label).where(F.col(label).isNotNull())
    largest = F.max("rows").over(Window.partitionBy())
    return counts.withColumn("weight", largest / F.col("rows"))


def with_class_weights(df: DataFrame, label: str = "target", out: str = "weight") -> DataFrame:
    """Attach the balanced weight of each row's class (a broadcast of one row
    per class)."""
    weights = balanced_weights(df, label).select(label, F.col("weight").alias(out))
    return df.join(F.broadcast(weights), label, "left")
