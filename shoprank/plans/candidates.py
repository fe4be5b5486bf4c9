"""Ranker candidate tables, their class balance and the user features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprank.operators import candidates as cand
from shoprank.operators.features import user_features as user_feature_table
from shoprank.plans.context import Research
from shoprank.plans.splits import LABEL_WINDOWS_SQL, RETRAIN_SPLIT_SQL, ID_DICTIONARIES_SQL
from shoprank.sources.tables import write_table


def users_with_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    r = Research(spark, data_dir)
    return cand.users_with_positive(r.retrain.labels).select("timestamp", "user_id", "item_id", "target")


def build_training_candidates(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Write and return the ranker's training set."""
    return write_table(Research(spark, data_dir, seed=seed).training_candidates, "training_candidates")


def build_ranking_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the rows the ranker scores."""
    return write_table(Research(spark, data_dir).ranking_candidates, "ranking_candidates")


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return cand.class_distribution(Research(spark, data_dir).training_candidates) \
        .select("target", "rows", "share")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return cand.balanced_weights(Research(spark, data_dir).training_candidates) \
        .select("target", "rows", "weight")


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_feature_table(Research(spark, data_dir).retrain.train)


def user_features_non_target(spark: SparkSession, data_dir: str) -> DataFrame:
    negatives = Research(spark, data_dir).training_candidates.where(F.col("target") == 0)
    return user_feature_table(negatives)


# Reference SQL --------------------------------------------------------------

LABELS_SQL = f"""SELECT * EXCLUDE ("window") FROM ({LABEL_WINDOWS_SQL}) WHERE "window" = 'labels'"""
HOLDOUT_SQL = f"""SELECT * EXCLUDE ("window") FROM ({LABEL_WINDOWS_SQL}) WHERE "window" = 'holdout'"""
RETRAIN_TRAIN_SQL = f"""SELECT * EXCLUDE (split) FROM ({RETRAIN_SPLIT_SQL}) WHERE split = 'train'"""

USERS_WITH_POSITIVE_SQL = f"""
WITH l AS ({LABELS_SQL})
SELECT "timestamp", user_id, item_id, target FROM l
WHERE user_id IN (SELECT user_id FROM l WHERE target = 1)
"""


def _user_features_sql(rows_sql: str) -> str:
    return f"""
SELECT user_id,
       floor(date_diff('second', min("timestamp"), max("timestamp")) / 86400) / 7.0 AS item_id_week,
       count(*) AS item_viewed, avg(rating) AS rating_avg, stddev_samp(rating) AS rating_std
FROM ({rows_sql}) GROUP BY user_id
"""


USER_FEATURES_SQL = _user_features_sql(RETRAIN_TRAIN_SQL)

RANKING_CANDIDATES_SQL = f"""
WITH h AS ({RETRAIN_TRAIN_SQL} UNION ALL {LABELS_SQL}),
d AS ({ID_DICTIONARIES_SQL}),
uf AS ({_user_features_sql("SELECT * FROM h")})
SELECT h."timestamp", h.user_id, h.item_id, h.available, h.categoryid, h.parentid, h.istransaction,
       h.day_of_week, h.day, h.hour, h.rating, h.target,
       dc.code AS categoryid_enc, dp.code AS parentid_enc,
       COALESCE(uf.item_id_week, 0) AS item_id_week, COALESCE(uf.item_viewed, 0) AS item_viewed,
       COALESCE(uf.rating_avg, 0) AS rating_avg, COALESCE(uf.rating_std, 0) AS rating_std
FROM h
JOIN d dc ON dc.dictionary = 'categoryid' AND dc.value = h.categoryid
JOIN d dp ON dp.dictionary = 'parentid' AND dp.value = h.parentid
LEFT JOIN uf USING (user_id)
WHERE h.user_id IN (SELECT user_id FROM ({HOLDOUT_SQL}))
"""

# The training rows with a cart add; the others are a seeded sample.
TRAINING_POSITIVES_SQL = f"""
WITH d AS ({ID_DICTIONARIES_SQL}), uf AS ({USER_FEATURES_SQL})
SELECT l."timestamp", l.user_id, l.item_id, l.available, l.categoryid, l.parentid, l.istransaction,
       l.day_of_week, l.day, l.hour, l.rating, l.target,
       dc.code AS categoryid_enc, dp.code AS parentid_enc,
       COALESCE(uf.item_id_week, 0) AS item_id_week, COALESCE(uf.item_viewed, 0) AS item_viewed,
       COALESCE(uf.rating_avg, 0) AS rating_avg, COALESCE(uf.rating_std, 0) AS rating_std
FROM ({LABELS_SQL}) l
JOIN d dc ON dc.dictionary = 'categoryid' AND dc.value = l.categoryid
JOIN d dp ON dp.dictionary = 'parentid' AND dp.value = l.parentid
LEFT JOIN uf USING (user_id) WHERE l.target = 1
"""

TRAINING_CLASS_COUNTS_SQL = f"""
WITH l AS ({LABELS_SQL}),
pos AS (SELECT user_id, count(*) AS n FROM l WHERE target = 1 GROUP BY user_id),
neg AS (SELECT DISTINCT user_id FROM l WHERE target = 0)
SELECT 1 AS target, (SELECT sum(n) FROM pos) AS rows
UNION ALL
SELECT 0, (SELECT count(*) FROM pos JOIN neg USING (user_id))
"""

LABEL_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT CAST(target AS INTEGER) AS target, CAST(rows AS BIGINT) AS rows
           FROM ({TRAINING_CLASS_COUNTS_SQL}) WHERE rows > 0)
SELECT target, rows, rows / (SELECT sum(rows) FROM c) AS share FROM c
"""

CLASS_WEIGHTS_SQL = f"""
WITH c AS (SELECT CAST(target AS INTEGER) AS target, CAST(rows AS BIGINT) AS rows
           FROM ({TRAINING_CLASS_COUNTS_SQL}) WHERE rows > 0)
SELECT target, rows, (SELECT max(rows) FROM c) / rows AS weight FROM c
"""
