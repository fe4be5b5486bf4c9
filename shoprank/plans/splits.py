"""Time splits, cold users, the popular list, the interaction matrix and the
id dictionaries."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprank.operators import ranking, splits
from shoprank.operators.catalog import conform_properties
from shoprank.operators.encoding import build_dictionaries
from shoprank.plans.featured import FEATURED_EVENTS_SQL, PROPERTY_LOG_SQL, featured_events
from shoprank.sources.exchange import write_csv
from shoprank.sources.readers import RawTables
from shoprank.sources.tables import materialize, table_path, write_table

# The research's fixed split date (UTC).
RESEARCH_CUTOFF = datetime(2015, 9, 1, tzinfo=timezone.utc)
# The retraining job's test period and, inside it, the holdout at its end.
TEST_DAYS = 30
HOLDOUT_DAYS = 3
POPULAR_SIZE = 50

SPLIT_COLUMNS = ["timestamp", "user_id", "item_id", "target"]


def research_split(featured: DataFrame, cutoff: datetime = RESEARCH_CUTOFF) -> DataFrame:
    return splits.split_at(featured, cutoff)


def retrain_split(featured: DataFrame, days: int = TEST_DAYS) -> DataFrame:
    return splits.split_last_days(featured, days)


def label_holdout_split(test: DataFrame, days: int = HOLDOUT_DAYS) -> DataFrame:
    return splits.split_last_days(test, days, label="window", names=("labels", "holdout"))


class RetrainSplits:
    """Featured events split into train, label window and holdout.  The test period is the last
    `days`, or what a given `split` of the events says."""

    def __init__(self, featured: DataFrame, days: int = TEST_DAYS, holdout_days: int = HOLDOUT_DAYS,
                 split: DataFrame | None = None):
        split = split if split is not None else retrain_split(featured, days)
        self.train = split.where(F.col("split") == "train").drop("split")
        test = split.where(F.col("split") == "test").drop("split")
        windows = label_holdout_split(test, holdout_days)
        self.labels = windows.where(F.col("window") == "labels").drop("window")
        self.holdout = windows.where(F.col("window") == "holdout").drop("window")

    @property
    def history(self) -> DataFrame:
        return self.train.unionByName(self.labels)


def research_train_test(featured: DataFrame, cutoff: datetime = RESEARCH_CUTOFF):
    split = research_split(featured, cutoff)
    return (split.where(F.col("split") == "train").drop("split"),
            split.where(F.col("split") == "test").drop("split"))


def popular_items(featured: DataFrame, n: int = POPULAR_SIZE) -> DataFrame:
    train, _ = research_train_test(featured)
    return ranking.top_popular(train, n)


def matrix_cells(train: DataFrame) -> DataFrame:
    """One cell per (user, item) with the summed rating, zero sums dropped."""
    return (train.groupBy("user_id", "item_id").agg(F.sum("rating").alias("weight"))
            .where(F.col("weight") > 0))


DICTIONARIES = ("user_id", "categoryid", "parentid", "item_id")


def dictionary_values(featured: DataFrame, props: DataFrame, names=DICTIONARIES) -> DataFrame:
    """(dictionary, value) rows: users, categories and parents from the
    featured events, items from the property log."""
    parts = []
    for name in names:
        if name == "item_id":
            parts.append(conform_properties(props).select(F.lit(name).alias("dictionary"),
                                                          F.col("item_id").alias("value")))
        else:
            parts.append(featured.select(F.lit(name).alias("dictionary"),
                                         F.col(name).cast("bigint").alias("value")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def id_dictionaries(props: DataFrame, featured: DataFrame, names=DICTIONARIES) -> DataFrame:
    """Dense codes per dictionary; each dictionary is numbered on its own, so a
    subset of names yields the same codes as the full set."""
    return build_dictionaries(dictionary_values(featured, props, names))


# Jobs -----------------------------------------------------------------------

def split_at_cutoff(spark: SparkSession, data_dir: str, cutoff: datetime = RESEARCH_CUTOFF) -> DataFrame:
    """Label featured events train / test at the research's fixed date; write
    both parts and the cold users as headed CSV."""
    featured = materialize(featured_events(RawTables(spark, data_dir)), "featured-events")
    split = research_split(featured, cutoff).select(*SPLIT_COLUMNS, "split")
    train = featured.where(F.coalesce(F.col("timestamp") < F.lit(cutoff), F.lit(False)))
    test = featured.where(~F.coalesce(F.col("timestamp") < F.lit(cutoff), F.lit(False)))
    write_csv(train, table_path(spark, "train_events_csv"))
    write_csv(test, table_path(spark, "test_events_csv"))
    write_csv(splits.cold_users(train, test), table_path(spark, "cold_users_csv"))
    return split


def split_last_days(spark: SparkSession, data_dir: str, days: int = TEST_DAYS) -> DataFrame:
    featured = featured_events(RawTables(spark, data_dir))
    return retrain_split(featured, days).select(*SPLIT_COLUMNS, "split")


def split_labels_holdout(spark: SparkSession, data_dir: str, days: int = HOLDOUT_DAYS) -> DataFrame:
    featured = featured_events(RawTables(spark, data_dir))
    test = retrain_split(featured).where(F.col("split") == "test")
    return label_holdout_split(test, days).select(*SPLIT_COLUMNS, "window")


def user_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = research_train_test(featured_events(RawTables(spark, data_dir)))
    return splits.user_overlap(train, test)


def cold_users(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = research_train_test(featured_events(RawTables(spark, data_dir)))
    return splits.cold_users(train, test)


def build_top_popular(spark: SparkSession, data_dir: str, n: int = POPULAR_SIZE) -> DataFrame:
    """Write and return the cold-start list: the n items with most distinct
    train users, with their mean rating."""
    return write_table(popular_items(featured_events(RawTables(spark, data_dir)), n), "top_popular")


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = research_train_test(featured_events(RawTables(spark, data_dir)))
    return matrix_cells(train)


def build_id_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the user, item, category and parent dictionaries."""
    raw = RawTables(spark, data_dir)
    values = materialize(featured_events(raw).select("user_id", "categoryid", "parentid").distinct(), "dictionary-values")
    return write_table(id_dictionaries(raw.item_properties(), values), "id_dictionaries")


# Reference SQL --------------------------------------------------------------

SPLIT_AT_CUTOFF_SQL = f"""
SELECT "timestamp", user_id, item_id, target,
       CASE WHEN "timestamp" < TIMESTAMP '2015-09-01 00:00:00' THEN 'train' ELSE 'test' END AS split
FROM ({FEATURED_EVENTS_SQL})
"""

RETRAIN_SPLIT_SQL = f"""
WITH f AS ({FEATURED_EVENTS_SQL})
SELECT *, CASE WHEN "timestamp" < (SELECT max("timestamp") FROM f) - INTERVAL 30 DAY
               THEN 'train' ELSE 'test' END AS split
FROM f
"""

SPLIT_LAST_DAYS_SQL = f"""
SELECT "timestamp", user_id, item_id, target, split FROM ({RETRAIN_SPLIT_SQL})
"""

LABEL_WINDOWS_SQL = f"""
WITH t AS (SELECT * EXCLUDE (split) FROM ({RETRAIN_SPLIT_SQL}) WHERE split = 'test')
SELECT *, CASE WHEN "timestamp" < (SELECT max("timestamp") FROM t) - INTERVAL 3 DAY
               THEN 'labels' ELSE 'holdout' END AS "window"
FROM t
"""

SPLIT_LABELS_HOLDOUT_SQL = f"""
SELECT "timestamp", user_id, item_id, target, "window" FROM ({LABEL_WINDOWS_SQL})
"""

RESEARCH_TRAIN_SQL = f"""
SELECT * FROM ({FEATURED_EVENTS_SQL}) WHERE "timestamp" < TIMESTAMP '2015-09-01 00:00:00'
"""

RESEARCH_TEST_SQL = f"""
SELECT * FROM ({FEATURED_EVENTS_SQL})
WHERE "timestamp" IS NULL OR "timestamp" >= TIMESTAMP '2015-09-01 00:00:00'
"""

USER_OVERLAP_SQL = f"""
WITH tr AS (SELECT DISTINCT user_id FROM ({RESEARCH_TRAIN_SQL})),
     te AS (SELECT DISTINCT user_id FROM ({RESEARCH_TEST_SQL}))
SELECT (SELECT count(*) FROM tr) AS train_users, (SELECT count(*) FROM te) AS test_users,
       (SELECT count(*) FROM tr JOIN te USING (user_id)) AS common_users
"""

COLD_USERS_SQL = f"""
SELECT DISTINCT user_id FROM ({RESEARCH_TEST_SQL})
WHERE user_id NOT IN (SELECT user_id FROM ({RESEARCH_TRAIN_SQL}))
"""

TOP_POPULAR_SQL = f"""
SELECT item_id, count(DISTINCT user_id) AS users, avg(rating) AS avg_rating,
       CAST(row_number() OVER (ORDER BY count(DISTINCT user_id) DESC, item_id) AS INTEGER) AS rank
FROM ({RESEARCH_TRAIN_SQL}) GROUP BY item_id
ORDER BY users DESC, item_id LIMIT 50
"""

INTERACTION_MATRIX_SQL = f"""
SELECT user_id, item_id, sum(rating) AS weight FROM ({RESEARCH_TRAIN_SQL})
GROUP BY user_id, item_id HAVING sum(rating) > 0
"""

ID_DICTIONARIES_SQL = f"""
WITH f AS ({FEATURED_EVENTS_SQL}),
v AS (
  SELECT DISTINCT 'user_id' AS dictionary, user_id AS value FROM f
  UNION SELECT DISTINCT 'categoryid', categoryid FROM f
  UNION SELECT DISTINCT 'parentid', parentid FROM f
  UNION SELECT DISTINCT 'item_id', itemid FROM ({PROPERTY_LOG_SQL})
)
SELECT dictionary, value,
       CAST(row_number() OVER (PARTITION BY dictionary ORDER BY value NULLS LAST) - 1 AS INTEGER) AS code
FROM v
"""
