"""Top-k lists and per-user rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoprank.operators.ordering import first_n_per_group, number_rows


def top_items(df: DataFrame, n: int, measure: str, aggregate, extra: dict | None = None) -> DataFrame:
    """The n items with the largest `measure`, ties to the smaller item_id,
    ranked 1..n.  `orderBy().limit()` is planned as a per-partition top-n, so
    only n rows per partition reach the final sort."""
    aggs = [aggregate.alias(measure)] + [v.alias(k) for k, v in (extra or {}).items()]
    per_item = df.groupBy("item_id").agg(*aggs)
    top = per_item.orderBy(F.col(measure).desc(), F.col("item_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col(measure).desc(), F.col("item_id").asc()))
    return top.withColumn("rank", rank.cast("int"))


def top_items_by_users(events: DataFrame, n: int = 10) -> DataFrame:
    """Items reached by the most distinct users."""
    rows = events.where(F.col("item_id").isNotNull())
    return top_items(rows, n, "users", F.count_distinct("user_id")).select("item_id", "users", "rank")


def top_popular(train: DataFrame, n: int = 50) -> DataFrame:
    """Cold-start list: items with most distinct users in train, with mean rating."""
    ranked = top_items(train, n, "users", F.count_distinct("user_id"),
                       {"avg_rating": F.avg("rating")})
    return ranked.select("item_id", "users", "avg_rating", "rank")


def rank_per_user(scored: DataFrame) -> DataFrame:
    """Number each user's rows 1.. by score descending, then item_id ascending.
    No cut-off; an item repeats once per row."""
    return number_rows(scored.select("user_id", "item_id", "score"), ["user_id"],
                       [F.col("score").desc(), F.col("item_id").asc()], "rank")


def top_k_per_user(scored: DataFrame, k: int = 5) -> DataFrame:
    """The first k rows of `rank_per_user`. Every task cuts its users' rows to k
    before the shuffle, so no full ranking is made."""
    top = first_n_per_group(scored.select("user_id", "item_id", "score"), ["user_id"],
                            [F.col("score").desc(), F.col("item_id").asc()], k)
    return top.withColumn("rank", F.col("rank").cast("int"))


def dedup_keep_first(ranked: DataFrame, key: str = "user_id",
                     payload: tuple[str, ...] = ("score",)) -> DataFrame:
    """Keep each item's row with the smallest rank per `key`, renumber 1.. in
    the original order.  The first step is an aggregation with map-side
    partial results; the renumbering is `number_rows`."""
    firsts = (ranked.groupBy(key, "item_id")
              .agg(F.min(F.struct("rank", *payload)).alias("_first"))
              .select(key, "item_id", F.col("_first.rank").alias("_old"),
                      *[F.col(f"_first.{p}").alias(p) for p in payload]))
    renumbered = number_rows(firsts, [key], [F.col("_old").asc()], "rank")
    return renumbered.select(key, "rank", "item_id", *payload)
