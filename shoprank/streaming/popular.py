"""What is popular now: for every hour, the items that most visitors viewed within a day, kept current
as the live feed arrives.

Each micro-batch writes its visits, one row for each hour, item and visitor, however often the visitor came or
rows are replayed. Readers count the visitors of every window and cut it to its first items. Late events count however
late they come, so visits of old windows are kept; a visit is stored once and not for each of its 24 windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoprank.operators.ordering import first_n_per_group
from shoprank.session import fresh_dir
from shoprank.streaming import landing_glob
from shoprank.streaming.recent import live_stream
from shoprank.streaming.sinks import KeyedSink

VISITS = "hour timestamp, item_id long, user_id long"
VISIT_KEYS = ("hour", "item_id", "user_id")


def visits_by_hour(events: DataFrame) -> DataFrame:
    return events.select(F.window("ts", "1 hour")["start"].alias("hour"), "item_id", "user_id").distinct()


def visitors_by_window(visits: DataFrame, hours: int = 24) -> DataFrame:
    """Distinct visitors of every item in every window of `hours`. Each visitor is counted at the first visit
    in a window, so a visit counts for the windows that start after the visitor's visit before it."""
    before = F.lag("hour").over(Window.partitionBy("item_id", "user_id").orderBy("hour"))
    first = F.greatest(F.col("hour") - F.make_dt_interval(hours=F.lit(hours - 1)), before + F.make_dt_interval(hours=F.lit(1)))
    starts = F.sequence(first, F.col("hour"), F.make_dt_interval(hours=F.lit(1)))
    return (visits.withColumn("starts", starts).select(F.explode("starts").alias("window_start"), "item_id")
            .groupBy("window_start", "item_id").agg(F.count("*").alias("users")))


def start_popular(spark: SparkSession, source: str, out: str, checkpoint: str, files_per_batch: int | None = None):
    visits = KeyedSink(out, VISITS, VISIT_KEYS)
    return (live_stream(spark, source, files_per_batch).writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda events, batch_id: visits.write(visits_by_hour(events), batch_id))
            .trigger(availableNow=True).start())


def read_popular(spark: SparkSession, out: str, k: int = 50) -> DataFrame:
    """The first k items of every window."""
    users = visitors_by_window(KeyedSink(out, VISITS, VISIT_KEYS).read(spark))
    return (first_n_per_group(users, ["window_start"], [F.col("users").desc(), "item_id"], k)
            .select("window_start", "rank", "item_id", "users"))


def popular_now_stream(spark: SparkSession, data_dir: str, k: int = 50, work_dir: str | None = None) -> DataFrame:
    """Hourly lists over the feed files of `data_dir`. With the `work_dir` of an earlier run it resumes that run."""
    work = work_dir or fresh_dir(spark, "popular-stream")
    start_popular(spark, landing_glob(data_dir, "live_events"), f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return read_popular(spark, f"{work}/out", k)


# Reference SQL --------------------------------------------------------------

POPULAR_NOW_SQL = """
WITH e AS (SELECT DISTINCT item_id, user_id, time_bucket(INTERVAL 1 HOUR, ts AT TIME ZONE 'UTC') AS hour FROM live_events),
w AS (SELECT hour - INTERVAL (h) HOUR AS window_start, item_id, count(DISTINCT user_id) AS users
      FROM e, range(24) t(h) GROUP BY ALL)
SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY users DESC, item_id) AS INTEGER) AS rank,
       item_id, users
FROM w QUALIFY rank <= 50
"""
