"""Blended recommendations refreshed micro-batch by micro-batch.

The recent-item store runs as in `streaming.recent`; each micro-batch takes
the users whose store changed, builds their online list from the stored
items and the neighbour table, blends it with their offline list and writes
the result keyed by batch id.  The static inputs (personal lists cut to k,
the popular list, the neighbour table cut to k) are written once before the
stream starts. Personal lists lie in buckets of users, and a micro-batch reads
only the buckets of the users who changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprank.operators import delivery
from shoprank.plans.recommend import Delivery
from shoprank.session import fresh_dir
from shoprank.sources.tables import materialize
from shoprank.streaming import landing_glob
from shoprank.streaming.recent import RecentStore, live_stream
from shoprank.streaming.sinks import KeyedSink

BLENDED_COLUMNS = "user_id long, rank int, item_id long"


BUCKETS = 128


def user_bucket() -> Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(BUCKETS)).cast("int")


class StaticInputs:
    def __init__(self, personal: DataFrame, popular: DataFrame, neighbours: DataFrame, k: int = 10):
        self.k = k
        folder = fresh_dir(personal.sparkSession, "stream-personal")
        (personal.where(F.col("rank") <= k).select("user_id", "rank", "item_id", user_bucket().alias("bucket"))
         .repartition("bucket").write.partitionBy("bucket").parquet(folder))
        self.personal = personal.sparkSession.read.schema("user_id long, rank int, item_id long, bucket int").parquet(folder)
        self.popular = materialize(popular.select("item_id", "rank"), "stream-popular")
        self.neighbours = materialize(neighbours.where(F.col("rank") <= k), "stream-neighbours")

    def refresh(self, changed: DataFrame) -> DataFrame:
        """Blended lists of the users in `changed` (their current store rows)."""
        recent = changed.where(F.col("position") <= self.k)
        online = delivery.online_recs(recent, self.neighbours, self.k)
        users = changed.select("user_id").distinct()
        buckets = [row.bucket for row in users.select(user_bucket().alias("bucket")).distinct().collect()]
        listed = self.personal.where(F.col("bucket").isin(buckets)).drop("bucket")
        offline = delivery.offline_recs(users, listed, self.popular, self.k)
        return delivery.blend(offline, online, "user_id", self.k)


def start_recommendations(spark: SparkSession, source: str, inputs: StaticInputs, out: str,
                          checkpoint: str, files_per_batch: int | None = None):
    store, sink = RecentStore(f"{out}/recent"), KeyedSink(out, BLENDED_COLUMNS, ("user_id",))

    def each_batch(events: DataFrame, batch_id: int) -> None:
        store.add(events, batch_id)
        sink.write(inputs.refresh(store.lists.read_batch(events.sparkSession, batch_id)), batch_id)

    return (live_stream(spark, source, files_per_batch).writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(each_batch).trigger(availableNow=True).start())


def read_recommendations(spark: SparkSession, out: str) -> DataFrame:
    return KeyedSink(out, BLENDED_COLUMNS, ("user_id",)).read(spark)


def recommendations_stream(spark: SparkSession, data_dir: str, k: int = 10,
                           work_dir: str | None = None) -> DataFrame:
    """Blended lists of all users of the live feed.  With the `work_dir` of an earlier run
    it resumes that run."""
    d = Delivery(spark, data_dir)
    inputs = StaticInputs(d.personal_top(k), d.research.popular, d.neighbours(), k)
    work = work_dir or fresh_dir(spark, "recommendations-stream")
    start_recommendations(spark, landing_glob(data_dir, "live_events"), inputs, f"{work}/out",
                          f"{work}/checkpoint").awaitTermination()
    return read_recommendations(spark, f"{work}/out")
