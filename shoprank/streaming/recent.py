"""Per-user recent-item store maintained over the live event stream.

The store holds each user's newest events, at most the store size, newest first
by (ts, event_id). A micro-batch cuts its own events to the newest of each user,
merges them with the stored lists of these users and writes the new lists. A
replayed event (same event_id) is ignored; a late event takes its place by time,
not by arrival; events older than the kept ones fall out. The lists are written
once per batch and the stream's progress is checkpointed, so a restart resumes
with every user's store intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoprank.operators.delivery import STORE_SIZE, newest_events
from shoprank.session import fresh_dir
from shoprank.streaming import landing_files, landing_glob
from shoprank.sources.schemas import LIVE_EVENTS
from shoprank.streaming.sinks import KeyedSink

STORE_COLUMNS = "user_id long, position int, item_id long, event_id long, ts timestamp"
EVENT_COLUMNS = ["event_id", "user_id", "item_id", "ts"]


class RecentStore:
    """The newest `size` events of every user, kept below `root`."""

    def __init__(self, root: str, size: int = STORE_SIZE):
        self.size = size
        self.lists = KeyedSink(root, STORE_COLUMNS, ("user_id",))

    def add(self, events: DataFrame, batch_id: int) -> None:
        """Write the lists of the users with `events`, which are those of a micro-batch."""
        new = newest_events(events, self.size)
        if batch_id > 0:
            stored = self.lists.read(events.sparkSession).join(new.select("user_id"), "user_id", "left_semi")
            new = newest_events(new.select(*EVENT_COLUMNS).unionByName(stored.select(*EVENT_COLUMNS)), self.size)
        self.lists.write(new, batch_id)


def use_state_database(spark: SparkSession) -> None:
    """Streams with state of their own need Spark's RocksDB store. A running stream keeps the store it began with."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def live_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    return landing_files(spark, source, LIVE_EVENTS, files_per_batch)


def start_recent_items(spark: SparkSession, source: str, out: str, checkpoint: str,
                       size: int = STORE_SIZE, files_per_batch: int | None = None):
    """Maintain the store; each micro-batch writes the changed users' lists
    under `out`, keyed by batch id."""
    return (live_stream(spark, source, files_per_batch).writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(RecentStore(out, size).add).trigger(availableNow=True).start())


def read_recent_items(spark: SparkSession, out: str) -> DataFrame:
    return RecentStore(out).lists.read(spark).select("user_id", "position", "item_id")


def recent_items_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the store over the live feed files of `data_dir` and return every
    user's final store.  With the `work_dir` of an earlier run it resumes that run."""
    work = work_dir or fresh_dir(spark, "recent-stream")
    start_recent_items(spark, landing_glob(data_dir, "live_events"), f"{work}/out",
                       f"{work}/checkpoint").awaitTermination()
    return read_recent_items(spark, f"{work}/out")
