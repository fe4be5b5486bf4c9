"""Streams must end with the batch answer whatever the batching, replays or
restarts.  Landing files are made by the test from the small data set."""

import contextlib
import io
import os
import re
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from shoprank.operators import delivery
from shoprank.plans import ingest, recommend
from shoprank.sources.readers import RawTables
from shoprank.streaming import ingest as stream_ingest
from shoprank.streaming import popular as stream_popular
from shoprank.streaming import recent as stream_recent
from shoprank.streaming import recommend as stream_recommend
from shoprank.streaming import traffic as stream_traffic
from shoprank.streaming.sinks import KeyedSink


def land(df, folder, table, parts, order_col):
    """Write `df` as `parts` numbered landing files cut along `order_col`."""
    bounded = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        bounded.where(F.col("_part") == i).drop("_part").coalesce(1) \
            .write.parquet(os.path.join(folder, f"{table}-{i:05d}.parquet"))


def same_rows(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_events_ingest_exactly_once_across_restart(spark, small_dir):
    work = tempfile.mkdtemp(prefix="ingest-")
    landing = os.path.join(work, "landing")
    events = RawTables(spark, small_dir).shop_events()
    early = events.where(F.coalesce(F.col("timestamp") < 1438387200000, F.lit(True)))
    later = events.where(F.col("timestamp") >= 1438387200000)
    land(early, landing, "shop_events_a", 2, "visitorid")
    table, ckpt = os.path.join(work, "events"), os.path.join(work, "ckpt")
    glob = os.path.join(landing, "shop_events*.parquet")
    stream_ingest.start_events_ingest(spark, glob, table, ckpt).awaitTermination()
    assert stream_ingest.read_events_table(spark, table).count() == early.count()
    # more files land after the stop; the restart reads only those
    land(later, landing, "shop_events_b", 2, "visitorid")
    stream_ingest.start_events_ingest(spark, glob, table, ckpt).awaitTermination()
    stream_ingest.start_events_ingest(spark, glob, table, ckpt).awaitTermination()
    expected = ingest.extract_events(RawTables(spark, small_dir))
    same_rows(stream_ingest.read_events_table(spark, table), expected)


def test_recent_store_with_late_events_replays_and_restart(spark, small_dir):
    work = tempfile.mkdtemp(prefix="recent-")
    landing = os.path.join(work, "landing")
    live = RawTables(spark, small_dir).live_events()
    # made-up arrival order: a random shuffle of the feed, plus every row replayed later
    shuffled = live.withColumn("_arrival", F.rand(7))
    land(shuffled.drop("_arrival").unionByName(live), landing, "live_events_part", 3, F.rand(3))
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    glob = os.path.join(landing, "live_events*.parquet")
    stream_recent.start_recent_items(spark, glob, out, ckpt, files_per_batch=1).awaitTermination()
    # a new file arrives after the stop; the restart continues from the checkpoint
    late = live.limit(50).withColumn("ts", F.col("ts") - F.expr("INTERVAL 30 DAYS")) \
        .withColumn("event_id", F.col("event_id") + 10_000_000)
    late.coalesce(1).write.parquet(os.path.join(landing, "live_events_zlate.parquet"))
    stream_recent.start_recent_items(spark, glob, out, ckpt).awaitTermination()
    got = stream_recent.read_recent_items(spark, out)
    same_rows(got, delivery.recent_items(live.unionByName(late), 11))


def test_recent_store_writes_only_users_of_the_batch(spark):
    # made-up events: (event_id, user_id, item_id, second)
    events = lambda *rows: spark.createDataFrame(rows, "event_id long, user_id long, item_id long, s long") \
        .withColumn("ts", F.timestamp_seconds("s"))
    store = stream_recent.RecentStore(os.path.join(tempfile.mkdtemp(prefix="store-"), "out"), size=2)
    store.add(events((1, 1, 10, 5), (2, 1, 11, 6), (3, 2, 12, 5)), 0)
    late, replayed, new = (4, 1, 13, 1), (2, 1, 11, 6), (5, 1, 14, 9)
    store.add(events(late, replayed, new), 1)
    rows = lambda df: sorted((r.user_id, r.position, r.item_id) for r in df.collect())
    assert rows(store.lists.read_batch(spark, 1)) == [(1, 1, 14), (1, 2, 11)]
    assert rows(store.lists.read(spark)) == [(1, 1, 14), (1, 2, 11), (2, 1, 12)]


def test_recommendations_stream_equals_batch(spark, small_dir):
    work = tempfile.mkdtemp(prefix="recs-")
    landing = os.path.join(work, "landing")
    live = RawTables(spark, small_dir).live_events()
    land(live, landing, "live_events_part", 3, "event_id")
    d = recommend.Delivery(spark, small_dir)
    inputs = stream_recommend.StaticInputs(d.personal(), d.research.popular, d.neighbours(), 10)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    stream_recommend.start_recommendations(spark, os.path.join(landing, "live_events*.parquet"),
                                           inputs, out, ckpt).awaitTermination()
    got = stream_recommend.read_recommendations(spark, out)
    users = live.select("user_id").distinct()
    expected = delivery.blend(delivery.offline_recs(users, d.personal(), d.research.popular, 10),
                              d.online(10), "user_id", 10)
    same_rows(got, expected)
    # a batch of one user reads one bucket of personal lists
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        inputs.refresh(live.limit(1).select("user_id", F.lit(1).alias("position"), "item_id")).explain()
    assert re.search(r"PartitionFilters: \[[^\]]*bucket#\d+ = \d+\)", plan.getvalue())


def test_popular_stream_stores_a_visit_once(spark, small_dir):
    work = tempfile.mkdtemp(prefix="popular-")
    landing, out, ckpt = (os.path.join(work, name) for name in ("landing", "out", "ckpt"))
    live = RawTables(spark, small_dir).live_events()
    land(live.unionByName(live.limit(40)), landing, "live_events_part", 2, F.rand(5))
    glob = os.path.join(landing, "live_events*.parquet")
    stream_popular.start_popular(spark, glob, out, ckpt, files_per_batch=1).awaitTermination()
    live.limit(30).coalesce(1).write.parquet(os.path.join(landing, "live_events_replayed.parquet"))
    stream_popular.start_popular(spark, glob, out, ckpt).awaitTermination()
    windows = (live.groupBy(F.window("ts", "24 hours", "1 hour")["start"].alias("window_start"), "item_id")
               .agg(F.count_distinct("user_id").alias("users")))
    same_rows(stream_popular.read_popular(spark, out, 10**6).drop("rank"), windows.select("window_start", "item_id", "users"))
    stored = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(out)
    assert stored.count() <= live.count() + 40 + 30


def test_traffic_stream_counts_late_rows_once(spark, small_dir):
    work = tempfile.mkdtemp(prefix="traffic-")
    landing = os.path.join(work, "landing")
    req = RawTables(spark, small_dir).rec_requests()
    land(req.unionByName(req.limit(30)), landing, "rec_requests_part", 3, F.rand(5))
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    glob = os.path.join(landing, "rec_requests*.parquet")
    stream_traffic.start_traffic(spark, glob, out, ckpt).awaitTermination()
    got = stream_traffic.read_traffic(spark, out)
    w = F.window("ts", "1 minute", "15 seconds")
    expected = (req.dropDuplicates(["request_id"]).groupBy(w.alias("w")).agg(F.count("*").alias("requests"))
                .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "requests"))
    same_rows(got, expected)
    total = got.agg(F.sum("requests")).first()[0]
    assert total == 4 * req.select("request_id").distinct().count()


def test_small_files_share_a_batch(spark, small_dir):
    work = tempfile.mkdtemp(prefix="small-files-")
    RawTables(spark, small_dir).rec_requests().repartition(9).write.parquet(f"{work}/rec_requests.parquet")
    query = stream_traffic.start_traffic(spark, f"{work}/rec_requests*.parquet", f"{work}/out", f"{work}/ckpt")
    query.awaitTermination()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 1


def test_readers_open_a_snapshot_and_later_batches_only(spark):
    sink = KeyedSink(os.path.join(tempfile.mkdtemp(prefix="sink-"), "out"), "k long, v long", ("k",), span=4)
    state = {}
    for batch in range(11):
        keys = {batch % 3, 5 + batch % 2, 100 + batch}
        state |= {k: batch for k in keys}
        rows = spark.createDataFrame([(k, batch) for k in keys], "k long, v long").coalesce(1)
        sink.write(rows, batch)
        if batch in (3, 6, 7):  # a replayed batch changes nothing
            sink.write(rows, batch)
        if batch in (0, 3, 4, 10):
            found = sink.read(spark)
            assert dict(map(tuple, found.collect())) == state and found.count() == len(state)
    assert not [f for f in found.inputFiles() if "/span=0000000000/" in f or "/span=0000000001/" in f]
