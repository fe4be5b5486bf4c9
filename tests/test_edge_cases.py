"""Hand-derived cases for semantics the generated tables rarely exercise.
All rows here are small, made-up inputs built by the test."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shoprank.functions.columns import is_event, is_transaction, minute_time
from shoprank.operators import candidates, catalog, delivery, explore, features, monitoring, ranking, splits
from shoprank.operators.encoding import build_dictionaries
from shoprank.operators.features import add_calendar
from shoprank.plans import recommend


def test_purchase_and_cart_flags(spark):
    df = spark.createDataFrame([("view", None), ("addtocart", None), ("transaction", 7), ("transaction", 0),
                                (None, None), ("AddToCart", None), ("addtocart ", None)],
                               "event string, transactionid long")
    got = [(r.t, r.c) for r in df.select(is_transaction("transactionid").alias("t"),
                                         is_event("event").alias("c")).collect()]
    assert got == [(0, 0), (0, 1), (1, 0), (0, 0), (0, 0), (0, 0), (0, 0)]


def test_minute_time_and_calendar(spark):
    df = spark.createDataFrame([(1704067259999,), (None,)], "ms long")
    out = add_calendar(df.select(minute_time("ms").alias("timestamp"))).collect()
    assert out[0].timestamp == datetime(2024, 1, 1, 0, 0)
    assert (out[0].day_of_week, out[0].day, out[0].hour) == (0, 1, 0)
    assert (out[1].timestamp, out[1].day_of_week, out[1].day, out[1].hour) == (None, None, None, None)


def test_clean_log_and_latest_value(spark):
    rows = [(1000 * 60, 1, "available", "1"), (2000 * 60, 1, "available", "0"),
            (3000 * 60, 1, "available", "1"), (3000 * 60, 1, "available", "1"),
            (3000 * 60, 1, "categoryid", "12.0"), (3000 * 60, 2, "categoryid", "7"),
            (3000 * 60, 2, "categoryid", "9"), (3000 * 60, 3, "790", None)]
    props = spark.createDataFrame(rows, "timestamp long, itemid long, property string, value string")
    cleaned = {(r.item_id, r.property, r.value): r.timestamp for r in catalog.clean_property_log(props).collect()}
    assert cleaned[(1, "available", "1")] == datetime(1970, 1, 1, 0, 3)
    assert cleaned[(1, "available", "0")] == datetime(1970, 1, 1, 0, 2)
    attrs = {r.item_id: (r.available, r.categoryid) for r in catalog.item_attributes(props).collect()}
    # '12.0' is not an integer; equal times go to the larger text ('9' > '7')
    assert attrs == {1: ("1", 0), 2: (None, 9), 3: (None, 0)}


def test_parent_of_missing_category_is_category_zero(spark):
    items = spark.createDataFrame([(1, 0), (2, 5)], "item_id long, categoryid long")
    tree = spark.createDataFrame([(0, 9), (5, None)], "categoryid long, parentid long")
    got = {r.item_id: r.parentid for r in catalog.attach_parent_category(items, tree).collect()}
    assert got == {1: 9, 2: None}


def test_cart_quartiles_interpolate(spark):
    counts = spark.createDataFrame([(1,), (2,), (3,), (10,)], "x long")
    row = explore.count_distribution(counts, "x").first()
    assert (row.users, row.min, row.max) == (4, 1.0, 10.0)
    assert (row.q25, row.q50, row.q75) == pytest.approx((1.75, 2.5, 4.75))
    single = explore.count_distribution(spark.createDataFrame([(3,)], "x long"), "x").first()
    assert single.std is None and single.q50 == 3.0


def test_rating_scaling(spark):
    counts = spark.createDataFrame([(1, 1), (2, 3), (3, 5)], "item_id long, rating_count long")
    assert sorted(r.rating for r in features.item_rating(counts).collect()) == [0.0, 0.5, 1.0]
    flat = spark.createDataFrame([(1, 4), (2, 4)], "item_id long, rating_count long")
    assert [r.rating for r in features.item_rating(flat).collect()] == [0.0, 0.0]


def test_user_features_whole_days(spark):
    df = spark.createDataFrame([(1, datetime(2024, 1, 1, 23), 0.0), (1, datetime(2024, 1, 9, 1), 1.0),
                                (2, datetime(2024, 1, 1), 0.5)], "user_id long, timestamp timestamp, rating double")
    got = {r.user_id: r for r in features.user_features(df).collect()}
    assert got[1].item_id_week == 1.0 and got[1].item_viewed == 2
    assert got[1].rating_avg == 0.5 and got[1].rating_std == pytest.approx(0.707107, abs=1e-6)
    assert got[2].rating_std is None and got[2].item_id_week == 0.0


def test_split_sends_cutoff_and_null_times_to_test(spark):
    df = spark.createDataFrame([(datetime(2015, 9, 1),), (None,), (datetime(2015, 8, 31, 23, 59),)], "timestamp timestamp")
    got = [r.split for r in splits.split_at(df, datetime(2015, 9, 1)).collect()]
    assert got == ["test", "test", "train"]


def test_dictionary_codes_sort_numerically_with_null_last(spark):
    values = spark.createDataFrame([("c", 10), ("c", 2), ("c", 1), ("c", 2), ("c", None), ("u", 5)],
                                   "dictionary string, value long")
    got = {(r.dictionary, r.value): r.code for r in build_dictionaries(values).collect()}
    assert got == {("c", 1): 0, ("c", 2): 1, ("c", 10): 2, ("c", None): 3, ("u", 5): 0}


def test_training_rows_per_user(spark):
    rows = [("a", 1), ("a", 1), ("a", 0), ("a", 0), ("a", 0), ("b", 0), ("b", 0), ("c", 1)]
    df = spark.createDataFrame([(i, u, t) for i, (u, t) in enumerate(rows)], "item_id long, user_id string, target int")
    got = candidates.training_rows(df).groupBy("user_id").agg(F.count("*").alias("n"), F.sum("target").alias("p"))
    assert {(r.user_id, r.n, r.p) for r in got.collect()} == {("a", 3, 2), ("c", 1, 1)}


def test_recent_items_keeps_store_of_eleven(spark):
    ev = spark.createDataFrame([(i, 7, i, datetime(2024, 1, 1, 0, i)) for i in range(1, 13)] +
                               [(12, 7, 12, datetime(2024, 1, 1, 0, 12))],
                               "event_id long, user_id long, item_id long, ts timestamp")
    three = [r.item_id for r in delivery.recent_items(ev, 3).orderBy("position").collect()]
    assert three == [12, 11, 10]
    all_ = [r.item_id for r in delivery.recent_items(ev, 20).orderBy("position").collect()]
    assert all_ == list(range(12, 1, -1))


def test_online_list_keeps_best_score(spark):
    recent = spark.createDataFrame([(1, 1, 1), (1, 2, 2)], "user_id long, position int, item_id long")
    nb = spark.createDataFrame([(1, 5, 0.9, 1), (1, 6, 0.4, 2), (2, 6, 0.8, 1), (2, 1, 0.7, 2)],
                               "item_id_init long, item_id_sim long, score double, rank int")
    got = [r.item_id for r in delivery.online_recs(recent, nb, 10).orderBy("rank").collect()]
    assert got == [5, 6, 1]


@pytest.mark.parametrize("offline,online,k,expected", [
    ([1, 2, 3, 4, 5], [6, 7, 1], 5, [1, 7, 3, 4, 5]),
    ([1, 2], [6, 1, 8, 9], 4, [1, 8, 9]),
    ([1, 2, 2], [], 3, [1, 2]),
])
def test_blend(spark, offline, online, k, expected):
    o = spark.createDataFrame([(1, i + 1, x) for i, x in enumerate(offline)], "user_id long, rank int, item_id long")
    n = spark.createDataFrame([(1, i + 1, x) for i, x in enumerate(online)], "user_id long, rank int, item_id long")
    got = [r.item_id for r in delivery.blend(o, n, "user_id", k).orderBy("rank").collect()]
    assert got == expected


def test_offline_fallback_to_popular(spark):
    users = spark.createDataFrame([(1,), (2,), (3,)], "user_id long")
    personal = spark.createDataFrame([(1, 1, 50), (1, 2, 51)], "user_id long, rank int, item_id long")
    popular = spark.createDataFrame([(i, 10 + i) for i in range(1, 8)], "rank int, item_id long")
    got = delivery.offline_recs(users, personal, popular, 5)
    lists = {}
    for r in got.orderBy("user_id", "rank").collect():
        lists.setdefault(r.user_id, []).append((r.item_id, r.source))
    assert lists[1] == [(50, "personal"), (51, "personal")]
    assert lists[2] == lists[3] == [(11 + i, "default") for i in range(5)]


def test_latency_histogram_and_mean(spark):
    req = spark.createDataFrame([(s,) for s in (0.05, 0.1, 0.3, 2.0, 12.0)], "seconds double")
    got = [(r.le, r["count"]) for r in monitoring.latency_histogram(req).collect()]
    assert got == [("0.1", 2), ("0.5", 3), ("1", 3), ("3", 4), ("5", 4), ("10", 4), ("+Inf", 5)]
    assert monitoring.mean_latency(req).first().mean_seconds == pytest.approx(2.89)


def test_partition_count_for_large_inputs():
    from shoprank.session import shuffle_partitions_for

    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(100 * 1024 ** 4) == 100 * 1024 ** 4 // (200 * 1024 ** 2)


def test_histories_are_cut_before_they_meet_the_holdout(spark, small_dir, capsys):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with many users in the holdout
    try:
        recommend.Delivery(spark, small_dir).personal_top(5).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = capsys.readouterr().out
    assert 0 < plan.index("LeftSemi") < plan.index("WindowGroupLimit")


def test_large_tables_get_more_shuffle_partitions(spark, small_dir):
    from shoprank.session import size_shuffles
    from shoprank.sources.readers import stored_bytes

    session, gb = spark.newSession(), 1024 ** 3
    partitions = lambda: int(session.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.files.maxPartitionBytes", "5m")
    before = partitions()
    size_shuffles(session, 1000)
    assert partitions() == before
    size_shuffles(session, 16 * gb)
    size_shuffles(session, gb)  # never lowered
    assert partitions() == 1024
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "5m"
    log = f"{small_dir}/shop_events.parquet"
    assert stored_bytes(spark, log) == os.path.getsize(log)
