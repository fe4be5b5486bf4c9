"""Recommendation delivery for whole tables of users: offline lists with a
popular fallback, neighbour lookup, recent items, online lists and blending.

Every list is a long table (key, rank, item_id).  The per-user work is bounded
(k, the recent-item store, the neighbour count), so windows here only ever see
short groups; the one unbounded input, a user's personal list, is cut to k by
a `WindowGroupLimit`-friendly filter before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoprank.operators.ordering import first_n_per_group, number_rows, running_sum

# Neighbours on each side of an item in the stand-in neighbour table.
STAND_IN_REACH = 3
# Items the recent-item store keeps per user (one more than its nominal ten).
STORE_SIZE = 11


def popular_array(popular: DataFrame, k: int | None = None) -> Column:
    """The popular list (first k entries, or all of its fixed length) as one
    sorted array of (rank, item_id), a scalar subquery evaluated once."""
    top = popular.where(F.col("rank") <= k) if k is not None else popular
    return top.agg(F.sort_array(F.collect_list(F.struct("rank", "item_id")))).scalar()


def offline_recs(users: DataFrame, personal: DataFrame, popular: DataFrame, k: int = 10) -> DataFrame:
    """First k personal rows, or the first k popular items for users without a
    personal list (not padded; repeats kept).  `source` tells which."""
    has_list = personal.select("user_id").distinct()
    known = (users.join(personal.where(F.col("rank") <= k), "user_id", "inner")
             .select("user_id", "rank", "item_id", F.lit("personal").alias("source")))
    fallback = (users.join(has_list, "user_id", "left_anti")
                .select("user_id", F.inline(popular_array(popular, k)))
                .select("user_id", F.col("rank").cast("int"), "item_id", F.lit("default").alias("source")))
    return known.unionByName(fallback)


def stand_in_neighbours(items: DataFrame, reach: int = STAND_IN_REACH) -> DataFrame:
    """Deterministic neighbour table standing in for a similarity model:
    within a category, items sorted by id; the `reach` items before and after
    an item are its neighbours with score 1 / (1 + distance)."""
    positioned = number_rows(items.select("item_id", "categoryid"), ["categoryid"],
                             [F.col("item_id").asc()], "pos")
    offsets = [o for o in range(-reach, reach + 1) if o != 0]
    probes = positioned.select(F.col("item_id").alias("item_id_init"), "categoryid",
                               F.explode(F.array(*[F.lit(o) for o in offsets])).alias("offset"),
                               "pos")
    probes = probes.withColumn("pos", F.col("pos") + F.col("offset"))
    pairs = probes.join(positioned.withColumnRenamed("item_id", "item_id_sim"), ["categoryid", "pos"])
    scored = pairs.select("item_id_init", "item_id_sim",
                          (F.lit(1.0) / (F.lit(1.0) + F.abs("offset"))).alias("score"))
    w = Window.partitionBy("item_id_init").orderBy(F.col("score").desc(), F.col("item_id_sim").asc())
    return scored.withColumn("rank", F.row_number().over(w).cast("int"))


def lookup_similar(items: DataFrame, neighbours: DataFrame, k: int = 3) -> DataFrame:
    """First k neighbours of each given item; unknown items give nothing."""
    wanted = items.select(F.col("item_id").alias("item_id_init")).distinct()
    return (neighbours.where(F.col("rank") <= k).join(wanted, "item_id_init", "left_semi")
            .select("item_id_init", "rank", "item_id_sim", "score"))


def newest_events(events: DataFrame, n: int = STORE_SIZE) -> DataFrame:
    """Each user's newest n live events (event_id, user_id, item_id, ts), numbered in `position`, newest first.

    Copies of an event (same event_id) share (ts, event_id), so a dense rank
    numbers them alike; the group limit is applied before the shuffle, and
    collapsing the copies needs no second shuffle because rows are already
    clustered by user.
    """
    w = Window.partitionBy("user_id").orderBy(F.col("ts").desc(), F.col("event_id").desc())
    ranked = events.withColumn("position", F.dense_rank().over(w)).where(F.col("position") <= n)
    return (ranked.groupBy("user_id", "position").agg(*[F.first(c).alias(c) for c in ("item_id", "event_id", "ts")])
            .withColumn("position", F.col("position").cast("int")))


def recent_items(events: DataFrame, k: int = 10, store: int = STORE_SIZE) -> DataFrame:
    """Each user's newest min(k, store) live items, newest first."""
    return newest_events(events, min(k, store)).select("user_id", "position", "item_id")


def merge_neighbours(recent: DataFrame, neighbours: DataFrame, key: str = "user_id",
                     k: int = 10) -> DataFrame:
    """Online list: neighbours (rank <= k) of each recent item, ordered by score
    descending, then recent position, then neighbour rank; each item keeps its
    first (best) entry; first k, ranked 1..  When `recent` carries a `k`
    column, that per-key limit replaces `k`."""
    if "k" not in recent.columns:
        recent = recent.withColumn("k", F.lit(int(k)))
    entries = (recent.join(neighbours.withColumnRenamed("item_id_init", "item_id")
                           .withColumnRenamed("rank", "nrank"), "item_id")
               .where(F.col("nrank") <= F.col("k"))
               .select(key, "k", F.col("item_id_sim").alias("item_id"), "score", "position", "nrank"))
    best = (entries.groupBy(key, "item_id")
            .agg(F.min(F.struct((-F.col("score")).alias("neg"), "position", "nrank")).alias("b"),
                 F.max("k").alias("k")))
    ordered = [F.col("b.neg").asc(), F.col("b.position").asc(), F.col("b.nrank").asc()]
    top = first_n_per_group(best, [key], ordered, F.col("k"), "rank")
    return top.select(key, F.col("rank").cast("int"), "item_id", (-F.col("b.neg")).alias("score"))


def online_recs(recent: DataFrame, neighbours: DataFrame, k: int = 10) -> DataFrame:
    return merge_neighbours(recent, neighbours, "user_id", k)


def blend(offline: DataFrame, online: DataFrame, key: str = "user_id", k=10) -> DataFrame:
    """Alternate offline and online lists position by position.

    Where both lists have position r (1-based), odd r takes the offline item
    and even r the online item; past the shorter list the longer one
    continues.  Later repeats are dropped and the first k kept.  `k` is a
    number or a (key, k) table of per-key limits.
    """
    o = offline.select(key, "rank", F.col("item_id").alias("o_item"))
    n = online.select(key, "rank", F.col("item_id").alias("n_item"))
    joined = o.join(n, [key, "rank"], "full_outer")
    both = F.col("o_item").isNotNull() & F.col("n_item").isNotNull()
    chosen = (F.when(both & (F.col("rank") % 2 == 0), F.col("n_item"))
              .when(both, F.col("o_item")).otherwise(F.coalesce("o_item", "n_item")))
    merged = joined.select(key, "rank", chosen.alias("item_id"))
    firsts = merged.groupBy(key, "item_id").agg(F.min("rank").alias("_pos"))
    if isinstance(k, DataFrame):
        firsts = firsts.join(k.select(key, "k"), key, "inner")
        limit = F.col("k")
    else:
        limit = F.lit(int(k))
    top = first_n_per_group(firsts, [key], [F.col("_pos").asc()], limit, "rank")
    return top.select(key, F.col("rank").cast("int"), "item_id")


# Per-request answers --------------------------------------------------------

def offline_for_requests(requests: DataFrame, personal: DataFrame, popular: DataFrame) -> DataFrame:
    """Offline list of each request (request_id, user_id, k): positions 1..k
    of the user's personal list, or the popular list's first k items.

    Each request is expanded to its k positions and joined on
    (user_id, rank), so a user with many requests or a very long list only
    ever meets one personal row per position.
    """
    lengths = personal.groupBy("user_id").agg(F.max("rank").alias("_length"))
    tagged = requests.join(lengths, "user_id", "left").withColumn("_listed", F.col("_length").isNotNull())
    # a request never expands past its user's list, however large its k
    last = F.least(F.col("k"), F.col("_length"))
    positions = (tagged.where(F.col("_listed"))
                 .select("request_id", "user_id", F.explode(F.sequence(F.lit(1), last)).alias("rank")))
    known = positions.join(personal.select("user_id", "rank", "item_id"), ["user_id", "rank"])
    pop = popular_array(popular)
    fallback = (tagged.where(~F.col("_listed"))
                .select("request_id", "k", F.inline(pop)).where(F.col("rank") <= F.col("k")))
    return (known.select("request_id", F.col("rank").cast("int"), "item_id")
            .unionByName(fallback.select("request_id", F.col("rank").cast("int"), "item_id")))


def recent_as_of(requests: DataFrame, events: DataFrame, store: int = STORE_SIZE) -> DataFrame:
    """For each request (request_id, user_id, ts, k), the user's newest
    min(k, store) live events with event ts <= request ts, as (request_id,
    position, item_id); copies of an event (same event_id) count once.

    Instead of pairing every request with every earlier event of its user,
    events and requests are merged into one time-ordered stream per user
    (events first at equal times) and a running count of events numbers
    each event (seq) and tells each request how many events it can see.  A
    request then joins exactly its last events by (user_id, seq).
    """
    ev = events.dropDuplicates(["event_id"]).select("event_id", "user_id", "item_id", "ts")
    merged = (ev.select("user_id", "ts", F.lit(0).alias("kind"), F.col("event_id").alias("id"), "item_id")
              .unionByName(requests.select("user_id", "ts", F.lit(1).alias("kind"),
                                           F.col("request_id").alias("id"),
                                           F.lit(None).cast("bigint").alias("item_id"))))
    counted = running_sum(merged, ["user_id"], [F.col("ts").asc(), F.col("kind").asc(), F.col("id").asc()],
                          (F.col("kind") == 0).cast("int"), "seen")
    seq = counted.where(F.col("kind") == 0).select("user_id", F.col("seen").alias("seq"), "item_id")
    seen = (counted.where(F.col("kind") == 1).select(F.col("id").alias("request_id"), "seen")
            .join(requests.select("request_id", "user_id", "k"), "request_id"))
    n = F.least(F.col("k"), F.lit(store), F.col("seen"))
    probes = (seen.where(n >= 1)
              .select("request_id", "user_id", "k", "seen",
                      F.explode(F.sequence(F.lit(1).cast("bigint"), n.cast("bigint"))).alias("position")))
    probes = probes.withColumn("seq", F.col("seen") - F.col("position") + 1)
    return (probes.join(seq, ["user_id", "seq"])
            .select("request_id", "k", F.col("position").cast("int"), "item_id"))


def answer_requests(requests: DataFrame, events: DataFrame, personal: DataFrame,
                    popular: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Blended list of every request with its own k, from the live events
    known at its time."""
    offline = offline_for_requests(requests, personal, popular)
    recent = recent_as_of(requests, events)
    online = merge_neighbours(recent, neighbours, "request_id")
    return blend(offline, online, "request_id", requests.select("request_id", "k"))
