"""Recommendation tables: ranked personal lists, offline / online / blended
lists for the logged users, and batch answers to the logged requests."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprank.functions.columns import stand_in_score
from shoprank.operators import candidates as cand
from shoprank.operators import delivery, ranking
from shoprank.operators.catalog import item_attributes
from shoprank.plans.candidates import HOLDOUT_SQL, LABELS_SQL, RETRAIN_TRAIN_SQL
from shoprank.plans.context import Research
from shoprank.plans.featured import ITEM_ATTRIBUTES_SQL
from shoprank.plans.splits import TOP_POPULAR_SQL
from shoprank.sources.tables import write_table

OFFLINE_ENDPOINTS = ("/recommendations", "/recommendations_offline")
BLENDED_ENDPOINT = "/recommendations"


class Delivery:
    """Inputs of the delivery jobs over one data set.  Personal lists use the
    deterministic stand-in score, so every list downstream is reproducible."""

    def __init__(self, spark: SparkSession, data_dir: str, research: Research | None = None):
        self.research = research or Research(spark, data_dir)
        self.raw = self.research.raw

    def scored_candidates(self) -> DataFrame:
        r = self.research.retrain
        rows = cand.ranking_rows(r.history, r.holdout)
        return rows.select("user_id", "item_id", stand_in_score().alias("score"))

    def personal(self) -> DataFrame:
        return self._personal

    @cached_property
    def _personal(self) -> DataFrame:
        return ranking.rank_per_user(self.scored_candidates())

    def personal_top(self, k: int) -> DataFrame:
        """The first k personal rows of each user in the holdout. Histories are cut to k rows before they are
        joined with these users, so the history of a very busy user never meets in one task."""
        r = self.research.retrain
        scored = r.history.select("user_id", "item_id", stand_in_score().alias("score"))
        return cand.ranking_rows(ranking.top_k_per_user(scored, k), r.holdout)

    def request_users(self) -> DataFrame:
        return self.raw.rec_requests().select("user_id").distinct()

    def neighbours(self) -> DataFrame:
        return self._neighbours

    @cached_property
    def _neighbours(self) -> DataFrame:
        return delivery.stand_in_neighbours(item_attributes(self.raw.item_properties()))

    def live(self) -> DataFrame:
        return self.raw.live_events()

    def offline(self, k: int = 10) -> DataFrame:
        return delivery.offline_recs(self.request_users(), self.personal_top(k), self.research.popular, k)

    def online(self, k: int = 10) -> DataFrame:
        return delivery.online_recs(delivery.recent_items(self.live(), k), self.neighbours(), k)


def rank_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ranked recommendation table (stand-in scores)."""
    return write_table(Delivery(spark, data_dir).personal().select("user_id", "item_id", "score", "rank"),
                       "recommendations")


def top_k_per_user(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return Delivery(spark, data_dir).personal_top(k)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.dedup_keep_first(Delivery(spark, data_dir).personal())


def offline_recs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return Delivery(spark, data_dir).offline(k)


def serving_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged offline-capable requests answered from a personal list vs the default list."""
    d = Delivery(spark, data_dir)
    requests = (d.raw.rec_requests().where(F.col("endpoint").isin(*OFFLINE_ENDPOINTS))
                .dropDuplicates(["request_id"]).select("request_id", "user_id"))
    listed = d.scored_candidates().select("user_id").distinct().withColumn("listed", F.lit(True))
    tagged = requests.join(listed, "user_id", "left")
    source = F.when(F.col("listed"), F.lit("personal")).otherwise(F.lit("default"))
    return tagged.groupBy(source.alias("source")).agg(F.count(F.lit(1)).alias("requests"))


def lookup_similar(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    d = Delivery(spark, data_dir)
    return delivery.lookup_similar(d.live(), d.neighbours(), k)


def recent_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return delivery.recent_items(Delivery(spark, data_dir).live(), k)


def online_recs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return Delivery(spark, data_dir).online(k)


def blend_recs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    d = Delivery(spark, data_dir)
    online = d.online(k).join(d.request_users(), "user_id", "left_semi")
    return delivery.blend(d.offline(k), online, "user_id", k)


def blended_requests(raw_requests: DataFrame) -> DataFrame:
    """Distinct blended-endpoint requests with k >= 1."""
    return (raw_requests.where((F.col("endpoint") == BLENDED_ENDPOINT) & (F.col("k") >= 1))
            .dropDuplicates(["request_id"]).select("request_id", "user_id", "ts", "k"))


def largest_k(requests: DataFrame) -> int:
    """How many entries of a list are ever asked for, at least one."""
    return max(requests.agg(F.max("k")).first()[0] or 1, 1)


def serve_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every logged blended request in batch, each with its own k and
    only the live events known at its time."""
    d = Delivery(spark, data_dir)
    requests = blended_requests(d.raw.rec_requests())
    return delivery.answer_requests(requests, d.live(), d.personal_top(largest_k(requests)), d.research.popular, d.neighbours())


# Reference SQL --------------------------------------------------------------

STAND_IN_SCORED_SQL = f"""
WITH h AS ({RETRAIN_TRAIN_SQL} UNION ALL {LABELS_SQL})
SELECT user_id, item_id, ((item_id * 7919 + user_id * 104729) % 10007) / 10007.0 AS score
FROM h WHERE user_id IN (SELECT user_id FROM ({HOLDOUT_SQL}))
"""

RANK_PER_USER_SQL = f"""
SELECT user_id, item_id, score,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS INTEGER) AS rank
FROM ({STAND_IN_SCORED_SQL})
"""

TOP_K_PER_USER_SQL = f"""SELECT * FROM ({RANK_PER_USER_SQL}) WHERE rank <= 5"""

DEDUP_KEEP_FIRST_SQL = f"""
WITH firsts AS (SELECT user_id, item_id, min(rank) AS r FROM ({RANK_PER_USER_SQL}) GROUP BY ALL),
rows AS (SELECT f.user_id, f.item_id, f.r, p.score FROM firsts f
         JOIN ({RANK_PER_USER_SQL}) p ON p.user_id = f.user_id AND p.rank = f.r)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY r) AS INTEGER) AS rank, item_id, score
FROM rows
"""

REQUEST_USERS_SQL = "SELECT DISTINCT user_id FROM rec_requests"

def _offline_sql(users_sql: str) -> str:
    return f"""
WITH p AS ({RANK_PER_USER_SQL}), pop AS ({TOP_POPULAR_SQL}), u AS ({users_sql})
SELECT u.user_id, p.rank, p.item_id, 'personal' AS source FROM u JOIN p USING (user_id) WHERE p.rank <= 10
UNION ALL
SELECT u.user_id, pop.rank, pop.item_id, 'default' FROM u, pop
WHERE pop.rank <= 10 AND u.user_id NOT IN (SELECT user_id FROM p)
"""


OFFLINE_RECS_SQL = _offline_sql(REQUEST_USERS_SQL)

SERVING_STATS_SQL = f"""
WITH r AS (SELECT DISTINCT request_id, user_id FROM rec_requests
           WHERE endpoint IN ('/recommendations', '/recommendations_offline')),
p AS (SELECT DISTINCT user_id FROM ({RANK_PER_USER_SQL}))
SELECT CASE WHEN user_id IN (SELECT user_id FROM p) THEN 'personal' ELSE 'default' END AS source,
       count(*) AS requests
FROM r GROUP BY 1
"""

NEIGHBOURS_SQL = f"""
WITH i AS (SELECT item_id, categoryid,
                  row_number() OVER (PARTITION BY categoryid ORDER BY item_id) AS pos
           FROM ({ITEM_ATTRIBUTES_SQL})),
pairs AS (SELECT a.item_id AS item_id_init, b.item_id AS item_id_sim,
                 1.0 / (1 + abs(a.pos - b.pos)) AS score
          FROM i a JOIN i b ON a.categoryid = b.categoryid AND b.pos <> a.pos
                           AND abs(a.pos - b.pos) <= 3)
SELECT item_id_init, item_id_sim, score,
       CAST(row_number() OVER (PARTITION BY item_id_init ORDER BY score DESC, item_id_sim) AS INTEGER) AS rank
FROM pairs
"""

LOOKUP_SIMILAR_SQL = f"""
SELECT item_id_init, rank, item_id_sim, score FROM ({NEIGHBOURS_SQL})
WHERE rank <= 3 AND item_id_init IN (SELECT item_id FROM live_events)
"""


def recent_sql(k: int) -> str:
    return f"""
SELECT user_id, CAST(position AS INTEGER) AS position, item_id FROM (
  SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) AS position
  FROM (SELECT DISTINCT event_id, user_id, item_id, ts FROM live_events)
) WHERE position <= {min(k, 11)}
"""


RECENT_ITEMS_SQL = recent_sql(10)


def _online_sql(k: int) -> str:
    return f"""
WITH r AS ({recent_sql(k)}), n AS ({NEIGHBOURS_SQL}),
e AS (SELECT r.user_id, n.item_id_sim AS item_id, n.score, r.position, n.rank AS nrank
      FROM r JOIN n ON n.item_id_init = r.item_id WHERE n.rank <= {k}),
b AS (SELECT user_id, item_id, score, position, nrank,
             row_number() OVER (PARTITION BY user_id, item_id ORDER BY score DESC, position, nrank) AS dup
      FROM e)
SELECT user_id, rank, item_id, score FROM (
  SELECT user_id, item_id, score,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, position, nrank) AS INTEGER) AS rank
  FROM b WHERE dup = 1
) WHERE rank <= {k}
"""


ONLINE_RECS_SQL = _online_sql(10)

def blend_sql(users_sql: str) -> str:
    """Blended lists (k = 10) of the users listed by `users_sql`."""
    return f"""
WITH o AS (SELECT user_id, rank, item_id FROM ({_offline_sql(users_sql)})),
n AS (SELECT user_id, rank, item_id FROM ({ONLINE_RECS_SQL})
      WHERE user_id IN (SELECT user_id FROM ({users_sql}))),
m AS (SELECT COALESCE(o.user_id, n.user_id) AS user_id, COALESCE(o.rank, n.rank) AS rank,
             CASE WHEN o.item_id IS NOT NULL AND n.item_id IS NOT NULL
                  THEN CASE WHEN COALESCE(o.rank, n.rank) % 2 = 0 THEN n.item_id ELSE o.item_id END
                  ELSE COALESCE(o.item_id, n.item_id) END AS item_id
      FROM o FULL OUTER JOIN n ON o.user_id = n.user_id AND o.rank = n.rank),
f AS (SELECT user_id, item_id, min(rank) AS pos FROM m GROUP BY ALL)
SELECT user_id, rank, item_id FROM (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY pos) AS INTEGER) AS rank, item_id FROM f
) WHERE rank <= 10
"""


BLEND_RECS_SQL = blend_sql(REQUEST_USERS_SQL)
LIVE_USERS_SQL = "SELECT DISTINCT user_id FROM live_events"
RECOMMENDATIONS_STREAM_SQL = blend_sql(LIVE_USERS_SQL)

SERVE_RECOMMENDATIONS_SQL = f"""
WITH req AS (SELECT DISTINCT request_id, user_id, ts, k FROM rec_requests
             WHERE endpoint = '/recommendations' AND k >= 1),
p AS ({RANK_PER_USER_SQL}), pop AS ({TOP_POPULAR_SQL}), nb AS ({NEIGHBOURS_SQL}),
ev AS (SELECT DISTINCT event_id, user_id, item_id, ts FROM live_events),
o AS (SELECT q.request_id, p.rank, p.item_id FROM req q JOIN p ON p.user_id = q.user_id AND p.rank <= q.k
      UNION ALL
      SELECT q.request_id, pop.rank, pop.item_id FROM req q, pop
      WHERE pop.rank <= q.k AND q.user_id NOT IN (SELECT user_id FROM p)),
rc AS (SELECT request_id, k, position, item_id FROM (
         SELECT q.request_id, q.k, e.item_id,
                row_number() OVER (PARTITION BY q.request_id ORDER BY e.ts DESC, e.event_id DESC) AS position
         FROM req q JOIN ev e ON e.user_id = q.user_id AND e.ts <= q.ts)
       WHERE position <= least(k, 11)),
en AS (SELECT rc.request_id, rc.k, nb.item_id_sim AS item_id, nb.score, rc.position, nb.rank AS nrank
       FROM rc JOIN nb ON nb.item_id_init = rc.item_id WHERE nb.rank <= rc.k),
b AS (SELECT *, row_number() OVER (PARTITION BY request_id, item_id ORDER BY score DESC, position, nrank) AS dup
      FROM en),
n AS (SELECT request_id, rank, item_id FROM (
        SELECT request_id, k, item_id,
               row_number() OVER (PARTITION BY request_id ORDER BY score DESC, position, nrank) AS rank
        FROM b WHERE dup = 1) WHERE rank <= k),
m AS (SELECT COALESCE(o.request_id, n.request_id) AS request_id, COALESCE(o.rank, n.rank) AS rank,
             CASE WHEN o.item_id IS NOT NULL AND n.item_id IS NOT NULL
                  THEN CASE WHEN COALESCE(o.rank, n.rank) % 2 = 0 THEN n.item_id ELSE o.item_id END
                  ELSE COALESCE(o.item_id, n.item_id) END AS item_id
      FROM o FULL OUTER JOIN n ON o.request_id = n.request_id AND o.rank = n.rank),
f AS (SELECT request_id, item_id, min(rank) AS pos FROM m GROUP BY ALL)
SELECT f.request_id, CAST(row_number() OVER (PARTITION BY f.request_id ORDER BY pos) AS INTEGER) AS rank, item_id
FROM f JOIN req USING (request_id)
QUALIFY rank <= req.k
"""
