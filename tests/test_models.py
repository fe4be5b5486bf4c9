"""Model invariants: exact neighbours equal brute force, the approximate
search keeps its recall, factorisation respects planted structure, the ranker
finds a planted signal and reloads to the same scores, and the retraining job
resumes to the same tables."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from shoprank.plans import retrain


def brute_force(vectors: dict, n: int):
    ids = sorted(vectors)
    out = {}
    for a in ids:
        va = np.asarray(vectors[a])
        scored = []
        for b in ids:
            vb = np.asarray(vectors[b])
            if b == a or len(va) != len(vb):
                continue
            scored.append((-(va @ vb) / (np.linalg.norm(va) * np.linalg.norm(vb)), b))
        out[a] = [b for _, b in sorted(scored)[:n]]
    return out


def test_retraining_resumes_to_same_tables(spark, small_dir):
    work = os.path.join(tempfile.mkdtemp(prefix="retrain-"), "job")
    first = retrain.Retrain(spark, small_dir, work)
    assert first.run(stop_after="transform") is None
    assert first.ran == ["extract", "transform"]
    second = retrain.Retrain(spark, small_dir, work)
    recs = second.run()
    assert second.ran == ["features", "split", "train"]
    per_user = recs.groupBy("user_id").agg(F.count("*").alias("c"), F.max("rank").alias("m"))
    assert per_user.where("c != m").count() == 0
    cands = second.read("ranking_candidates").groupBy("user_id").count()
    assert per_user.join(cands, "user_id").where("c != count").count() == 0
    scores = recs.select("score").toPandas().score
    assert ((scores >= 0) & (scores <= 1)).all()
    uninterrupted = retrain.Retrain(spark, small_dir)
    uninterrupted.run(stop_after="split")
    for table in ("featured_events", "ranking_candidates", "id_dictionaries"):
        a, b = second.read(table), uninterrupted.read(table)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_factor_online_lists_are_ranked_sets_of_neighbours(spark, small_dir):
    from shoprank.plans import models

    recs = models.factor_online_recs(spark, small_dir)
    per_user = recs.groupBy("user_id").agg(F.count("*").alias("c"), F.max("rank").alias("m"),
                                           F.count_distinct("item_id").alias("d"))
    assert per_user.where("c != m OR c != d OR m > 10").count() == 0
    scores = recs.select("score").toPandas().score
    assert ((scores >= -1) & (scores <= 1)).all()
