"""Jobs around the ranker: its training rows, scores, lists and saved artefacts."""

import os

import numpy as np
import pytest
from shoprank.plans import candidates, models
from shoprank.plans.context import Research
from tests.oracle import assert_same, duck

ROW = ["user_id", "item_id", "timestamp"]


@pytest.fixture(scope="module")
def ranking(spark, small_dir):
    return candidates.build_ranking_candidates(spark, small_dir)


def same_keys(a, b, keys):
    a, b = a.select(*keys), b.select(*keys)
    return a.count() > 0 and a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_training_rows_and_features_of_negatives(spark, small_dir):
    rows = candidates.build_training_candidates(spark, small_dir)
    assert_same(rows.where("target = 1"), duck(small_dir), candidates.TRAINING_POSITIVES_SQL)
    negatives = rows.where("target = 0").toPandas()
    labels = Research(spark, small_dir).retrain.labels
    assert not negatives.user_id.duplicated().any() and set(negatives.user_id) <= set(rows.where("target = 1").toPandas().user_id)
    assert rows.where("target = 0").select(*ROW).exceptAll(labels.where("target = 0").select(*ROW)).count() == 0
    found = {r.user_id: r for r in candidates.user_features_non_target(spark, small_dir).collect()}
    assert set(found) == set(negatives.user_id)
    for row in negatives.itertuples():  # one row a user: no span and no spread
        r = found[row.user_id]
        assert (r.item_id_week, r.item_viewed, r.rating_std) == (0, 1, None) and np.isclose(r.rating_avg, row.rating)


def test_scores_of_candidates_survive_saving(spark, small_dir, ranking):
    scored = models.score_candidates(spark, small_dir, trees=2).cache()
    again = models.persist_ranker_artifacts(spark, small_dir, trees=2).cache()
    assert same_keys(scored, ranking, ROW) and same_keys(again, ranking, ROW)
    a, b = (df.orderBy(*ROW, "score").toPandas().score for df in (scored, again))
    assert a.between(0, 1).all() and a.nunique() > 1 and np.allclose(a, b)
