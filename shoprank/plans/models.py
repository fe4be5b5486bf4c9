"""Model jobs: item factorisation and similar items, the boosted ranker, its
scores, feature importance and saved artefacts."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprank.operators import cells, ranker, ranking, similarity
from shoprank.operators.encoding import decode, encode
from shoprank.operators.factors import fit_item_blocks
from shoprank.plans.context import Research
from shoprank.plans.splits import matrix_cells
from shoprank.session import output_root, shared_dir
from shoprank.sources.readers import RawTables
from shoprank.sources.tables import materialize, write_table

# Research factorisation settings.
ALS_RANK = 50
ALS_ITERATIONS = 50
ALS_REG = 0.05
NEIGHBOURS = 5
RANKER_TREES = 20
LEAST_COSINE = 1e-3


def coded_matrix(r: Research) -> DataFrame:
    train, _ = r.research_split
    coded = encode(matrix_cells(train), "user_id", r.dictionaries, "user_id", "user_code")
    return encode(coded, "item_id", r.dictionaries, "item_id", "item_code")


def item_factors(r: Research, rank: int = ALS_RANK, iterations: int = ALS_ITERATIONS,
                 reg: float = ALS_REG, seed: int = 42) -> DataFrame:
    """Item vectors of the implicit factorisation, keyed by item id."""
    shared_dir(r.spark)
    factors = fit_item_blocks(materialize(coded_matrix(r), "coded-matrix"), rank, iterations, reg, seed)
    return decode(factors, "item_code", r.dictionaries, "item_id", "item_id").select("item_id", "features")


def fit_item_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_factors(Research(spark, data_dir))


def similar_items_from_factors(spark: SparkSession, data_dir: str, n: int = NEIGHBOURS) -> DataFrame:
    """Exact top-n cosine neighbours of every embedding vector."""
    vectors = similarity.usable_vectors(RawTables(spark, data_dir).embeddings(), "vec_id", "embedding")
    return similarity.exact_similar(vectors, n)


def approx_similar_items(spark: SparkSession, data_dir: str, n: int = NEIGHBOURS) -> DataFrame:
    """Top-n cosine neighbours from an index of cells, with exact scores."""
    vectors = similarity.usable_vectors(RawTables(spark, data_dir).embeddings(), "vec_id", "embedding")
    return cells.similar_by_cells(vectors, n)


def factor_neighbours(r: Research, n: int = NEIGHBOURS, iterations: int = ALS_ITERATIONS) -> DataFrame:
    """Up to n cosine neighbours of every trained item.  Items that no chain of users
    connects have orthogonal factors, so near-zero cosines make no neighbours."""
    vectors = materialize(similarity.usable_vectors(item_factors(r, iterations=iterations), "item_id", "features"),
                          "item-factors")
    return cells.similar_by_cells(vectors, n, least_score=LEAST_COSINE)


def build_similar_items(spark: SparkSession, data_dir: str, n: int = NEIGHBOURS,
                        iterations: int = ALS_ITERATIONS) -> DataFrame:
    """Matrix, factorisation, n cosine neighbours per trained item; written
    as the similar-items table."""
    return write_table(factor_neighbours(Research(spark, data_dir), n, iterations), "similar_items")


def factor_online_recs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Online lists from the factorisation's neighbour table, the table the
    similar-item service serves: each user's recent live items, their
    cosine neighbours (rank <= k), best score per item, first k."""
    from shoprank.operators import delivery

    r = Research(spark, data_dir)
    neighbours = materialize(factor_neighbours(r), "factor-neighbours")
    return delivery.online_recs(delivery.recent_items(r.raw.live_events(), k), neighbours, k)


class RankerJob:
    def __init__(self, spark: SparkSession, data_dir: str | None = None, trees: int = RANKER_TREES,
                 research: Research | None = None):
        self.spark = spark
        self.research = research or Research(spark, data_dir)
        self.trees = trees

    @cached_property
    def training(self) -> DataFrame:
        """Training candidates, written once: the learner passes over them many times."""
        return materialize(self.research.training_candidates, "training-candidates")

    @cached_property
    def ranking(self) -> DataFrame:
        return materialize(self.research.ranking_candidates, "ranking-candidates")

    def fit(self):
        return ranker.fit_ranker(self.training, self.trees)

    def scores(self, model) -> DataFrame:
        scored = ranker.score(model, self.ranking)
        return scored.select("user_id", "item_id", "timestamp", "score")


def fit_ranker(spark: SparkSession, data_dir: str, trees: int = RANKER_TREES) -> DataFrame:
    """Fit the ranker and return its training rows with their fitted scores."""
    job = RankerJob(spark, data_dir, trees)
    model = job.fit()
    return ranker.score(model, job.training) \
        .select("user_id", "item_id", "timestamp", F.col("target").cast("int").alias("target"), "score")


def score_candidates(spark: SparkSession, data_dir: str, trees: int = RANKER_TREES) -> DataFrame:
    job = RankerJob(spark, data_dir, trees)
    return job.scores(job.fit())


def feature_importance(spark: SparkSession, data_dir: str, trees: int = RANKER_TREES) -> DataFrame:
    return ranker.feature_importance(spark, RankerJob(spark, data_dir, trees).fit())


def model_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    return f"{(root or output_root(spark)).rstrip('/')}/{name}/model-{uuid.uuid4().hex[:12]}"


def train_ranker_and_recommend(spark: SparkSession, data_dir: str, trees: int = RANKER_TREES) -> DataFrame:
    """Fit, save the model, score every ranking candidate and write the ranked
    recommendations (user_id, item_id, rank, score).  The written table also names
    the saved model that made it, in the column `model`."""
    job = RankerJob(spark, data_dir, trees)
    model, path = job.fit(), model_path(spark, "ranker")
    ranker.save(model, path)
    recs = ranking.rank_per_user(job.scores(model).select("user_id", "item_id", "score"))
    return write_table(recs.withColumn("model", F.lit(path)), "ranker_recommendations") \
        .select("user_id", "item_id", "rank", "score")


def persist_ranker_artifacts(spark: SparkSession, data_dir: str, trees: int = RANKER_TREES) -> DataFrame:
    """Save the ranker and the id dictionaries, reload both as a later job
    would, re-encode the candidates with the reloaded dictionaries and score
    them with the reloaded model."""
    job = RankerJob(spark, data_dir, trees)
    model = job.fit()
    path = model_path(spark, "ranker")
    ranker.save(model, path)
    dictionaries = write_table(job.research.dictionaries, "id_dictionaries")

    reloaded = ranker.load(path)
    r = job.research
    rows = job.ranking.drop("categoryid_enc", "parentid_enc")
    recoded = encode(encode(rows, "categoryid", dictionaries, "categoryid", "categoryid_enc"),
                     "parentid", dictionaries, "parentid", "parentid_enc")
    return ranker.score(reloaded, recoded).select("user_id", "item_id", "timestamp", "score")


# Reference SQL --------------------------------------------------------------

USABLE_VECTORS_SQL = """
SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e FROM embeddings
WHERE embedding IS NOT NULL AND len(embedding) > 0 AND list_count(embedding) = len(embedding)
  AND list_bool_and(list_transform(CAST(embedding AS DOUBLE[]), lambda x: isfinite(x)))
  AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
"""

SIMILAR_ITEMS_FROM_FACTORS_SQL = f"""
WITH v AS ({USABLE_VECTORS_SQL}),
p AS (SELECT a.vec_id AS item_id_init, b.vec_id AS item_id_sim, list_cosine_similarity(a.e, b.e) AS score
      FROM v a JOIN v b ON a.vec_id <> b.vec_id AND len(a.e) = len(b.e))
SELECT item_id_init, item_id_sim, score, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY item_id_init ORDER BY score DESC, item_id_sim) AS INTEGER) AS rank
  FROM p) WHERE rank <= 5
"""
