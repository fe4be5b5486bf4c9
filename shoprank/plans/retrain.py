"""The retraining job: raw tables to a saved ranker and recommendations in
five dependent stages.

  extract    -> events, item_properties, category_tree
  transform  -> transformed_events, clean_property_log
  features   -> featured_events
  split      -> id_dictionaries, training_candidates, ranking_candidates
  train      -> ranker model, recommendations

Every stage reads only tables written by earlier stages and publishes its
outputs atomically (see `sources.tables`).  On a rerun over the same work
folder, a stage whose outputs are all committed is skipped, so a job stopped
at any point resumes where it stopped and yields the same tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprank.functions.columns import is_event, is_transaction, minute_time, parse_integer
from shoprank.operators import catalog, ranker, ranking
from shoprank.operators.features import add_calendar, item_rating
from shoprank.plans.context import Research
from shoprank.plans.featured import FEATURED_COLUMNS, TRANSFORMED_COLUMNS
from shoprank.plans.ingest import extract_category_tree, extract_events, extract_properties
from shoprank.plans.models import RANKER_TREES, RankerJob
from shoprank.session import output_root
from shoprank.sources.readers import RawTables
from shoprank.sources.tables import is_published, publish, read_published

STAGES = ("extract", "transform", "features", "split", "train")
OUTPUTS = {
    "extract": ("events", "item_properties", "category_tree"),
    "transform": ("transformed_events", "clean_property_log"),
    "features": ("featured_events",),
    "split": ("id_dictionaries", "training_candidates", "ranking_candidates"),
    "train": ("ranker_model", "recommendations"),
}


def transform(events: DataFrame, props: DataFrame, tree: DataFrame) -> DataFrame:
    """Ingested events -> kept events with flags and item attributes."""
    conformed = events.select(
        minute_time("timestamp").alias("timestamp"), "user_id", "event", "item_id", "transactionid",
        is_transaction("transactionid").alias("istransaction"),
        is_event("event", "addtocart").alias("target"))
    items = catalog.attach_parent_category(catalog.item_attributes(props), tree)
    return conformed.join(items, "item_id", "inner").select(*TRANSFORMED_COLUMNS)


def features(transformed: DataFrame) -> DataFrame:
    """Transformed events -> featured events (rating, calendar, filled codes)."""
    counts = transformed.groupBy("item_id").agg(F.count(F.lit(1)).alias("rating_count"))
    rated = item_rating(counts).select("item_id", "rating")
    joined = transformed.join(rated, "item_id")
    filled = joined.withColumns({
        "available": F.coalesce(parse_integer("available", "int"), F.lit(0)),
        "parentid": F.coalesce("parentid", F.lit(0).cast("bigint")),
    })
    return add_calendar(filled).select(*FEATURED_COLUMNS)


class Retrain:
    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | None = None,
                 trees: int = RANKER_TREES):
        self.spark = spark
        self.raw = RawTables(spark, data_dir)
        self.work = (work_dir or f"{output_root(spark)}/retrain-{uuid.uuid4().hex[:12]}").rstrip("/")
        self.trees = trees
        self.ran: list[str] = []

    def path(self, name: str) -> str:
        return f"{self.work}/{name}"

    def read(self, name: str) -> DataFrame:
        return read_published(self.spark, self.path(name))

    def done(self, stage: str) -> bool:
        return all(is_published(self.spark, self.path(n)) for n in OUTPUTS[stage])

    def write(self, name: str, df: DataFrame) -> None:
        if not is_published(self.spark, self.path(name)):
            publish(df, self.path(name))

    def extract(self) -> None:
        self.write("events", extract_events(self.raw))
        self.write("item_properties", extract_properties(self.raw))
        self.write("category_tree", extract_category_tree(self.raw))

    def transform(self) -> None:
        props = self.read("item_properties")
        self.write("transformed_events", transform(self.read("events"), props, self.read("category_tree")))
        self.write("clean_property_log", catalog.clean_property_log(props))

    def features(self) -> None:
        self.write("featured_events", features(self.read("transformed_events")))

    def research(self) -> Research:
        return Research(self.spark, featured=self.read("featured_events"),
                        properties=self.read("item_properties"))

    def split(self) -> None:
        r = self.research()
        self.write("id_dictionaries", r.dictionaries)
        r.dictionaries = r.code_dictionaries = self.read("id_dictionaries")
        self.write("training_candidates", r.training_candidates)
        self.write("ranking_candidates", r.ranking_candidates)

    def train(self) -> None:
        r = self.research()
        r.training_candidates = self.read("training_candidates")
        r.ranking_candidates = self.read("ranking_candidates")
        job = RankerJob(self.spark, research=r, trees=self.trees)
        job.training = r.training_candidates
        job.ranking = r.ranking_candidates
        if not is_published(self.spark, self.path("ranker_model")):
            saved = self.path(f"ranker_model/model-{uuid.uuid4().hex[:12]}")
            ranker.save(job.fit(), saved)
            self.write("ranker_model", self.spark.createDataFrame([(saved,)], "model string"))
        # the recorded model makes the recommendations, also after a stop in between
        model = ranker.load(self.read("ranker_model").first().model)
        recs = ranking.rank_per_user(job.scores(model).select("user_id", "item_id", "score"))
        self.write("recommendations", recs.select("user_id", "item_id", "rank", "score"))

    def run(self, stop_after: str | None = None) -> DataFrame | None:
        for stage in STAGES:
            if not self.done(stage):
                getattr(self, stage)()
                self.ran.append(stage)
            if stage == stop_after:
                return None
        return self.read("recommendations")


def retrain_recommendations(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                            trees: int = RANKER_TREES) -> DataFrame:
    """Run (or resume, given the same `work_dir`) the whole retraining job and
    return the ranked recommendations."""
    return Retrain(spark, data_dir, work_dir, trees).run()
