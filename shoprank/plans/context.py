"""Shared intermediates of the research and retraining jobs.

`Research` reads the raw tables once, writes the featured events to the shared
checkpoint folder (they feed every split, feature and metric, so one
materialised copy replaces several recomputations of the click-log join) and
exposes the splits, dictionaries and candidate tables built from them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shoprank.operators import candidates as cand
from shoprank.operators.features import user_features
from shoprank.plans.featured import featured_events
from shoprank.plans.splits import RetrainSplits, id_dictionaries, popular_items, research_train_test
from shoprank.sources.readers import RawTables
from shoprank.sources.tables import materialize

CANDIDATE_COLUMNS = ["timestamp", "user_id", "item_id", "available", "categoryid", "parentid",
                     "istransaction", "day_of_week", "day", "hour", "rating", "target",
                     "categoryid_enc", "parentid_enc", "item_id_week", "item_viewed",
                     "rating_avg", "rating_std"]


class Research:
    def __init__(self, spark: SparkSession, data_dir: str | None = None, materialized: bool = True,
                 seed: int = 42, featured: DataFrame | None = None,
                 properties: DataFrame | None = None):
        """Either read the raw tables of `data_dir`, or start from a featured
        event table and the property log written by earlier stages."""
        self.spark = spark
        self.raw = RawTables(spark, data_dir) if data_dir else None
        self.seed = seed
        self._materialized = materialized
        self._featured = featured
        self._properties = properties

    @cached_property
    def featured(self) -> DataFrame:
        if self._featured is not None:
            return self._featured
        df = featured_events(self.raw)
        return materialize(df, "featured-events") if self._materialized else df

    @cached_property
    def properties(self) -> DataFrame:
        return self._properties if self._properties is not None else self.raw.item_properties()

    @cached_property
    def retrain(self) -> RetrainSplits:
        return RetrainSplits(self.featured)

    @cached_property
    def research_split(self):
        return research_train_test(self.featured)

    @cached_property
    def popular(self) -> DataFrame:
        return popular_items(self.featured)

    @cached_property
    def dictionaries(self) -> DataFrame:
        return id_dictionaries(self.properties, self.featured)

    @cached_property
    def code_dictionaries(self) -> DataFrame:
        """The dictionaries the candidate codes use (categories and parents)."""
        return id_dictionaries(self.properties, self.featured, ("categoryid", "parentid"))

    @cached_property
    def train_features(self) -> DataFrame:
        return user_features(self.retrain.train)

    @cached_property
    def training_candidates(self) -> DataFrame:
        rows = cand.training_rows(self.retrain.labels, self.seed)
        coded = cand.with_codes(rows, self.code_dictionaries)
        return cand.with_history(coded, self.retrain.train).select(*CANDIDATE_COLUMNS)

    @cached_property
    def ranking_candidates(self) -> DataFrame:
        history = self.retrain.history
        rows = cand.ranking_rows(history, self.retrain.holdout)
        coded = cand.with_codes(rows, self.code_dictionaries)
        return cand.with_history(coded, history).select(*CANDIDATE_COLUMNS)
