"""Idempotent micro-batch output of keyed tables.

`foreachBatch` may replay a batch after a failure.  Each batch is written to
its own `batch=<id>` folder with a commit record; a replayed batch whose
folder is already committed is skipped, so every batch lands exactly once.
The current state of a keyed table is each key's rows from its latest batch.

Batches lie in spans of `SPAN` batches. The last batch of a span also writes a snapshot of the state, so
that readers open the newest snapshot and at most one span, however long the stream has run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoprank.sources.tables import is_published, latest_version, publish, read_published

SPAN = 20


@dataclass(frozen=True)
class KeyedSink:
    """A table below `root` with the columns `schema`, of which each batch replaces the rows of its `keys`."""

    root: str
    schema: str
    keys: tuple[str, ...]
    span: int = SPAN

    def write(self, df: DataFrame, batch_id: int) -> None:
        spark, span, path = df.sparkSession, batch_id // self.span, self._batch(batch_id)
        if not is_published(spark, path):
            publish(df, path)
        if batch_id % self.span == self.span - 1 and self._folded(spark) < span:
            publish(self._state(spark).withColumn("folded", F.lit(span)), f"{self.root}/snapshot")

    def read(self, spark: SparkSession) -> DataFrame:
        return self._state(spark).drop("batch")

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that one batch wrote."""
        return read_published(spark, self._batch(batch_id), self.schema)

    def _batch(self, batch_id: int) -> str:
        return f"{self._span(batch_id // self.span)}/batch={batch_id:012d}"

    def _span(self, number: int) -> str:
        return f"{self.root.rstrip('/')}/span={number:010d}"

    def _folded(self, spark: SparkSession) -> int:
        """The last span that the newest snapshot holds, or -1."""
        path = f"{self.root}/snapshot"
        if latest_version(spark, path) is None:
            return -1
        row = read_published(spark, path).select("folded").first()
        return row.folded if row else -1

    def _state(self, spark: SparkSession) -> DataFrame:
        folded = self._folded(spark)
        rows = read_published(spark, f"{self.root}/snapshot").drop("folded") if folded >= 0 else None
        folder = self._span(folded + 1)
        try:
            commits = (spark.read.schema("version string, format string")
                       .option("recursiveFileLookup", "true").json(f"{folder}/*/_commits")
                       .select("version", F.regexp_extract(F.input_file_name(), r"batch=(\d+)/_commits", 1)
                               .cast("long").alias("batch")))
            later = (spark.read.schema(f"{self.schema}, batch long, version string").parquet(folder)
                     .join(F.broadcast(commits), ["batch", "version"], "left_semi").drop("version"))
            rows = later if rows is None else rows.unionByName(later)
        except AnalysisException as problem:
            if problem.getCondition() != "PATH_NOT_FOUND" or rows is None:
                raise
        newest = F.max("batch").over(Window.partitionBy(*self.keys))
        return rows.withColumn("_newest", newest).where(F.col("batch") == F.col("_newest")).drop("_newest")
