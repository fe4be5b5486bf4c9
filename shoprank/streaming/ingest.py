"""Stream raw click-log files into the events table exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoprank.plans.ingest import conform_click_log
from shoprank.session import fresh_dir
from shoprank.streaming import landing_glob
from shoprank.sources.schemas import EVENTS_TABLE, SHOP_EVENTS


def start_events_ingest(spark: SparkSession, source: str, table: str, checkpoint: str,
                        files_per_batch: int = 1, available_now: bool = True):
    """Start the stream: new Parquet files under `source` (declared schema)
    are conformed and appended to the Parquet table at `table`.  The file
    sink's commit log and the checkpoint make each file land exactly once."""
    stream = (spark.readStream.schema(SHOP_EVENTS).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source))
    writer = (conform_click_log(stream).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).option("path", table).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_events_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(EVENTS_TABLE).parquet(table)


def ingest_events_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the click-log files of `data_dir` into an events table and return
    the table once all present files are in.  With the `work_dir` of an earlier run it
    resumes that run and adds only new files."""
    work = work_dir or fresh_dir(spark, "events-stream")
    query = start_events_ingest(spark, landing_glob(data_dir, "shop_events"),
                                f"{work}/events", f"{work}/checkpoint")
    query.awaitTermination()
    return read_events_table(spark, f"{work}/events")
