"""Requests per sliding one-minute window over the request log as a stream.

Repeated log rows (same request_id) are dropped with streaming
de-duplication, then requests are counted per 60-second window sliding every
15 seconds.  No watermark is set because a late row, however late, must
still count; both the seen ids and the window counts live in checkpointed
state, in RocksDB on local disk.  Each micro-batch writes the
windows it changed, keyed by batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprank.session import fresh_dir
from shoprank.sources.schemas import REC_REQUESTS
from shoprank.streaming import landing_files, landing_glob
from shoprank.streaming.recent import use_state_database
from shoprank.streaming.sinks import KeyedSink

WINDOW_COLUMNS = "window_start timestamp, window_end timestamp, requests long"


def windowed_traffic(stream: DataFrame, width: str = "1 minute", slide: str = "15 seconds") -> DataFrame:
    unique = stream.dropDuplicates(["request_id"])
    counted = unique.groupBy(F.window("ts", width, slide).alias("w")).agg(F.count(F.lit(1)).alias("requests"))
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "requests")


def start_traffic(spark: SparkSession, source: str, out: str, checkpoint: str,
                  files_per_batch: int | None = None):
    use_state_database(spark)
    stream = landing_files(spark, source, REC_REQUESTS, files_per_batch)
    return (windowed_traffic(stream).writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(KeyedSink(out, WINDOW_COLUMNS, ("window_start",)).write)
            .trigger(availableNow=True).start())


def read_traffic(spark: SparkSession, out: str) -> DataFrame:
    return KeyedSink(out, WINDOW_COLUMNS, ("window_start",)).read(spark)


def request_traffic_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Window counts over the log files of `data_dir`.  With the `work_dir` of an earlier
    run it resumes that run."""
    work = work_dir or fresh_dir(spark, "traffic-stream")
    start_traffic(spark, landing_glob(data_dir, "rec_requests"), f"{work}/out",
                  f"{work}/checkpoint").awaitTermination()
    return read_traffic(spark, f"{work}/out")


# Reference SQL --------------------------------------------------------------

REQUEST_TRAFFIC_STREAM_SQL = """
WITH r AS (SELECT DISTINCT request_id, ts AT TIME ZONE 'UTC' AS ts FROM rec_requests),
w AS (SELECT request_id, time_bucket(INTERVAL 15 SECOND, ts) - INTERVAL (15 * o) SECOND AS window_start
      FROM r, range(4) t(o))
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, count(DISTINCT request_id) AS requests
FROM w GROUP BY window_start
"""
