"""Service request-log analytics: latency histogram, mean latency, traffic and
request counters, as table aggregates over the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bounds of the service's response-time histogram, in seconds.
LATENCY_BUCKETS = (0.1, 0.5, 1.0, 3.0, 5.0, 10.0)


def bound_label(b: float) -> str:
    return f"{b:g}"


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Collapse repeated log rows (same request_id are copies)."""
    return requests.dropDuplicates(["request_id"])


def successful(requests: DataFrame, endpoint: str = "/recommendations") -> DataFrame:
    return requests.where((F.col("endpoint") == endpoint) & (F.col("status") == 200)
                          & F.col("seconds").isNotNull())


def latency_histogram(requests: DataFrame, buckets=LATENCY_BUCKETS) -> DataFrame:
    """Cumulative counts at each bound (value equal to a bound counts in it) and +Inf."""
    aggs = [F.sum((F.col("seconds") <= F.lit(b)).cast("bigint")).alias(f"b{i}") for i, b in enumerate(buckets)]
    aggs.append(F.count(F.lit(1)).alias("inf"))
    one = requests.agg(*aggs)
    entries = [F.struct(F.lit(bound_label(b)).alias("le"), F.coalesce(F.col(f"b{i}"), F.lit(0)).alias("count"))
               for i, b in enumerate(buckets)]
    entries.append(F.struct(F.lit("+Inf").alias("le"), F.col("inf").alias("count")))
    return one.select(F.inline(F.array(*entries)))


def mean_latency(requests: DataFrame) -> DataFrame:
    totals = requests.agg(F.count(F.lit(1)).alias("requests"), F.sum("seconds").alias("total_seconds"))
    return totals.withColumn("mean_seconds", F.try_divide(F.col("total_seconds"), F.col("requests")))


def traffic_per_window(requests: DataFrame, width: str = "1 minute", slide: str | None = None) -> DataFrame:
    """Distinct requests per time window (tumbling, or sliding by `slide`)."""
    w = F.window("ts", width, slide) if slide else F.window("ts", width)
    return (requests.groupBy(w.alias("w")).agg(F.count_distinct("request_id").alias("requests"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "requests"))


def requests_by(requests: DataFrame, *keys: str) -> DataFrame:
    return requests.groupBy(*keys).agg(F.count_distinct("request_id").alias("requests"))
