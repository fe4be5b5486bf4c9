"""Request-log reports of the recommendation service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoprank.operators import monitoring as mon
from shoprank.sources.readers import RawTables


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir).rec_requests()


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    ok = mon.distinct_requests(mon.successful(_requests(spark, data_dir)))
    return mon.latency_histogram(ok)


def mean_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    ok = mon.distinct_requests(mon.successful(_requests(spark, data_dir)))
    return mon.mean_latency(ok)


def request_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.traffic_per_window(_requests(spark, data_dir)).select("window_start", "requests")


def requests_by_endpoint_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.requests_by(_requests(spark, data_dir), "endpoint", "status")


# Reference SQL --------------------------------------------------------------

OK_REQUESTS_SQL = """
SELECT DISTINCT request_id, seconds FROM rec_requests
WHERE endpoint = '/recommendations' AND status = 200 AND seconds IS NOT NULL
"""

LATENCY_HISTOGRAM_SQL = f"""
WITH r AS ({OK_REQUESTS_SQL}),
b(le, bound, o) AS (VALUES ('0.1', 0.1, 1), ('0.5', 0.5, 2), ('1', 1.0, 3), ('3', 3.0, 4),
                           ('5', 5.0, 5), ('10', 10.0, 6), ('+Inf', 'inf'::DOUBLE, 7))
SELECT le, (SELECT count(*) FROM r WHERE seconds <= b.bound) AS count FROM b
"""

MEAN_LATENCY_SQL = f"""
SELECT count(*) AS requests, sum(seconds) AS total_seconds,
       CASE WHEN count(*) = 0 THEN NULL ELSE sum(seconds) / count(*) END AS mean_seconds
FROM ({OK_REQUESTS_SQL})
"""

REQUEST_TRAFFIC_SQL = """
SELECT date_trunc('minute', ts AT TIME ZONE 'UTC') AS window_start, count(DISTINCT request_id) AS requests
FROM rec_requests GROUP BY 1
"""

REQUESTS_BY_ENDPOINT_STATUS_SQL = """
SELECT endpoint, status, count(DISTINCT request_id) AS requests FROM rec_requests GROUP BY ALL
"""
