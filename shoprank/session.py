"""Spark session helpers.

`build_session` gives the settings the jobs are tuned for (UTC session zone,
adaptive execution with skew-join splitting).  `shared_dir` returns the folder
the cluster names in `spark.checkpoint.dir`; every checkpoint and written
intermediate of the library goes below it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Parquet input for each shuffle partition of the table jobs, and how much a task reads. Spark's own sizes
# let a task hold ten million rows and more.
PARTITION_INPUT_BYTES = 16 * 1024 ** 2
TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2.0",
    # also where an aggregation by the join key follows, so that a hot item's events never meet in one task
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(master: str | None = None, app_name: str = "shoprank",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 200 * 1024 ** 2,
                           minimum: int = 8) -> int:
    """Initial shuffle partition count for an input of `input_bytes`: about one
    partition per `target_bytes`, so the largest shuffles fit in executor
    memory without spilling; adaptive execution then coalesces small ones.
    100 TB of input gives about 500,000."""
    return max(minimum, -(-int(input_bytes) // int(target_bytes)))


def size_shuffles(spark: SparkSession, input_bytes: int) -> None:
    """Raise the session's number of shuffle partitions to what `input_bytes` of Parquet need, so that a
    task sorts and aggregates about as many rows however large the tables are. It is never lowered, and
    sizes that the session already sets are kept."""
    needed = shuffle_partitions_for(input_bytes, PARTITION_INPUT_BYTES, minimum=1)
    if needed > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", str(needed))
    for name, size in TASK_SIZES.items():
        spark.conf.set(name, spark.conf.get(name, size))


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    It is read from the session (`spark.checkpoint.dir` or an earlier
    `setCheckpointDir`).  Only a local-mode session without one gets a fresh
    temporary folder; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="shoprank-checkpoints-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors (HDFS, object storage) before running shoprank jobs")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared checkpoint folder."""
    return f"{shared_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def output_root(spark: SparkSession) -> str:
    """Where jobs publish their tables: `spark.shoprank.tablesDir`, or a
    `tables` folder below the shared checkpoint folder."""
    configured = spark.conf.get("spark.shoprank.tablesDir", None)
    if configured:
        return configured.rstrip("/")
    return f"{shared_dir(spark).rstrip('/')}/tables"
