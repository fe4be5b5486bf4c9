"""Written tables.

`write_table` writes a result to a folder of its own with Spark's Parquet writer, and
`materialize` an intermediate that several steps read.

Jobs that resume in the folder of an earlier run use `publish`. A stopped write may have
left files there, which must be neither read nor deleted, so each attempt goes
to a new `version=<id>` folder, and a record under `_commits` follows once it is complete.
Readers open the newest recorded version; `is_published` tells which steps are done.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprank.session import output_root, fresh_dir


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, path: str, fmt: str = "parquet",
            options: dict[str, str] | None = None,
            partition_by: list[str] | None = None) -> str:
    """Write `df` as a new version of the table at `path`; return the version."""
    spark = df.sparkSession
    version = _new_version()
    writer = df.write.format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(f"{path}/version={version}")
    (spark.createDataFrame([(version, fmt)], "version string, format string")
     .coalesce(1).write.json(f"{path}/_commits/{version}"))
    return version


def latest_version(spark: SparkSession, path: str) -> tuple[str, str] | None:
    try:
        commits = (spark.read.schema("version string, format string")
                   .option("recursiveFileLookup", "true").json(f"{path}/_commits"))
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # no commit folder yet
    row = commits.agg(F.max(F.struct("version", "format")).alias("v")).first()
    if row is None or row.v is None:
        return None
    return row.v.version, row.v.format


def is_published(spark: SparkSession, path: str) -> bool:
    return latest_version(spark, path) is not None


def read_published(spark: SparkSession, path: str, schema=None,
                   options: dict[str, str] | None = None) -> DataFrame:
    found = latest_version(spark, path)
    if found is None:
        raise FileNotFoundError(f"no committed version of the table at {path}")
    version, fmt = found
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{path}/version={version}")


def table_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Folder for table `name` below `root`, or below a new folder of the session's output root."""
    return f"{(root or f'{output_root(spark)}/run-{uuid.uuid4().hex[:12]}').rstrip('/')}/{name}"


def write_table(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Write `df` as Parquet to the folder `name` below `root`, which must not have one yet, and
    return the written table. Without `root`, every call makes a new folder; `inputFiles` names it."""
    path = table_path(df.sparkSession, name, root)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate that several later steps read to a fresh folder
    below the shared checkpoint folder, cutting its lineage."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
