"""Structured Streaming jobs.  Each runs over a folder of landing files with
a declared schema, keeps its progress in a checkpoint folder, and can be
stopped and restarted with the same folders without losing or repeating
input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BATCH_BYTES = 64 * 1024 ** 2


def landing_glob(folder: str, table: str) -> str:
    """Files of `table` landing in `folder`: `<table>*.parquet`, which matches
    both a single `<table>.parquet` and numbered `<table>-00001.parquet` drops."""
    return f"{folder.rstrip('/')}/{table}*.parquet"


def landing_files(spark: SparkSession, source: str, schema: StructType,
                  files_per_batch: int | None = None) -> DataFrame:
    """The files at `source` as a stream. A micro-batch takes new files of up to `BATCH_BYTES` together, or
    `files_per_batch` of them. Every micro-batch has the fixed cost of saving its state and output, so
    its number must grow with the data and not with the number of files."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option(*limit).parquet(source)
