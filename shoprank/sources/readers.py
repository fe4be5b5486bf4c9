"""Readers that enforce a declared schema.

A declared column that is missing from the files, or stored with another type,
fails the read at once instead of turning into a column of NULLs.  Only the
file footers are read for the check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoprank.session import size_shuffles
from shoprank.sources import schemas


class SchemaMismatch(ValueError):
    """The stored files do not carry the declared columns and types."""


def check_schema(found: StructType, declared: StructType, where: str) -> None:
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name!r}")
        elif stored[field.name] != field.dataType:
            problems.append(f"column {field.name!r} is {stored[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def read_parquet(spark: SparkSession, path: str, schema: StructType,
                 columns: list[str] | None = None) -> DataFrame:
    """Read Parquet with a declared schema, optionally only some columns."""
    check_schema(spark.read.parquet(path).schema, schema, path)
    df = spark.read.schema(schema).parquet(path)
    return df.select(*columns) if columns else df


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of the files at `path`, whose content is not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.agg(F.sum("length")).first()[0] or 0


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headed CSV files with a declared schema; the header must name the
    declared columns in order."""
    header = spark.read.option("header", True).csv(path).columns
    expected = [f.name for f in schema.fields]
    if header != expected:
        raise SchemaMismatch(f"{path}: header {header} differs from {expected}")
    return (spark.read.schema(schema).option("header", True)
            .option("mode", "FAILFAST").option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
            .csv(path))


def read_jdbc(spark: SparkSession, url: str, query: str, partition_column: str,
              lower: int, upper: int, partitions: int,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Extract a database query in parallel slices of `partition_column`."""
    reader = (spark.read.format("jdbc").option("url", url)
              .option("dbtable", f"({query}) AS extract")
              .option("partitionColumn", partition_column)
              .option("lowerBound", lower).option("upperBound", upper)
              .option("numPartitions", partitions))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


class RawTables:
    """The raw inputs of one data set: one Parquet path per table in a folder."""

    def __init__(self, spark: SparkSession, data_dir: str, click_log: str = "shop_events"):
        self.spark = spark
        self.click_log = click_log
        self.data_dir = data_dir.rstrip("/")
        # every time in the inputs is UTC; calendar parts and minute
        # truncation are computed in the session zone, so it must be UTC
        if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        self._bytes: dict[str, int] = {}

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str, columns: list[str] | None = None) -> DataFrame:
        table = read_parquet(self.spark, self.path(name), schemas.RAW_TABLES[name], columns)
        if name not in self._bytes:
            self._bytes[name] = stored_bytes(self.spark, self.path(name))
            size_shuffles(self.spark, sum(self._bytes.values()))
        return table

    def shop_events(self) -> DataFrame:
        return self.read(self.click_log)

    def property_files(self) -> tuple[DataFrame, DataFrame]:
        return self.read("item_properties_a"), self.read("item_properties_b")

    def item_properties(self, tag_source: bool = False) -> DataFrame:
        """Both property exports as one bag, optionally tagged 'a' / 'b'."""
        a, b = self.property_files()
        if tag_source:
            a = a.withColumn("source_file", F.lit("a"))
            b = b.withColumn("source_file", F.lit("b"))
        return a.unionByName(b)

    def category_tree(self) -> DataFrame:
        return self.read("category_tree")

    def live_events(self) -> DataFrame:
        return self.read("live_events")

    def rec_requests(self) -> DataFrame:
        return self.read("rec_requests")

    def embeddings(self) -> DataFrame:
        return self.read("embeddings", ["vec_id", "embedding"])
