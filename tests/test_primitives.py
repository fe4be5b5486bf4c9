"""Ordering primitives, readers and table publishing."""

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoprank.operators.ordering import number_rows, replicate
from shoprank.sources.readers import SchemaMismatch, read_parquet
from shoprank.sources.schemas import SHOP_EVENTS
from shoprank.sources.tables import is_published, publish, read_published, write_table


def test_number_rows_matches_row_number_with_a_hot_group(spark):
    # one made-up group holds most rows; ties on the order key are frequent
    df = spark.range(20000).select(
        F.when(F.col("id") % 3 == 0, F.col("id") % 50).otherwise(F.lit(7)).alias("g"),
        (F.col("id") % 97).alias("v"), F.col("id"))
    got = number_rows(df, ["g"], [F.col("v").desc()], "n")
    per_group = got.groupBy("g").agg(F.count("*").alias("c"), F.min("n").alias("lo"), F.max("n").alias("hi"),
                                     F.count_distinct("n").alias("d"))
    assert per_group.where("lo != 1 OR hi != c OR d != c").count() == 0
    # ranks respect the order: a larger v never gets a larger number within a group
    w = Window.partitionBy("g").orderBy("n")
    bad = got.withColumn("prev", F.lag("v").over(w)).where(F.col("prev") < F.col("v"))
    assert bad.count() == 0


def test_number_rows_is_partition_independent(spark):
    df = spark.range(3000).select((F.col("id") % 5).alias("g"), F.col("id").alias("v"))
    split = number_rows(df, ["g"], [F.col("v").asc()], "n", partitions=7)
    windowed = number_rows(df.repartition(13), ["g"], [F.col("v").asc()], "n")
    ranges = number_rows(df.repartition(5), [], [F.col("g").asc(), F.col("v").asc()], "n", partitions=3)
    assert split.exceptAll(windowed).count() == 0
    assert ranges.select(F.max("n")).first()[0] == 3000 and ranges.select("n").distinct().count() == 3000


def test_replicate_expands_counts_in_chunks(spark):
    df = spark.createDataFrame([("a", 3), ("b", 0), ("c", 10001)], "k string, n long")
    got = {r.k: r["count"] for r in replicate(df, "n", chunk=1000).groupBy("k").count().collect()}
    assert got == {"a": 3, "c": 10001}


def test_declared_schema_rejects_missing_or_mistyped_columns(spark):
    folder = tempfile.mkdtemp(prefix="schema-")
    bad = os.path.join(folder, "bad.parquet")
    spark.createDataFrame([(1, "x")], "timestamp long, visitorid string").write.parquet(bad)
    with pytest.raises(SchemaMismatch, match="visitorid"):
        read_parquet(spark, bad, SHOP_EVENTS)


def test_publish_replaces_without_deleting(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tables-"), "t")
    assert not is_published(spark, path)
    publish(spark.createDataFrame([(1,)], "x int"), path)
    publish(spark.createDataFrame([(2,), (3,)], "x int"), path)
    assert sorted(r.x for r in read_published(spark, path).collect()) == [2, 3]
    assert len([p for p in os.listdir(path) if p.startswith("version=")]) == 2


def test_written_table_is_plain_parquet_of_one_run(spark):
    root = tempfile.mkdtemp(prefix="tables-")
    for x in (1, 2):
        write_table(spark.createDataFrame([(x,)], "x int"), "t", os.path.join(root, f"run-{x}"))
    assert [tuple(row) for row in spark.read.parquet(os.path.join(root, "run-2", "t")).collect()] == [(2,)]
    with pytest.raises(AnalysisException):
        write_table(spark.createDataFrame([(3,)], "x int"), "t", os.path.join(root, "run-2"))
