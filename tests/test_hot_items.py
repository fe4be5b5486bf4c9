"""Events of one very popular item are spread over tasks."""

from pyspark.sql import functions as F

from shoprank.plans.featured import featured_events
from shoprank.sources.readers import RawTables


def test_events_of_a_hot_item_are_split(spark, tmp_path):
    # made-up click log: item 1 has three quarters of the events
    events = spark.range(40_000).select(
        (F.lit(1_440_000_000_000) + F.col("id") * 60_000).alias("timestamp"), F.col("id").alias("visitorid"), F.lit("view").alias("event"),
        F.when(F.col("id") % 4 > 0, 1).otherwise(F.col("id") % 400).cast("long").alias("itemid"), F.lit(None).cast("long").alias("transactionid"))
    events.repartition(8).write.parquet(f"{tmp_path}/shop_events.parquet")
    for name in ("item_properties_a", "item_properties_b"):
        (spark.range(400).select(F.lit(1_440_000_000_000).alias("timestamp"), F.col("id").alias("itemid"), F.lit("categoryid").alias("property"),
                                 F.lit("5").alias("value")).write.parquet(f"{tmp_path}/{name}.parquet"))
    spark.createDataFrame([(5, None)], "categoryid long, parentid long").coalesce(1).write.parquet(f"{tmp_path}/category_tree.parquet")

    # sizes at which these small tables count as large, but for the category tree
    settings = {"spark.sql.autoBroadcastJoinThreshold": "2k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        featured = featured_events(RawTables(spark, str(tmp_path)))
        featured.withColumn("task", F.spark_partition_id()).write.parquet(f"{tmp_path}/featured")
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    hot = spark.read.parquet(f"{tmp_path}/featured").where("item_id = 1").groupBy("task").count().collect()
    assert sum(row["count"] for row in hot) == 30_000 and max(row["count"] for row in hot) < 15_000
