"""Item catalogue: property-log cleaning, latest-value snapshots and the joins
that attach item attributes to events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprank.functions.columns import minute_time, parse_integer

# The twelve property names the research keeps in its item snapshot.
SELECTED_PROPERTIES = ("available", "categoryid", "790", "888", "283", "6",
                       "678", "364", "776", "764", "159", "112")


def conform_properties(props: DataFrame) -> DataFrame:
    """Rename the raw item id column (`itemid` -> `item_id`)."""
    return props.withColumnRenamed("itemid", "item_id") if "itemid" in props.columns else props


def clean_property_log(props: DataFrame) -> DataFrame:
    """Latest observation (minute time) of each distinct (item, property, value).

    A NULL value is a value of its own; text is compared exactly.
    """
    p = conform_properties(props)
    return (p.groupBy("item_id", "property", "value")
            .agg(F.max(minute_time("timestamp")).alias("timestamp")))


def latest_value(name: str, time_col: str = "timestamp"):
    """Aggregate: the latest non-NULL value of property `name`, latest being the
    greatest (time, value) pair, so ties at one time go to the larger text."""
    chosen = (F.col("property") == F.lit(name)) & F.col("value").isNotNull()
    return F.max(F.when(chosen, F.struct(F.col(time_col).alias("t"), F.col("value").alias("v"))))["v"]


def latest_properties(props: DataFrame, names: Sequence[str] = SELECTED_PROPERTIES,
                      prefix: str = "p_") -> DataFrame:
    """One row per item with the latest non-NULL value of each listed property.

    Items without any non-NULL value of a listed name are absent.  The filter
    on names runs before the single aggregation, so it reaches the scan.
    """
    p = conform_properties(props)
    wanted = p.where(F.col("property").isin(list(names)) & F.col("value").isNotNull())
    return wanted.groupBy("item_id").agg(*[latest_value(n).alias(f"{prefix}{n}") for n in names])


def item_attributes(props: DataFrame, selected_only: bool = False) -> DataFrame:
    """The catalogue: every item with any property row, with the stored text of
    its latest availability and its latest category parsed as an integer
    (unparsable or missing -> 0).  With `selected_only`, only items with a value
    of a selected property count."""
    p = conform_properties(props)
    # The catalogue is a hash aggregate over all rows; only the two wanted
    # properties (a filter that reaches the scan) go through the sort-based
    # latest-value aggregate.  Both sides come out hash-partitioned by item,
    # so the join needs no further shuffle.
    listed = F.col("property").isin(list(SELECTED_PROPERTIES)) & F.col("value").isNotNull()
    items = (p.where(listed) if selected_only else p).select("item_id").distinct()
    wanted = p.where(F.col("property").isin("available", "categoryid") & F.col("value").isNotNull())
    latest = wanted.groupBy("item_id").agg(latest_value("available").alias("available"),
                                           latest_value("categoryid").alias("category_text"))
    return (items.join(latest, "item_id", "left")
            .withColumn("categoryid", F.coalesce(parse_integer("category_text"), F.lit(0).cast("bigint")))
            .drop("category_text"))


def catalogue_items(props: DataFrame) -> DataFrame:
    """Distinct item ids with any row in the property log."""
    return conform_properties(props).select("item_id").distinct()


def attach_parent_category(df: DataFrame, tree: DataFrame) -> DataFrame:
    """Add `parentid` of each row's `categoryid`; NULL for roots and unknown categories."""
    return df.join(tree.select("categoryid", "parentid"), "categoryid", "left")


def keep_catalogued(events: DataFrame, catalogue: DataFrame, key: str = "item_id") -> DataFrame:
    """Events whose item is in the catalogue (a NULL item is never catalogued)."""
    return events.join(catalogue.select(key).distinct(), key, "left_semi")


def conflicting_values(props: DataFrame) -> DataFrame:
    """(item, property, stored time) keys holding two or more distinct non-NULL values."""
    p = conform_properties(props)
    return (p.where(F.col("value").isNotNull())
            .groupBy("item_id", "property", "timestamp")
            .agg(F.count_distinct("value").alias("value_count"))
            .where(F.col("value_count") >= 2))
