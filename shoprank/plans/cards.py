"""Item cards over time: which version of an item's card led visitors to fill their cart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprank.operators.catalog import SELECTED_PROPERTIES, conform_properties
from shoprank.operators.ordering import running_totals
from shoprank.plans.featured import PROPERTY_LOG_SQL
from shoprank.sources.readers import RawTables

# Order of what happens at one moment: the old version ends, the new one starts, visitors see it.
END, START, EVENTS = 0, 1, 2


def card_changes(props: DataFrame) -> DataFrame:
    """One row per item and time at which a selected property got its first or another value,
    with the names that changed. Of several values at one time only the largest text counts.

    Each observation asks for the value before it and then sets its own, so running maxima find
    the changes, however many observations one item has."""
    seen = (conform_properties(props)
            .where(F.col("property").isin(list(SELECTED_PROPERTIES)) & F.col("value").isNotNull()
                   & F.col("item_id").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy("item_id", "property", "timestamp").agg(F.max("value").alias("value"))
            .withColumn("sets", F.explode(F.array(F.lit(0), F.lit(1)))))
    held = running_totals(seen, ["item_id", "property"], ["timestamp", "sets"],
                          maxima={"held": F.when(F.col("sets") == 1, F.struct("timestamp", "value"))})
    changed = held.where((F.col("sets") == 0) & ~F.col("held.value").eqNullSafe(F.col("value")))
    return (changed.groupBy("item_id", "timestamp")
            .agg(F.array_join(F.sort_array(F.collect_set("property")), ",").alias("changed")))


def card_versions(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Versions of every item's card with the views and cart adds of the raw click log `events`
    while each was shown. One running count over changes and events numbers the versions and
    places the events, without pairing events with versions."""
    none = F.lit(0).cast("bigint")
    kind = lambda *kinds: F.explode(F.array(*[F.lit(k) for k in kinds])).alias("kind")
    shown = (events.where(F.col("timestamp").isNotNull() & F.col("itemid").isNotNull()
                          & F.col("event").isin("view", "addtocart"))
             .groupBy(F.col("itemid").alias("item_id"), "timestamp")
             .agg(F.count_if(F.col("event") == "view").alias("views"),
                  F.count_if(F.col("event") == "addtocart").alias("cart_adds"))
             .select("item_id", "timestamp", F.lit(EVENTS).alias("kind"), F.lit(None).cast("string").alias("changed"),
                     "views", "cart_adds"))
    moments = shown.unionByName(changes.select("item_id", "timestamp", kind(END, START), "changed",
                                               none.alias("views"), none.alias("cart_adds")))
    at = lambda which, column: F.max(F.when(F.col("kind") == which, F.col(column)))
    placed = running_totals(moments, ["item_id"], ["timestamp", "kind"],
                            {"version": (F.col("kind") == START).cast("int")})
    return (placed.where(F.col("version") > 0).groupBy("item_id", F.col("version").cast("int").alias("version"))
            .agg(at(START, "timestamp").alias("valid_from"), at(END, "timestamp").alias("valid_to"),
                 at(START, "changed").alias("changed"), F.sum("views").alias("views"), F.sum("cart_adds").alias("cart_adds"))
            .withColumn("view_to_cart", F.try_divide("cart_adds", "views")))


def card_version_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, cart adds and their ratio for every version of every item's card."""
    raw = RawTables(spark, data_dir)
    return card_versions(raw.shop_events(), card_changes(raw.item_properties()))


# Reference SQL --------------------------------------------------------------

CARD_VERSION_CONVERSION_SQL = f"""
WITH o AS (SELECT itemid AS item_id, property, "timestamp" AS t, max(value) AS value FROM ({PROPERTY_LOG_SQL})
           WHERE value IS NOT NULL AND "timestamp" IS NOT NULL AND itemid IS NOT NULL
             AND property IN ({", ".join(f"'{name}'" for name in SELECTED_PROPERTIES)}) GROUP BY ALL),
c AS (SELECT * FROM o QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY item_id, property ORDER BY t)),
v AS (SELECT item_id, t AS valid_from, string_agg(property, ',' ORDER BY property) AS changed FROM c GROUP BY item_id, t),
n AS (SELECT *, CAST(row_number() OVER w AS INTEGER) AS version, lead(valid_from) OVER w AS valid_to
      FROM v WINDOW w AS (PARTITION BY item_id ORDER BY valid_from))
SELECT item_id, version, valid_from, valid_to, changed, count(*) FILTER (WHERE event = 'view') AS views,
       count(*) FILTER (WHERE event = 'addtocart') AS cart_adds,
       count(*) FILTER (WHERE event = 'addtocart') / nullif(count(*) FILTER (WHERE event = 'view'), 0) AS view_to_cart
FROM n LEFT JOIN shop_events e ON e.itemid = n.item_id AND e."timestamp" >= valid_from
                              AND (valid_to IS NULL OR e."timestamp" < valid_to)
GROUP BY item_id, version, valid_from, valid_to, changed
"""
