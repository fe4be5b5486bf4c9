"""Data-quality profiling of the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, ShortType, ByteType

from shoprank.operators.ordering import replicate

INTEGER_TYPES = (LongType, IntegerType, ShortType, ByteType)


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: type, row count, non-NULL count, and min / max for
    integer columns.  A single aggregation scans the table once."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        aggs.append(F.count(F.col(f.name)).alias(f"nn_{f.name}"))
        if isinstance(f.dataType, INTEGER_TYPES):
            aggs.append(F.min(f.name).cast("bigint").alias(f"mn_{f.name}"))
            aggs.append(F.max(f.name).cast("bigint").alias(f"mx_{f.name}"))
    one = df.agg(*aggs)
    entries = []
    for f in df.schema.fields:
        is_int = isinstance(f.dataType, INTEGER_TYPES)
        entries.append(F.struct(
            F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("_rows").alias("row_count"), F.col(f"nn_{f.name}").alias("non_null"),
            (F.col(f"mn_{f.name}") if is_int else F.lit(None).cast("bigint")).alias("min_value"),
            (F.col(f"mx_{f.name}") if is_int else F.lit(None).cast("bigint")).alias("max_value")))
    return one.select(F.inline(F.array(*entries)))


def rows_with_nulls(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with a NULL in any of `columns`."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def copies_after_first(df: DataFrame, columns: list[str]) -> DataFrame:
    """For each distinct combination of `columns` occurring n times, n - 1 rows.

    Copies are counted by an aggregation with map-side partial counts (NULL
    matches NULL), and the surplus is re-expanded in chunks, so even a group
    of copies holding a large share of the table is split across tasks.
    """
    counted = df.groupBy(*columns).agg((F.count(F.lit(1)) - 1).alias("_extra"))
    return replicate(counted.where(F.col("_extra") > 0), "_extra").select(*columns)


def values_by_presence(df: DataFrame, value: str, presence_of: str, flag: str) -> DataFrame:
    """Row counts per (value, presence of another column)."""
    return (df.groupBy(F.col(value), F.col(presence_of).isNotNull().alias(flag))
            .agg(F.count(F.lit(1)).alias("rows")))


def category_fanout(tree: DataFrame) -> DataFrame:
    return (tree.where(F.col("parentid").isNotNull()).groupBy("parentid")
            .agg(F.count(F.lit(1)).alias("children")))
