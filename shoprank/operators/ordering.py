"""Ordering primitives that hold up when one group holds a large share of rows.

* `running_totals`, `running_sum` and `number_rows` are running sums, running
  maxima and `row_number()` within groups, computed without sending a group to
  a single task.
* `first_n_per_group` keeps the first n rows per group; Spark plans it as a
  `WindowGroupLimit`, which cuts every group to n rows before the shuffle.
* `replicate` turns (row, count) back into count copies, expanding large counts
  in chunks spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoprank.session import shared_dir


def _cols(cs) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def running_totals(df: DataFrame, group_by: Sequence[str], order_by: Sequence,
                   sums: dict[str, Column] | None = None, maxima: dict[str, Column] | None = None,
                   partitions: int | None = None) -> DataFrame:
    """Add running sums and running maxima within each group in `order_by`
    order, the current row included, under the names that `sums` and `maxima` give.

    Rows are range-partitioned on (group, order), so that a group of any size is
    spread over tasks. Each slice is totalled alone and then raised by the totals of
    its group's earlier slices. The sliced rows are checkpointed: the slice a row
    landed in stays fixed if tasks are re-run.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups, order_cols = list(group_by), _cols(order_by)
    totals = {**{name: (F.sum, value) for name, value in (sums or {}).items()},
              **{name: (F.max, value) for name, value in (maxima or {}).items()}}
    sliced = (df.withColumns({"_tie": F.monotonically_increasing_id(),
                              **{f"_value_{name}": value for name, (_, value) in totals.items()}})
              .repartitionByRange(n, *[F.col(g) for g in groups], *order_cols, F.col("_tie"))
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    upto = (Window.partitionBy("_part", *groups).orderBy(*order_cols, "_tie")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = sliced.withColumns({f"_local_{name}": total(f"_value_{name}").over(upto)
                                for name, (total, _) in totals.items()})
    slices = sliced.groupBy("_part", *groups).agg(*[total(f"_value_{name}").alias(f"_value_{name}")
                                                    for name, (total, _) in totals.items()])
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = slices.select(F.col("_part").alias("_slice"), *[F.col(g).alias(f"_of_{g}") for g in groups],
                            *[total(f"_value_{name}").over(before).alias(f"_earlier_{name}")
                              for name, (total, _) in totals.items()])
    same = F.col("_part") == F.col("_slice")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    whole = [(F.col(f"_local_{name}") + F.coalesce(f"_earlier_{name}", F.lit(0)) if total is F.sum
              else F.greatest(f"_local_{name}", f"_earlier_{name}")).alias(name)
             for name, (total, _) in totals.items()]
    return local.join(earlier, same).select(*[c for c in df.columns if c not in totals], *whole)


def running_sum(df: DataFrame, group_by: Sequence[str], order_by: Sequence, value,
                name: str, partitions: int | None = None) -> DataFrame:
    """Add `name` = the running sum of `value` (a non-negative integer column)
    within each group; see `running_totals`."""
    value = F.col(value) if isinstance(value, str) else value
    return running_totals(df, group_by, order_by, sums={name: value}, partitions=partitions)


def number_rows(df: DataFrame, group_by: Sequence[str], order_by: Sequence,
                name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add `name` = 1, 2, ... within each group in `order_by` order (rows
    equal in every order key get consecutive numbers in any order)."""
    out = running_sum(df, group_by, order_by, F.lit(1), name, partitions)
    return out.withColumn(name, F.col(name).cast("int"))


def first_n_per_group(df: DataFrame, group_by: Sequence[str], order_by: Sequence, n,
                      name: str = "rank") -> DataFrame:
    """Rows with row_number() <= n per group, numbered in `name`.

    `n` may be a literal or a column (for a per-row limit the cut is applied
    after numbering).
    """
    w = Window.partitionBy(*group_by).orderBy(*_cols(order_by))
    numbered = df.withColumn(name, F.row_number().over(w))
    limit = n if isinstance(n, Column) else F.lit(int(n))
    return numbered.where(F.col(name) <= limit)


def replicate(df: DataFrame, count_col: str, chunk: int = 4096) -> DataFrame:
    """Emit each row `count_col` times (rows with count <= 0 vanish).

    Each row is first split into chunk rows of up to `chunk` copies. These are
    spread over the cluster, so one heavy row never expands inside a single task.
    """
    c = F.col(count_col)
    out = (df.where(c > 0)
           .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((c - 1) / chunk).cast("bigint"))))
           .withColumn("_size", F.least(c - F.col("_chunk") * chunk, F.lit(chunk)))
           .repartition("_chunk", *[x for x in df.columns if x != count_col]))
    return (out.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_size").cast("bigint"))))
            .drop("_chunk", "_size", "_copy", count_col))
