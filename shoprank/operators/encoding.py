"""Dense code dictionaries: value -> 0..n-1 in ascending value order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprank.operators.ordering import number_rows


def build_dictionaries(values: DataFrame) -> DataFrame:
    """`values` holds (dictionary, value) rows, repeats allowed.  Each
    dictionary's distinct values get codes 0..n-1 in ascending numeric order,
    a NULL value the last code.  Computed with range partitioning, so even a
    dictionary of billions of values needs no single-partition window."""
    distinct = values.select("dictionary", "value").distinct()
    coded = number_rows(distinct, ["dictionary"], [F.col("value").asc_nulls_last()], "code")
    return coded.select("dictionary", "value", (F.col("code") - 1).cast("int").alias("code"))


def encode(df: DataFrame, column: str, dictionaries: DataFrame, dictionary: str | None = None,
           out: str | None = None) -> DataFrame:
    """Replace values of `column` by their codes (as `out`); a value missing from
    the dictionary is an error, as an encoder fitted elsewhere would raise."""
    name = dictionary or column
    codes = (dictionaries.where(F.col("dictionary") == name)
             .select(F.col("value").alias("_v"), F.col("code").alias(out or f"{column}_enc")))
    joined = df.join(codes, df[column].eqNullSafe(codes["_v"]), "left").drop("_v")
    target = out or f"{column}_enc"
    return joined.withColumn(
        target, F.when(F.col(target).isNull(),
                       F.raise_error(F.concat(F.lit(f"value unseen by the {name} dictionary: "),
                                              F.col(column).cast("string"))))
        .otherwise(F.col(target)).cast("int"))


def decode(df: DataFrame, column: str, dictionaries: DataFrame, dictionary: str,
           out: str) -> DataFrame:
    """Map codes back to values; unknown codes give NULL."""
    values = (dictionaries.where(F.col("dictionary") == dictionary)
              .select(F.col("code").alias("_c"), F.col("value").alias(out)))
    return df.join(values, df[column] == values["_c"], "left").drop("_c")
