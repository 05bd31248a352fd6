"""Helpers for grouped data, mainly top-N per key.

Filtering on a rank lets Spark limit each group before the shuffle, so even a very large group
sends only a few rows per input partition to its reduce task.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], count: int
) -> DataFrame:
    """Return the first ``count`` rows per key, with a 1-based ``rank`` column."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= count)


def top_distinct_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], count: int
) -> DataFrame:
    """Like ``top_per_key``, but deduplicated. Assumes rows tied on ``order_by`` are duplicates."""
    rank = F.dense_rank().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= count).distinct()


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values per key. Nulls sort lowest."""
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def pad_with_keys(df: DataFrame, key: str, values: Iterable[str | int]) -> DataFrame:
    """Append an otherwise null row per value, so grouping by ``key`` covers all ``values``."""
    keys_df = df.sparkSession.tvf.explode(F.lit(list(values))).toDF(key)
    return df.unionByName(keys_df, allowMissingColumns=True)
