"""Exact ranks and quantiles from a histogram, so that only distinct values need sorting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.ordered import OrderedGroups
from touchline.operators.skew import lookup_join
from touchline.sources.folders import checkpoint_to_shared_folder


def cumulative_histogram(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a cumulative histogram with one row per group and distinct ``value``, including null.

    ``keys`` must be non-null. ``frequency`` is the value's row count and ``up_to`` is the group's
    cumulative count of non-null values. Each row also has its group's ``value_count`` and ``mean``.
    """
    histogram = checkpoint_to_shared_folder(
        df.groupBy(*keys, "value").agg(F.count("*").alias("frequency"))
    )
    non_null_count = F.expr("IF(value IS NULL, 0, frequency)")
    totals = histogram.groupBy(*keys).agg(
        F.sum(non_null_count).alias("value_count"),
        F.try_divide(
            F.expr("sum(double(value) * frequency)"), F.sum(non_null_count)
        ).alias("mean"),
    )
    cumulative = OrderedGroups.of(histogram, keys, ["value"]).with_running_totals(
        up_to=non_null_count
    )
    return lookup_join(cumulative.rows, totals, keys)


def quantile(percent: int) -> Column:
    """Aggregate a histogram to the lowest value whose cumulative frequency reaches ``percent``."""
    return F.expr(
        f"double(min(IF(100 * up_to >= {percent:d} * value_count, value, NULL)))"
    )


def median() -> Column:
    """Aggregate a histogram to its median, averaging the middle two values for an even count."""
    return (quantile(50) + F.expr("min(IF(2 * up_to > value_count, value, NULL))")) / 2
