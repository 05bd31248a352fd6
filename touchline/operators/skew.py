"""Join strategies for skewed keys.

Adaptive Query Execution only splits a skewed join when both sides come directly from a shuffle,
and it detects skew by input size in bytes. These joins cover the remaining cases: a side that was
just grouped by the join key, and small inputs that fan out into a large output.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.sizes import fits_broadcast, get_cached_size, measured
from touchline.schema import quoted
from touchline.session import get_parallelism, rows_per_task, run_concurrently
from touchline.sources.folders import checkpointed_with

# Row counts per key are estimated by sampling. A key at the threshold yields about this many rows.
SAMPLES_AT_HOT_THRESHOLD = 200
# Caps both the number of hot keys and the salts per key, as a multiple of the shuffle partition
# count. Unsalted keys and salt buckets are then small relative to an average partition.
SALTS_PER_PARTITION = 4
# Producing a row is cheaper than shuffling one, so each side of a tile is scaled by this factor.
TILE_SIZE_FACTOR = 3


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few input splits, ahead of expensive per-row work.

    A scan with enough splits is returned unchanged, so large inputs are never shuffled for this.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() <= cores else df


def hot_keys(
    rows: DataFrame, keys: Sequence[str], limit: int | None = None
) -> DataFrame | None:
    """Return the keys estimated to have more than ``limit`` rows, or None if there are none.

    The result has ``_key``, a struct of the key columns, and ``_salts``, its salt bucket count.
    Its size is bounded by the partition count, and it is checkpointed so that both sides of a join
    and any retried tasks see the same values.
    """
    spark = rows.sparkSession
    limit = limit or rows_per_task(spark)
    if (size := get_cached_size(rows)) and size.rows <= limit:
        return None
    fraction = min(1.0, SAMPLES_AT_HOT_THRESHOLD / limit)
    num_buckets = F.ceil(F.count("*") / (fraction * limit))
    max_salts = SALTS_PER_PARTITION * get_parallelism(spark)
    hot_keys_df = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(num_buckets.alias("_parts"))
        .filter("_parts > 1")
        .orderBy(F.desc("_parts"))
        .limit(max_salts)
        .select(
            F.struct(*keys).alias("_key"),
            F.least("_parts", F.lit(max_salts)).alias("_salts"),
        )
    )
    hot_keys_df, (hot_key_count,) = checkpointed_with(hot_keys_df, F.count("*"))
    return hot_keys_df if hot_key_count else None


def add_salt(
    rows: DataFrame,
    keys: Sequence[str],
    hot_keys_df: DataFrame,
    spread_by: Sequence[str],
    salt_column: str,
) -> DataFrame:
    """Add ``salt_column`` to distribute each hot key's rows across its salt buckets.

    The hash includes the input partition id so that even exact duplicates are distributed. Unlike
    a random salt, it stays the same when a task is retried.
    """
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *map(quoted, spread_by)), "_salts")
    return (
        _with_salt_count(rows, keys, hot_keys_df)
        .withColumn(salt_column, salt)
        .drop("_salts")
    )


def replicate_for_salts(
    rows: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame, salt_column: str
) -> DataFrame:
    """Replicate each hot key's rows once per salt value that ``add_salt`` can assign."""
    salt_values = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    return (
        _with_salt_count(rows, keys, hot_keys_df)
        .withColumn(salt_column, salt_values)
        .drop("_salts")
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = (),
    census: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table of any size with few rows per key, salting hot keys.

    ``how`` must be 'inner' or a left join type. ``spread_by`` lists columns that distinguish rows
    within a key. Pass ``census`` to detect hot keys on a table cheaper to scan than ``rows``.
    """
    hot_keys_df = hot_keys(rows if census is None else census, keys)
    return _join_with_salts(rows, lookup, keys, how, hot_keys_df, spread_by)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    part_of: DataFrame | None = None,
) -> DataFrame:
    """Broadcast join a typically small ``lookup``, falling back to ``salted_join`` if too large.

    The lookup is scanned twice unless it is ``measured`` or ``part_of`` a small measured table.
    """
    if fits_broadcast(lookup, part_of):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)


def max_rows_per_tile_side(spark: SparkSession) -> int:
    """Return the maximum rows per key that each side of a ``tiled_join`` contributes to a tile."""
    return TILE_SIZE_FACTOR * math.isqrt(rows_per_task(spark))


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    left_census: DataFrame | None = None,
    right_census: DataFrame | None = None,
) -> DataFrame:
    """Run a many-to-many inner join, splitting each hot key's output into tiles across tasks.

    Keys may be hot on either side. ``left_census`` and ``right_census`` are optional, cheaper
    tables for hot key detection. Each must have at least as many rows per key as its join side.
    """
    spark = left.sparkSession
    limit = max_rows_per_tile_side(spark)
    detection_jobs = [
        partial(hot_keys, left if left_census is None else left_census, keys),
        partial(hot_keys, right if right_census is None else right_census, keys, limit),
    ]
    left_hot_keys, right_hot_keys = run_concurrently(spark, detection_jobs)
    if right_hot_keys is None:
        return _join_with_salts(left, right, keys, "inner", left_hot_keys, left.columns)

    left, right = measured(left), measured(right)
    left_hot_keys = hot_keys(left, keys, limit)
    right_hot_keys = hot_keys(right, keys, limit)
    join_keys = list(keys)
    if left_hot_keys is not None:
        left = add_salt(left, keys, left_hot_keys, left.columns, "_tile_row")
        right = replicate_for_salts(right, keys, left_hot_keys, "_tile_row")
        join_keys.append("_tile_row")
    if right_hot_keys is not None:
        right = add_salt(right, keys, right_hot_keys, right.columns, "_tile_column")
        left = replicate_for_salts(left, keys, right_hot_keys, "_tile_column")
        join_keys.append("_tile_column")
    left, right = (
        side.repartition(get_parallelism(spark), *join_keys) for side in (left, right)
    )
    return left.join(right, join_keys).drop("_tile_row", "_tile_column")


def _join_with_salts(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys_df: DataFrame | None,
    spread_by: Sequence[str],
) -> DataFrame:
    if hot_keys_df is None:
        return rows.join(lookup, list(keys), how)
    rows = add_salt(rows, keys, hot_keys_df, spread_by, "_salt")
    return rows.join(
        replicate_for_salts(lookup, keys, hot_keys_df, "_salt"), [*keys, "_salt"], how
    ).drop("_salt")


def _with_salt_count(
    rows: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame
) -> DataFrame:
    # Struct field comparison is null-safe, so a hot null key is salted like any other.
    joined = rows.withColumn("_key", F.struct(*keys)).join(
        F.broadcast(hot_keys_df), "_key", "left"
    )
    return joined.withColumn("_salts", F.coalesce("_salts", F.lit(1))).drop("_key")
