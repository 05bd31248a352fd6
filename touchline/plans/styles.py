"""Queries that describe position pools and the playing styles within them."""

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.style import count_missing_ratings, style_vector
from touchline.operators import pools, style_statistics
from touchline.operators.roster import (
    career_rows,
    current_roster,
    filter_edition,
    latest_rows,
    narrow_ratings,
    pack_style_ratings,
    widen_ratings,
)
from touchline.schema import CURRENT_EDITION, EDITION_KEY
from touchline.sources.tables import read_table


def position_pool(spark: SparkSession, data_dir: str, tag: str = "LW") -> DataFrame:
    """Return all rows of the current edition that list the position ``tag``."""
    edition_df = filter_edition(read_table(spark, data_dir, "players"), CURRENT_EDITION)
    return pack_style_ratings(pools.rows_with_tag(edition_df, tag))


def player_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current player's positions in their listed order."""
    return pools.listed_positions(
        current_roster(read_table(spark, data_dir, "players"))
    )


def pool_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each position pool and the cluster count derived from it."""
    return pools.pool_sizes(current_roster(read_table(spark, data_dir, "players")))


def style_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the style vector and number of imputed ratings per player and edition."""
    return latest_rows(read_table(spark, data_dir, "players")).select(
        *EDITION_KEY,
        style_vector().cast("array<double>").alias("features"),
        count_missing_ratings().alias("filled_count"),
    )


def style_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's style drift and most-changed rating since the previous edition."""
    return style_statistics.style_drift(
        career_rows(read_table(spark, data_dir, "players"))
    )


def pool_style_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for all 40 ratings per position and edition."""
    latest_df = latest_rows(narrow_ratings(read_table(spark, data_dir, "players")))
    return style_statistics.pool_style_profile(widen_ratings(latest_df))


def pool_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each current player's percentiles on the six summary skills, per position pool."""
    return style_statistics.pool_percentiles(
        current_roster(read_table(spark, data_dir, "players"))
    )
