"""Queries that build and profile the random forest's input datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import cohorts, profiling
from touchline.schema import EDITION_KEY, FOREST_FEATURES
from touchline.sources.tables import read_table


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, imputed training-edition rows for players retained in the next edition."""
    return cohorts.training_set(read_table(spark, data_dir, "players"))


def scoring_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, imputed current-edition rows with their feature vectors."""
    scoring_df = cohorts.scoring_set(read_table(spark, data_dir, "players"))
    return scoring_df.withColumn("features", F.array(*FOREST_FEATURES))


def next_season_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the training rows with each player's league level in the next edition."""
    return cohorts.labelled_training_set(read_table(spark, data_dir, "players"))


def position_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index full position strings by frequency, separately for the training and scoring sets."""
    model_rows = profiling.model_rows(read_table(spark, data_dir, "players"))
    positions = model_rows.select(*EDITION_KEY, "player_positions")
    return profiling.index_by_frequency(positions, "player_positions")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training and scoring sets."""
    return profiling.feature_drift(read_table(spark, data_dir, "players"))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate boundaries of 32 equal-frequency bins per feature and edition."""
    return profiling.feature_cut_points(read_table(spark, data_dir, "players"))
