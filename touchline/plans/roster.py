"""Queries that profile the roster's grain, data quality, history and composition."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import cohorts, exploration, profiling, roster
from touchline.schema import EDITION_KEY
from touchline.sources.tables import read_table


def latest_player_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per player and edition, with source row and update counts."""
    players = read_table(spark, data_dir, "players")
    latest_df = roster.latest_rows(roster.narrow_ratings(players))
    return roster.widen_ratings(
        latest_df.join(roster.revision_counts(players), list(EDITION_KEY))
    )


def panel_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each edition for duplicates and missing or invalid values that could bias a model."""
    return profiling.audit_roster(read_table(spark, data_dir, "players"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the roster's numeric and string columns: count, mean, stddev, min and max."""
    return profiling.column_profile(read_table(spark, data_dir, "players"))


def exploratory_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one table of distributions, breakdowns, correlations and leaderboards by edition."""
    return exploration.build_exploratory_report(read_table(spark, data_dir, "players"))


def club_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each player's history into contiguous spells at the same club and league level."""
    return roster.club_spells(read_table(spark, data_dir, "players"))


def edition_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention across editions, grouping players by their first edition."""
    return cohorts.edition_retention(read_table(spark, data_dir, "players"))


def level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute league level transition rates between consecutive editions."""
    return cohorts.level_transitions(read_table(spark, data_dir, "players"))


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct player counts by nation, per edition and overall."""
    return profiling.players_per_nation(read_table(spark, data_dir, "players"))
