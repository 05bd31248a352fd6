"""Queries that rank and group players by style distance."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import similarity
from touchline.operators.potential import flagged_players
from touchline.operators.roster import current_roster
from touchline.sources.folders import new_run_path
from touchline.sources.reports import write_reports
from touchline.sources.store import overwrite_table
from touchline.sources.tables import read_table, read_tables


def top_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles of each watchlist player's 20 nearest neighbours."""
    return similarity.most_similar(
        *read_tables(spark, data_dir, "players", "watchlist")
    )


def scaled_top_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each watchlist player's 20 nearest neighbours using standardised ratings."""
    neighbours = similarity.most_similar_scaled(
        *read_tables(spark, data_dir, "players", "watchlist")
    )
    return neighbours.select("target_id", "rank", "player_id", "distance")


def cheaper_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each watchlist player's 20 most similar flagged prospects with a lower market value."""
    players, watchlist = read_tables(spark, data_dir, "players", "watchlist")
    prospects = flagged_players(read_table(spark, data_dir, "scout_estimates"))
    return similarity.cheaper_alternatives(players, watchlist, prospects)


def historical_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each watchlist player's 20 nearest historical neighbours and their next league level."""
    return similarity.historical_comparables(
        *read_tables(spark, data_dir, "players", "watchlist")
    )


def all_top_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a lookup table of every current player's 20 approximate nearest neighbours."""
    roster = current_roster(read_table(spark, data_dir, "players"))
    neighbours, recall = similarity.all_most_similar(roster)
    output_dir = new_run_path(spark, "neighbours")
    write_reports(spark, f"{output_dir}/reports", {"recall": recall})
    return overwrite_table(
        neighbours.select("target_id", "rank", "player_id", "distance"),
        f"{output_dir}/table",
    )


def style_twins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of players with a shared position and near-duplicate style ratings."""
    return similarity.near_duplicate_pairs(
        current_roster(read_table(spark, data_dir, "players"))
    )


def style_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate pairs into connected components to detect templated ratings."""
    return similarity.near_duplicate_groups(
        current_roster(read_table(spark, data_dir, "players"))
    )
