"""Queries that assess player potential from scout estimates and analyse scout requests."""

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs import forecast
from touchline.operators import as_of, potential, requests
from touchline.schema import POTENTIAL_ROUTE
from touchline.sources.folders import new_run_path
from touchline.sources.tables import read_table, read_tables

INPUT_TABLES = ("players", "scout_estimates")


def potential_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the player's flag and profile for each player-potential request."""
    requests_df = requests.requests_for_route(
        read_table(spark, data_dir, "scout_requests"), POTENTIAL_ROUTE
    )
    return potential.answer_requests(
        *read_tables(spark, data_dir, *INPUT_TABLES), requests_df
    )


def export_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current edition's profiles with their estimates as CSV, and return those rows."""
    path = new_run_path(spark, "export")
    return forecast.export_scores(*read_tables(spark, data_dir, *INPUT_TABLES), path)


def attach_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each current estimate to every distinct short name recorded for its player."""
    players, estimates = read_tables(spark, data_dir, *INPUT_TABLES)
    return potential.attach_names(potential.distinct_estimates(estimates), players)


def prospect_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 20 flagged players outside the top division for each position."""
    return potential.rank_prospects(*read_tables(spark, data_dir, *INPUT_TABLES))


def potential_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flagged player counts and market value by nation, league and club."""
    return potential.roll_up_potential(*read_tables(spark, data_dir, *INPUT_TABLES))


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's status: ``ok`` or the reason it cannot be served."""
    return requests.request_outcomes(
        *read_tables(spark, data_dir, "scout_requests", "players")
    )


def unknown_requested_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per route for each player ID missing from the current edition."""
    return requests.unknown_requested_ids(
        *read_tables(spark, data_dir, "scout_requests", "players")
    )


def requests_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to its player's record as of the request time."""
    tables = read_tables(spark, data_dir, "scout_requests", "players", "player_updates")
    return as_of.requests_as_of(*tables)


def most_requested_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players requested often enough to justify precomputing their responses."""
    heavy_hitters = requests.most_requested(
        read_table(spark, data_dir, "scout_requests")
    )
    return heavy_hitters.withColumnRenamed("requests", "approx_requests")
