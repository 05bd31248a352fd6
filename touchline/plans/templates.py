"""Queries that group current players by their nearest coach-defined style template."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import templates
from touchline.operators.clustering import cluster_peers, merge_peers
from touchline.operators.requests import id_table
from touchline.operators.roster import current_roster
from touchline.operators.similarity import with_cards
from touchline.sources.folders import checkpoint_to_shared_folder
from touchline.sources.tables import read_table, read_tables


def nearest_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's nearest template for each of their positions."""
    return templates.assign_templates(*_load_roster_and_templates(spark, data_dir))


def template_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all players who share a template with each watchlist player in any position."""
    roster, templates_df = _load_roster_and_templates(spark, data_dir)
    watchlist_ids = id_table(spark, read_table(spark, data_dir, "watchlist"))
    assignments = checkpoint_to_shared_folder(
        templates.assign_templates(roster, templates_df)
    )
    return with_cards(
        merge_peers(cluster_peers(assignments, watchlist_ids, group="template_id")),
        roster,
    )


def template_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the clustering cost and silhouette score of each position's templates."""
    return templates.template_silhouettes(*_load_roster_and_templates(spark, data_dir))


def refine_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the templates with 20 iterations of k-means on the current roster."""
    return templates.refine_templates(*_load_roster_and_templates(spark, data_dir))


def _load_roster_and_templates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    players, templates_df = read_tables(spark, data_dir, "players", "style_templates")
    return current_roster(players), templates_df
