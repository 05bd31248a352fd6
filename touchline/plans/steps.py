"""Individual pipeline steps, runnable on their own to inspect intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from touchline.functions import scores
from touchline.functions.style import style_vector
from touchline.operators import clustering, cohorts, evaluation, potential
from touchline.operators.forest import feature_array
from touchline.operators.pools import pool_members
from touchline.operators.requests import id_table, filter_by_player_ids
from touchline.operators.roster import current_roster, filter_edition
from touchline.operators.similarity import with_cards
from touchline.plans.evaluation import outcome_pairs
from touchline.plans.templates import nearest_template
from touchline.schema import (
    CURRENT_EDITION,
    SCORING_FILL_VALUES,
    SIMILAR_CARD,
    TRAINING_EDITION,
    TRAINING_FILL_VALUES,
)
from touchline.sources.folders import checkpoint_to_shared_folder
from touchline.sources.tables import read_table, read_tables


def edition_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of the current edition."""
    return filter_edition(read_table(spark, data_dir, "players"), CURRENT_EDITION)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster with exact duplicates removed."""
    return read_table(spark, data_dir, "players").distinct()


def player_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows for watchlist players across all editions."""
    return filter_by_player_ids(*read_tables(spark, data_dir, "players", "watchlist"))


def first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist player's latest row in the current edition."""
    return current_roster(player_lookup(spark, data_dir))


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and cast the full roster's model columns, without filling missing values."""
    return cohorts.model_input(read_table(spark, data_dir, "players"))


def retained_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training edition's rows for retained players, before filling missing values."""
    return cohorts.retained_rows(model_input(spark, data_dir))


def fill_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full roster's model columns with the training fill values applied."""
    return cohorts.fill_features(model_input(spark, data_dir), TRAINING_FILL_VALUES)


def fill_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full roster's model columns with the scoring fill values applied."""
    return cohorts.fill_features(model_input(spark, data_dir), SCORING_FILL_VALUES)


def forest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact feature vectors and labels used to train the random forest."""
    training_df = cohorts.training_set(read_table(spark, data_dir, "players"))
    return training_df.select(
        "player_id", feature_array().alias("features"), "league_level"
    )


def next_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next-edition league levels of the players in the training edition."""
    return cohorts.next_outcomes(read_table(spark, data_dir, "players"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for the backtest."""
    return evaluation.confusion_matrix(outcome_pairs(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the classification metrics for the backtest."""
    return confusion_matrix(spark, data_dir).select(
        *scores.metric_columns(*scores.METRICS)
    )


def scored_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current edition's full rows with their estimates as ``prediction``."""
    return potential.scored_profiles(
        *read_tables(spark, data_dir, "players", "scout_estimates")
    )


def export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current edition without the metadata columns excluded from exports."""
    return potential.drop_bookkeeping_columns(edition_filter(spark, data_dir))


def potential_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every estimate with its 0/1 potential flag as ``prediction``."""
    estimates = read_table(spark, data_dir, "scout_estimates")
    return estimates.withColumn("prediction", scores.potential_flag("estimate"))


def potential_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all player profiles used to serve potential requests."""
    return potential.potential_cards(scored_profiles(spark, data_dir))


def similar_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all player profiles used to serve similarity requests."""
    return current_roster(read_table(spark, data_dir, "players")).select(*SIMILAR_CARD)


def style_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current player's style vector, as used for clustering."""
    features = style_vector().cast("array<double>").alias("features")
    return current_roster(read_table(spark, data_dir, "players")).select(
        "player_id", features
    )


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means on each position pool of the current edition and return the centroids."""
    members = pool_members(current_roster(read_table(spark, data_dir, "players")))
    return clustering.cluster_centres(clustering.StyleClusters.fit(members).styles)


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training edition's players to the nearest current-edition centroids."""
    training_roster = current_roster(
        read_table(spark, data_dir, "players"), TRAINING_EDITION
    )
    points = pool_members(training_roster).withColumnRenamed("player_id", "id")
    assignments = clustering.nearest_clusters(
        points, checkpoint_to_shared_folder(kmeans_fit(spark, data_dir))
    )
    return assignments.withColumnRenamed("id", "player_id")


def attach_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each current player's profile to their template assignment for each position."""
    assignments = nearest_template(spark, data_dir).drop("distance")
    return with_cards(
        assignments, current_roster(read_table(spark, data_dir, "players"))
    )


def cluster_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all players assigned to the same template, per watchlist player and position."""
    watchlist_ids = id_table(spark, read_table(spark, data_dir, "watchlist"))
    assignments = checkpoint_to_shared_folder(nearest_template(spark, data_dir))
    return clustering.cluster_peers(assignments, watchlist_ids, group="template_id")


def peer_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist player's template peers, deduplicated across positions."""
    return clustering.merge_peers(cluster_peers(spark, data_dir))
