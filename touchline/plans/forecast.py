"""Queries that train and evaluate random forests and forecast league levels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.jobs import forecast
from touchline.jobs.promotion import ForestRegistry
from touchline.jobs.scores import ForestStore, ScoreStore
from touchline.operators import cohorts, forecasting
from touchline.operators.forest import LevelForest
from touchline.operators.requests import requests_for_route
from touchline.operators.roster import current_roster, apply_roster_updates
from touchline.schema import (
    CURRENT_EDITION,
    FOREST_FEATURES,
    POTENTIAL_ROUTE,
    SNAPSHOT_KEY,
    TRAINING_EDITION,
)
from touchline.sources.folders import new_run_path
from touchline.sources.tables import read_table, read_tables, table_path


def potential_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast pipeline on the CSV files: train, evaluate, score and export."""
    source_path = table_path(data_dir, "player_files")
    return forecast.run_forecast(
        spark, source_path, new_run_path(spark, "forecast")
    ).scores


def forecast_and_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model, score and export the current roster, then flag players from the export."""
    players = read_table(spark, data_dir, "players")
    return forecast.forecast_and_flag(players, new_run_path(spark, "scored-roster"))


def next_season_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on next-edition league levels, evaluate on held-out players and score all players."""
    players = read_table(spark, data_dir, "players")
    return forecast.run_next_season_forecast(
        players, new_run_path(spark, "next-season")
    )


def walk_forward_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward forecast for each past edition using only data available at the time."""
    seasons = cohorts.labelled_seasons(read_table(spark, data_dir, "players"))
    return forecasting.walk_forward(seasons)


def top_division_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each player's probability of playing in the top division in the next edition."""
    seasons = cohorts.labelled_seasons(read_table(spark, data_dir, "players"))
    return forecasting.top_division_probabilities(seasons)


def forest_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the next-edition forest's tree depth with three-fold cross-validation."""
    return forecasting.cross_validate_depth(_read_recent_seasons(spark, data_dir))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature importances for both the current and the next league level labels."""
    return forecasting.feature_importances(_read_recent_seasons(spark, data_dir))


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the forest and return the nodes of its trees."""
    training_df = cohorts.training_set(read_table(spark, data_dir, "players"))
    return LevelForest.fit(training_df).nodes(spark)


def forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the forest and return the training and scoring rows with predictions."""
    players = read_table(spark, data_dir, "players")
    training_df = cohorts.training_set(players)
    return LevelForest.fit(training_df).score(
        training_df.unionByName(cohorts.scoring_set(players))
    )


def forest_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forest and return its confusion matrix, metrics and both ROC AUC values."""
    players = read_table(spark, data_dir, "players")
    training_df = cohorts.training_set(players)
    reports = forecast.build_forest_reports(
        LevelForest.fit(training_df), training_df, players
    )
    auc_df = reports["roc_area"].selectExpr(
        "concat('auc_', definition) AS measure", "auc AS value"
    )
    return reports["backtest"].unpivot([], None, "measure", "value").unionByName(auc_df)


def saved_forest_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a forest, then score every roster snapshot with it."""
    players = read_table(spark, data_dir, "players")
    store = ForestStore(spark, new_run_path(spark, "forest"))
    store.train(players)
    snapshots = players.select(*SNAPSHOT_KEY, *FOREST_FEATURES).dropDuplicates(
        list(SNAPSHOT_KEY)
    )
    return store.load().score(snapshots).select(*SNAPSHOT_KEY, "prediction")


def refresh_changed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all scores, then rescore only the players inserted or changed by the update feed."""
    players, updates = read_tables(spark, data_dir, "players", "player_updates")
    store = ScoreStore(spark, new_run_path(spark, "scores"))
    store.initialise(players, current_roster(players))
    return store.refresh(apply_roster_updates(players, updates))


def stored_potential_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store scores, refresh them from the update feed and serve player-potential requests."""
    players, updates = read_tables(spark, data_dir, "players", "player_updates")
    store = ScoreStore(spark, new_run_path(spark, "scores"))
    store.initialise(players, current_roster(players))
    store.refresh(apply_roster_updates(players, updates))
    requests = read_table(spark, data_dir, "scout_requests")
    return store.look_up(requests_for_route(requests, POTENTIAL_ROUTE))


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the latest labels and promote the new model only if it beats the current one."""
    is_recent = F.col("fifa_version") >= TRAINING_EDITION - 1
    seasons = cohorts.labelled_seasons(
        read_table(spark, data_dir, "players").filter(is_recent)
    )
    return ForestRegistry(spark, new_run_path(spark, "forests")).retrain(seasons)


def _read_recent_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    is_recent = F.col("fifa_version").isin(TRAINING_EDITION, CURRENT_EDITION)
    return cohorts.labelled_seasons(
        read_table(spark, data_dir, "players").filter(is_recent)
    )
