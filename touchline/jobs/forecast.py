"""Train and evaluate a random forest, score the next edition and export the scored profiles."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import evaluation
from touchline.operators.cohorts import (
    fill_features,
    labelled_seasons,
    labelled_training_set,
    training_set,
)
from touchline.operators.forecasting import (
    LABEL,
    held_out_forecast,
    held_out_report,
    is_held_out,
)
from touchline.operators.forest import DEFAULT_FOREST, ForestSettings, LevelForest
from touchline.operators.potential import (
    drop_bookkeeping_columns,
    potential_cards,
    scored_profiles,
)
from touchline.operators.profiling import column_profile
from touchline.operators.roster import current_roster, filter_edition
from touchline.schema import (
    CURRENT_EDITION,
    EDITION_KEY,
    FOREST_FEATURES,
    MODEL_TYPES,
    SCORING_FILL_VALUES,
    TRAINING_EDITION,
)
from touchline.session import run_concurrently
from touchline.sources.csv_export import read_csv, read_export, write_csv
from touchline.sources.folders import checkpoint_to_shared_folder, require_path_absent
from touchline.sources.reports import write_reports
from touchline.sources.roster_files import RosterFiles


@dataclass(frozen=True)
class ForecastResult:
    """The ``scores`` for each distinct player and feature vector, and the job's output paths."""

    scores: DataFrame
    export_path: str
    reports_path: str


def run_forecast(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    edition: int = TRAINING_EDITION,
    settings: ForestSettings = DEFAULT_FOREST,
    learn_next_level: bool = False,
    single_file: bool = False,
) -> ForecastResult:
    """Read roster CSV files, train on ``edition`` and score the next edition.

    Each distinct record of the next edition is written to ``<output_path>/profiles`` as CSV, with
    its ``prediction`` and its other fields unchanged. The column profile, ROC AUC and backtest of
    the scored training rows are written to ``<output_path>/reports``. ``output_path`` must not
    exist.

    If ``learn_next_level`` is set, the label is the next edition's league level instead of the
    current one. In that case 20% of the players are held out and used for the reports.
    """
    require_path_absent(spark, output_path)
    export_path = f"{output_path}/profiles"
    reports_path = f"{output_path}/reports"
    df = _model_rows_with_records(RosterFiles.read(spark, input_path), edition)
    eval_df = checkpoint_to_shared_folder(training_set(df, edition))
    if learn_next_level:
        train_df = labelled_training_set(df, edition).filter(~is_held_out())
        forest, eval_df = LevelForest.fit(train_df, LABEL, settings), eval_df.filter(
            is_held_out()
        )
    else:
        forest = LevelForest.fit(eval_df, settings=settings)
    scored = forest.score(filter_edition(df, edition + 1))

    profile = F.col("record").dropFields("player_id", "prediction").alias("record")
    profiles = scored.select("player_id", "prediction", profile).distinct()
    export_df = drop_bookkeeping_columns(
        profiles.select("player_id", "prediction", "record.*")
    )
    write_tasks = [
        lambda: write_csv(export_df, export_path, single_file),
        lambda: write_reports(
            spark, reports_path, build_forest_reports(forest, eval_df, df, edition)
        ),
    ]
    run_concurrently(spark, write_tasks)
    scores = scored.select("player_id", *FOREST_FEATURES, "prediction")
    return ForecastResult(
        fill_features(scores, SCORING_FILL_VALUES).distinct(), export_path, reports_path
    )


def forecast_and_flag(
    players: DataFrame,
    export_path: str,
    *,
    edition: int = TRAINING_EDITION,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Score and export the roster for ``edition + 1``, then derive potential flags from the export.

    Returns the flagged profiles with each player's ``league_level`` and raw ``score``.
    """
    require_path_absent(players.sparkSession, export_path)
    forest = LevelForest.fit(training_set(players, edition), settings=settings)
    scored = drop_bookkeeping_columns(
        forest.score(current_roster(players, edition + 1))
    )
    other_cols = scored.drop("player_id", "prediction").columns
    write_csv(scored.select("player_id", "prediction", *other_cols), export_path)
    export_df = read_export(players.sparkSession, export_path)
    with_score = export_df.withColumn("score", F.col("prediction"))
    return potential_cards(with_score, "league_level", "score")


def export_scores(
    players: DataFrame,
    estimates: DataFrame,
    export_path: str,
    *,
    edition: int = CURRENT_EDITION,
    single_file: bool = False,
) -> DataFrame:
    """Write an edition's profiles with the given scores to CSV and return the written data."""
    profiles = drop_bookkeeping_columns(scored_profiles(players, estimates, edition))
    write_csv(profiles, export_path, single_file)
    return read_csv(players.sparkSession, export_path, profiles.schema)


def run_backtest(
    players: DataFrame,
    estimates: DataFrame,
    reports_path: str,
    *,
    edition: int = TRAINING_EDITION,
) -> DataFrame:
    """Backtest an edition's scores against the next edition and write the reports.

    Returns the confusion matrix and its metrics.
    """
    reports = _build_backtest_reports(
        checkpoint_to_shared_folder(
            evaluation.outcome_pairs(players, estimates, edition)
        )
    )
    write_reports(players.sparkSession, reports_path, reports)
    return reports["backtest"]


def run_next_season_forecast(
    players: DataFrame,
    reports_path: str,
    *,
    edition: int = TRAINING_EDITION,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Forecast the next edition's league levels and report the error on held-out players."""
    both_editions = players.filter(F.col("fifa_version").isin(edition, edition + 1))
    forecast = held_out_forecast(labelled_seasons(both_editions), edition, settings)
    write_reports(
        players.sparkSession, reports_path, {"held_out": held_out_report(forecast)}
    )
    return forecast


def build_forest_reports(
    forest: LevelForest,
    eval_df: DataFrame,
    players: DataFrame,
    edition: int = TRAINING_EDITION,
) -> dict[str, DataFrame]:
    """Score ``eval_df`` and build its column profile, ROC AUC and next-edition backtest reports."""
    scored = checkpoint_to_shared_folder(forest.score(eval_df))
    estimates = scored.selectExpr(
        *EDITION_KEY, "league_level", "prediction AS estimate"
    )
    pairs = checkpoint_to_shared_folder(
        evaluation.outcome_pairs(players, estimates, edition)
    )
    cases = {
        "has_league": evaluation.has_league_cases(estimates),
        "top_division": evaluation.top_division_cases(pairs),
    }
    reports = {
        "training_profile": column_profile(scored),
        "roc_area": evaluation.roc_areas(cases),
    }
    return reports | _build_backtest_reports(pairs)


def _model_rows_with_records(files: RosterFiles, edition: int) -> DataFrame:
    """Return the typed model columns for ``edition`` and the next edition.

    Rows from the next edition also include the full ``record`` as text.
    """
    df = files.rows_with_text(MODEL_TYPES, edition + 1).filter("player_id IS NOT NULL")
    return checkpoint_to_shared_folder(
        df.filter(F.col("fifa_version").isin(edition, edition + 1))
    )


def _build_backtest_reports(pairs: DataFrame) -> dict[str, DataFrame]:
    return {
        "backtest": evaluation.with_metrics(evaluation.confusion_matrix(pairs)),
        "pair_profile": column_profile(pairs.select("next_league_level", "estimate")),
    }
