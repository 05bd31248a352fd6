"""Tests for the random forest models: training data, predictive performance and job outputs."""

import csv
import math

import numpy as np
import pytest

from tests.builders import frame, make_player
from tests.comparing import assert_tables_equal, rows, run_sql
from touchline.jobs import forecast as jobs
from touchline.jobs.scores import ForestStore, ScoreStore
from touchline.operators import cohorts, forecasting
from touchline.operators.evaluation import outcome_pairs
from touchline.operators.forest import LevelForest
from touchline.plans import forecast
from touchline.plans.features_sql import filled_rows
from touchline.plans.ingest_sql import MERGED_ROSTER, typed_lines
from touchline.plans.sql_fragments import CURRENT_ROSTER, LATEST_ROWS
from touchline.schema import (
    METADATA_COLUMNS,
    FOREST_FEATURES,
    MODEL_TYPES,
    PLAYER_TYPES,
)
from touchline.sources.csv_export import write_csv
from touchline.sources.tables import read_table, table_path

FILLED_FEATURES_SQL = ", ".join(
    f"coalesce(nullif({n}::DOUBLE, 'NaN'), 0) + 0 AS {n}" for n in FOREST_FEATURES
)
SEASONS_SQL = f"""
SELECT player_id, fifa_version, {FILLED_FEATURES_SQL}, (
    SELECT league_level FROM {LATEST_ROWS} b
    WHERE b.player_id = a.player_id AND b.fifa_version = a.fifa_version + 1
) AS label FROM {LATEST_ROWS} a
"""


def rmse(predicted, actual):
    return math.sqrt(np.mean(np.square(predicted - actual)))


def roc_area(scores, is_positive):
    score_diffs = np.subtract.outer(
        scores[is_positive].to_numpy(), scores[~is_positive].to_numpy()
    )
    return (np.sign(score_diffs).mean() + 1) / 2


def baseline_rmse(train, test):
    predicted = test.league_level.map(train.groupby("league_level").label.mean())
    return rmse(predicted.fillna(train.label.mean()), test.label)


def assert_predicts_current_level(scored, score_col="prediction"):
    assert scored[score_col].between(0, 5).all()
    assert (scored.groupby(list(FOREST_FEATURES))[score_col].nunique() == 1).all()
    assert (
        0
        < rmse(scored[score_col], scored.league_level)
        < 0.3 * scored.league_level.std()
    )


@pytest.fixture(scope="module")
def seasons(small_dir):
    return run_sql(small_dir, SEASONS_SQL).to_pandas()


@pytest.fixture(scope="module")
def planted(spark):
    """500 synthetic players whose rating determines their next league level but not their current one."""
    player_specs = [(i, 40 + i % 47, 1 + i // 7 % 5) for i in range(500)]
    current_season = [
        make_player(i, 22, overall=rating, league_level=level)
        for i, rating, level in player_specs
    ]
    next_season = [
        make_player(i, overall=r, league_level=1 if r > 70 else 4)
        for i, r, _ in player_specs
    ]
    return frame(spark, current_season + next_season)


def test_forecast_job_writes_scores_reports_and_csv_export(spark, small_dir, tmp_path):
    source = table_path(small_dir, "player_files")
    output = tmp_path / "out"
    result = jobs.run_forecast(spark, source, str(output), single_file=True)
    source_sql = (
        f"{typed_lines(MODEL_TYPES)} WHERE fifa_version = 23 AND player_id IS NOT NULL"
    )
    expected = run_sql(
        small_dir, f"SELECT DISTINCT player_id, {FILLED_FEATURES_SQL} FROM {source_sql}"
    )
    assert_tables_equal(result.scores.drop("prediction"), expected)
    assert_predicts_current_level(result.scores.toArrow().to_pandas())

    (export_path,) = (output / "profiles").glob("*.csv")
    with export_path.open(newline="", encoding="utf-8") as file:
        header, *profiles = csv.reader(file)
    profile_columns = [
        name for name in list(PLAYER_TYPES)[1:] if name not in METADATA_COLUMNS
    ]
    assert header == ["player_id", "prediction", *profile_columns, "preferred_foot"]
    scores = set(rows(result.scores.select("player_id", "prediction")))
    assert {(int(profile[0]), float(profile[1])) for profile in profiles} == scores

    def read_report(name):
        return spark.read.json(f"{result.reports_path}/{name}")

    # The model reproduces the current league level, so its metrics should be close to that baseline.
    transitions = f"""
        WITH lines AS {typed_lines(MODEL_TYPES)}
        SELECT DISTINCT player_id, coalesce(a.league_level, 0) AS level, b.league_level = 1 AS top
        FROM lines a JOIN lines b USING (player_id)
        WHERE a.fifa_version = 22 AND b.fifa_version = 23 AND b.league_level IS NOT NULL
    """
    transitions = run_sql(small_dir, transitions).to_pandas()
    metrics = read_report("backtest").first()
    assert metrics.accuracy == pytest.approx(
        ((transitions.level <= 1.5) == transitions.top).mean(), abs=0.02
    )
    assert metrics.precision == metrics.tp / (metrics.tp + metrics.fp)
    aucs = dict(rows(read_report("roc_area").select("definition", "auc")))
    expected_aucs = {
        "has_league": 1,
        "top_division": roc_area(-transitions.level, transitions.top),
    }
    assert aucs == pytest.approx(expected_aucs, abs=0.05)
    assert ("prediction",) in rows(
        read_report("training_profile").select("column_name")
    )
    assert read_report("pair_profile").count() == 2
    with pytest.raises(FileExistsError):
        jobs.run_forecast(spark, source, str(output))


def test_forecast_job_trains_on_next_level_and_reports_holdout_metrics(
    planted, tmp_path
):
    spark = planted.sparkSession
    source = str(tmp_path / "files")
    write_csv(planted, source)
    result = jobs.run_forecast(
        spark, source, str(tmp_path / "out"), learn_next_level=True
    )
    auc_df = spark.read.json(f"{result.reports_path}/roc_area").where(
        "definition = 'top_division'"
    )
    assert rows(auc_df.selectExpr("positives + negatives", "auc > 0.99")) == [
        (100, True)
    ]


def test_forest_backtest_evaluates_forest_predictions(spark, small_dir):
    scored = forecast.forest_score(spark, small_dir).withColumnRenamed(
        "prediction", "estimate"
    )
    pairs = (
        outcome_pairs(read_table(spark, small_dir, "players"), scored)
        .toArrow()
        .to_pandas()
    )
    metrics = dict(rows(forecast.forest_backtest(spark, small_dir)))
    assert pairs.cell.value_counts().to_dict().items() <= metrics.items()
    labelled = pairs.dropna()
    expected_auc = roc_area(-labelled.estimate, labelled.next_league_level == 1)
    assert metrics["auc_top_division"] == pytest.approx(expected_auc)


def test_forecast_handles_malformed_files(spark, awkward_dir):
    source_sql = (
        f"{typed_lines(MODEL_TYPES)} WHERE fifa_version = 23 AND player_id IS NOT NULL"
    )
    expected = run_sql(
        awkward_dir,
        f"SELECT DISTINCT player_id, {FILLED_FEATURES_SQL} FROM {source_sql}",
    )
    assert_tables_equal(
        forecast.potential_forecast(spark, awkward_dir).drop("prediction"), expected
    )


def test_export_preserves_flagged_profiles(spark, awkward_dir):
    flagged = forecast.forecast_and_flag(spark, awkward_dir)
    assert all(
        flag == (score <= 1.5)
        for flag, score in rows(flagged.select("prediction", "score"))
    )
    profiles = flagged.drop("prediction", "score")
    columns = (
        f"nullif({n}, '') AS {n}" if dtype == "string" else n
        for n, dtype in profiles.dtypes
    )
    expected = run_sql(
        awkward_dir, f"SELECT {', '.join(columns)} FROM {CURRENT_ROSTER}"
    )
    assert_tables_equal(profiles, expected)


def test_node_table_reproduces_forest_predictions(spark, small_dir):
    nodes = {row[:2]: row[2:] for row in rows(forecast.forest_fit(spark, small_dir))}
    assert {tree for tree, _ in nodes} == set(range(10))
    assert max(node for _, node in nodes) < 2**6

    def predict_tree(tree, row, node=1):
        feature, threshold, value = nodes[tree, node]
        if feature is None:
            return value
        return predict_tree(tree, row, 2 * node + (row[feature] > threshold))

    scored = forecast.forest_score(spark, small_dir).toArrow()
    for row in scored.to_pylist():
        assert row["prediction"] == pytest.approx(
            np.mean([predict_tree(t, row) for t in range(10)])
        )
    assert_predicts_current_level(scored.to_pandas())
    current = run_sql(
        small_dir, f"SELECT 1 FROM {filled_rows(0, 0)} WHERE fifa_version = 23"
    )
    assert scored["fifa_version"].to_pylist().count(23) == current.num_rows


def test_forest_fit_is_independent_of_file_layout(spark, small_dir, tmp_path):
    players = spark.read.parquet(f"{small_dir}/players.parquet")
    forests = []
    for num_files in (1, 4, 13):
        players.repartition(num_files).write.parquet(
            f"{tmp_path}/{num_files}/players.parquet"
        )
        forests.append(rows(forecast.forest_fit(spark, f"{tmp_path}/{num_files}")))
    assert forests[0] == forests[1] == forests[2]


def test_saved_model_scores_every_snapshot(spark, small_dir):
    key_columns = "player_id, fifa_version, fifa_update"
    snapshots = run_sql(
        small_dir, f"SELECT DISTINCT {key_columns}, {FILLED_FEATURES_SQL} FROM players"
    ).to_pandas()
    scores = forecast.saved_forest_scoring(spark, small_dir).toArrow().to_pandas()
    scored = scores.merge(snapshots, validate="1:1")
    assert len(scored) == len(scores) == len(snapshots)
    assert_predicts_current_level(scored)


def test_saved_model_is_reused_with_identical_predictions(spark, planted, tmp_path):
    store = ForestStore(spark, str(tmp_path))
    (tmp_path / "forest-unfinished").mkdir()
    with pytest.raises(FileNotFoundError):
        store.load()
    original_scores = rows(store.train(planted).score(planted))
    assert rows(store.train(planted.limit(0)).score(planted)) == original_scores


def test_null_and_non_finite_features_are_scored_and_preserved(spark):
    values = [None, math.nan, 0.0, math.inf, -math.inf]
    df = frame(
        spark, [make_player(i, value_eur=value) for i, value in enumerate(values)] * 5
    )
    # Copy the edge cases into every feature so each split sees them, whichever features it samples.
    df = df.withColumns(dict.fromkeys(FOREST_FEATURES, df.value_eur))
    scored = LevelForest.fit(df, label="player_id").score(df)
    assert_tables_equal(scored.drop("prediction"), df)
    scores = dict(rows(scored.select("player_id", "prediction")))
    assert scores[0] == scores[1] == scores[2] < min(scores[3], scores[4])
    with pytest.raises(ValueError, match="no rows"):
        LevelForest.fit(df.limit(0))


def test_synthetic_signal_is_learned_only_with_next_level_label(planted, tmp_path):
    predictions = jobs.run_next_season_forecast(planted, str(tmp_path))
    test = predictions.where("role = 'test'").toArrow().to_pandas()
    holdout_rmse = rmse(test.prediction, test.next_league_level)
    report = planted.sparkSession.read.json(str(tmp_path / "held_out")).first()
    assert report.rmse == pytest.approx(holdout_rmse)
    assert report.tp + report.fp + report.fn + report.tn == 100

    labelled = cohorts.labelled_training_set(planted)
    leaky_scores = LevelForest.fit(labelled).score(labelled).toArrow().to_pandas()
    assert holdout_rmse < 0.5 * rmse(
        leaky_scores.prediction, leaky_scores.next_league_level
    )


def test_next_season_forecast_beats_baseline(spark, small_dir, seasons):
    predictions = forecast.next_season_forecast(spark, small_dir).toArrow().to_pandas()
    splits = dict(list(predictions.merge(seasons, validate="1:1").groupby("role")))
    labelled = seasons.query("fifa_version == 22").dropna()
    assert set(splits["test"].player_id) == {
        i for i in labelled.player_id if i % 5 == 0
    }
    assert set(splits["train"].player_id) == {i for i in labelled.player_id if i % 5}
    assert len(splits["forecast"]) == (seasons.fifa_version == 23).sum()
    test = splits["test"]
    assert (test.next_league_level == test.label).all()
    assert rmse(test.prediction, test.label) < 0.95 * baseline_rmse(
        splits["train"], test
    )


def test_walk_forward_trains_only_on_earlier_editions(spark, small_dir, seasons):
    predictions = forecast.walk_forward_forecast(spark, small_dir).toArrow().to_pandas()
    assert len(predictions) == (seasons.fifa_version > seasons.fifa_version.min()).sum()
    for edition, scored in predictions.merge(seasons, validate="1:1").groupby(
        "fifa_version"
    ):
        train = seasons[seasons.fifa_version < edition].dropna()
        test = scored.dropna()
        assert set(scored.training_rows) == {len(train)}
        assert scored.prediction.between(train.label.min(), train.label.max()).all()
        assert test.empty or rmse(test.prediction, test.label) < 0.95 * baseline_rmse(
            train, test
        )


def test_top_division_classifier_has_high_auc_and_is_calibrated(
    spark, small_dir, seasons
):
    predictions = (
        forecast.top_division_classifier(spark, small_dir).toArrow().to_pandas()
    )
    assert len(predictions) == seasons.fifa_version.isin([22, 23]).sum()
    assert predictions.probability.between(0, 1).all()
    assert (predictions.prediction == (predictions.probability >= 0.5)).all()
    test = predictions.merge(seasons).dropna()
    is_top_division = test.label == 1
    assert (test.reached_top == is_top_division).all()
    assert roc_area(test.probability, is_top_division) > 0.92
    assert abs(test.probability.mean() - is_top_division.mean()) < 0.05


def test_cross_validation_selects_best_depth(spark, small_dir, seasons):
    cv_results = (
        forecast.forest_cross_validation(spark, small_dir).toArrow().to_pandas()
    )
    labelled = seasons.query("fifa_version == 22").dropna()
    assert len(cv_results) == 9
    for row in cv_results.itertuples():
        in_fold = labelled.player_id % 3 == row.fold
        assert row.test_rows == in_fold.sum()
        baseline = baseline_rmse(labelled[~in_fold], labelled[in_fold])
        assert row.rmse < row.baseline_rmse == pytest.approx(baseline)
    best_depth = cv_results.groupby("max_depth").rmse.mean().idxmin()
    assert (cv_results.chosen == (cv_results.max_depth == best_depth)).all()


def test_cross_validation_with_single_populated_fold_returns_null_rmse(planted):
    single_fold = cohorts.labelled_seasons(planted.where("player_id IN (0, 3)"))
    cv_results = rows(forecasting.cross_validate_depth(single_fold, depths=[5, 3]))
    assert cv_results == [
        (d, f, 0 if f else 2, None, None, d == 3) for d in (3, 5) for f in range(3)
    ]


def test_feature_importance_reveals_target_leakage(spark, small_dir):
    result = forecast.forest_feature_importance(spark, small_dir).toArrow().to_pandas()
    importances = result.pivot(index="feature", columns="target", values="importance")
    assert importances.shape == (7, 2) and importances.sum().tolist() == pytest.approx(
        [1, 1]
    )
    assert importances.same_level.idxmax() == "league_level"
    assert (importances.loc[["height_cm", "weight_kg"]].sum() < 0.1).all()


def test_score_refresh_reports_change_type_per_player(spark, awkward_dir):
    def get_features_by_player(source_sql):
        features = run_sql(
            awkward_dir, f"SELECT player_id, {FILLED_FEATURES_SQL} FROM {source_sql}"
        )
        return {row[0]: row[1:] for row in rows(features)}

    before = get_features_by_player(CURRENT_ROSTER)
    after = get_features_by_player(f"({MERGED_ROSTER}) WHERE fifa_version = 23")
    report = rows(forecast.refresh_changed_scores(spark, awkward_dir))
    score_by_features = {}
    assert [row[0] for row in report] == sorted(after)
    for player_id, change, old_score, score in report:
        old_features = before.get(player_id)
        new_features = after[player_id]
        assert change == (
            "new"
            if old_features is None
            else "same" if old_features == new_features else "changed"
        )
        assert score_by_features.setdefault(new_features, score) == score
        assert score_by_features.setdefault(old_features, old_score) == old_score
    assert score_by_features[None] is None


def test_score_refresh_writes_only_new_and_changed_players(spark, planted, tmp_path):
    store = ScoreStore(spark, str(tmp_path))
    store.initialise(
        planted, frame(spark, [make_player(1, overall=60), make_player(2, overall=60)])
    )
    updates = frame(
        spark,
        [make_player(1, overall=60, age=0), make_player(2, overall=61), make_player(3)],
    )
    report = store.refresh(updates).select("player_id", "change")
    assert rows(report) == [(1, "same"), (2, "changed"), (3, "new")]
    (changes_path,) = (tmp_path / "scores").glob("*-changes-*")
    assert rows(spark.read.parquet(str(changes_path)).select("player_id")) == [
        (2,),
        (3,),
    ]
    assert rows(store.refresh(updates).select("change").distinct()) == [("same",)]
