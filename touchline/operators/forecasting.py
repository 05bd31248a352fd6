"""Forests that forecast the next edition's league level and are evaluated on unseen rows.

``seasons`` is the table that ``cohorts.labelled_seasons`` builds.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import accumulate, product
from statistics import fmean

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.scores import cell_counts, confusion_cell, rmse
from touchline.operators.evaluation import with_metrics
from touchline.operators.forest import DEFAULT_FOREST, ForestSettings, LevelForest
from touchline.operators.roster import filter_edition
from touchline.operators.skew import lookup_join
from touchline.schema import EDITION_KEY, TOP_DIVISION, TRAINING_EDITION
from touchline.session import run_concurrently
from touchline.sources.folders import checkpoint_to_shared_folder

LABEL = "next_league_level"
HAS_LABEL = f"{LABEL} IS NOT NULL"

# Every player whose id is a multiple of this is held out for testing.
HOLDOUT_MODULUS = 5
MAX_EDITIONS = 1000
CLASSIFIER_FOREST = ForestSettings(trees=20)

VALIDATION_SCHEMA = pa.schema(
    {
        "max_depth": pa.int32(),
        "fold": pa.int32(),
        "test_rows": pa.int64(),
        "baseline_rmse": pa.float64(),
        "rmse": pa.float64(),
        "chosen": pa.bool_(),
    }
)


def is_held_out() -> Column:
    """Return a predicate for whether a row's player is in the holdout test set."""
    return F.col("player_id") % HOLDOUT_MODULUS == 0


def held_out_forecast(
    seasons: DataFrame,
    edition: int = TRAINING_EDITION,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Fit on an edition's training split, then score its labelled rows and the next edition.

    ``role`` says whether a row was used to 'train', held out to 'test', or is a 'forecast'.
    """
    is_labelled = (F.col("fifa_version") == edition) & F.expr(HAS_LABEL)
    role = (
        F.when(F.col("fifa_version") == edition + 1, "forecast")
        .when(is_labelled & is_held_out(), "test")
        .when(is_labelled, "train")
    )
    df = seasons.withColumns({"role": role, LABEL: F.when(is_labelled, F.col(LABEL))})
    df = checkpoint_to_shared_folder(df.filter("role IS NOT NULL"))
    forest = LevelForest.fit(df.filter("role = 'train'"), LABEL, settings)
    return forest.score(df).select(*EDITION_KEY, "role", LABEL, "prediction")


def held_out_report(forecast: DataFrame) -> DataFrame:
    """Compute the RMSE, confusion matrix and metrics of a ``held_out_forecast`` on its test rows."""
    test_df = forecast.filter("role = 'test'").withColumn(
        "cell", confusion_cell("prediction")
    )
    return with_metrics(
        test_df.agg(rmse("prediction", LABEL).alias("rmse"), *cell_counts())
    )


def with_baseline(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add a ``baseline`` prediction: the mean training label per level, or else the overall mean."""
    overall_mean = train_df.agg(F.avg(LABEL)).first()[0]
    level_means = train_df.groupBy("league_level").agg(F.avg(LABEL).alias("baseline"))
    joined = lookup_join(
        df, checkpoint_to_shared_folder(level_means), ["league_level"], "left"
    )
    return joined.fillna({"baseline": overall_mean})


def cross_validate_depth(
    seasons: DataFrame,
    depths: Sequence[int] = (3, 5, 8),
    num_folds: int = 3,
    edition: int = TRAINING_EDITION,
) -> DataFrame:
    """Compute RMSE per depth and fold of players; ``chosen`` marks the depth with the lowest mean."""
    spark = seasons.sparkSession
    df = filter_edition(seasons, edition).filter(HAS_LABEL)
    df = checkpoint_to_shared_folder(
        df.withColumn("fold", F.pmod("player_id", F.lit(num_folds)))
    )
    fold_sizes = dict(df.groupBy("fold").count().take(num_folds))

    def evaluate_fold(fold: int, depth: int | None) -> float | None:
        if fold not in fold_sizes or len(fold_sizes) == 1:
            return None
        test_df = df.filter(F.col("fold") == fold)
        train_df = df.filter(F.col("fold") != fold)
        if depth is None:
            return (
                with_baseline(test_df, train_df).agg(rmse("baseline", LABEL)).first()[0]
            )
        forest = LevelForest.fit(
            train_df, LABEL, replace(DEFAULT_FOREST, max_depth=depth)
        )
        return forest.score(test_df).agg(rmse("prediction", LABEL)).first()[0]

    trials = list(product(range(num_folds), [None, *depths]))
    results = run_concurrently(
        spark, [partial(evaluate_fold, *trial) for trial in trials]
    )
    errors = dict(zip(trials, results, strict=True))
    valid_folds = [fold for fold in range(num_folds) if errors[fold, None] is not None]
    best_depth = min(
        sorted(depths),
        key=lambda d: fmean([errors[fold, d] for fold in valid_folds] or [0]),
    )
    report = [
        (
            depth,
            fold,
            fold_sizes.get(fold, 0),
            errors[fold, None],
            errors[fold, depth],
            depth == best_depth,
        )
        for depth, fold in product(depths, range(num_folds))
    ]
    return spark.createDataFrame(
        pa.table(list(zip(*report, strict=True)), VALIDATION_SCHEMA)
    )


def walk_forward(
    seasons: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Score each edition with a forest trained only on earlier editions."""
    seasons = checkpoint_to_shared_folder(seasons)
    editions = (
        seasons.groupBy("fifa_version").agg(F.count(LABEL)).take(MAX_EDITIONS + 1)
    )
    if len(editions) > MAX_EDITIONS:
        raise ValueError(
            f"There are over {MAX_EDITIONS} editions, and each needs a forest."
        )
    label_counts = dict(sorted(editions))
    train_counts = dict(
        zip(label_counts, accumulate(label_counts.values(), initial=0), strict=False)
    )

    def predict(edition: int) -> DataFrame:
        train_df = seasons.filter(F.col("fifa_version") < edition).filter(HAS_LABEL)
        scored = LevelForest.fit(train_df, LABEL, settings).score(
            filter_edition(seasons, edition)
        )
        return scored.withColumn("training_rows", F.lit(train_counts[edition]))

    jobs = [
        partial(predict, edition)
        for edition, row_count in train_counts.items()
        if row_count
    ]
    empty_df = seasons.limit(0).selectExpr(
        "*", "0D AS prediction", "0L AS training_rows"
    )
    edition_predictions = run_concurrently(seasons.sparkSession, jobs)
    predictions = reduce(DataFrame.unionByName, edition_predictions, empty_df)
    return predictions.select(*EDITION_KEY, "training_rows", LABEL, "prediction")


def top_division_probabilities(
    seasons: DataFrame,
    edition: int = TRAINING_EDITION,
    settings: ForestSettings = CLASSIFIER_FOREST,
) -> DataFrame:
    """Predict the probability of playing in the top division one edition later.

    Scores ``edition`` and the next, after training on all earlier editions. With a 0/1 label, a
    leaf's mean is its fraction of positive examples, so the forest's output is a probability.
    """
    seasons = checkpoint_to_shared_folder(seasons).withColumn(
        "reached_top", F.col(LABEL) == TOP_DIVISION
    )
    train_df = seasons.filter(F.col("fifa_version") < edition).filter(HAS_LABEL)
    scoring_df = seasons.filter(F.col("fifa_version").isin(edition, edition + 1))
    scored = LevelForest.fit(train_df, "reached_top", settings).score(
        scoring_df, "probability"
    )
    prediction_expr = "int(probability >= 0.5) AS prediction"
    return scored.selectExpr(
        *EDITION_KEY, "reached_top", "probability", prediction_expr
    )


def feature_importances(
    seasons: DataFrame,
    edition: int = TRAINING_EDITION,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Compute feature importances for a next-level forest and a current-level forest."""
    spark = seasons.sparkSession
    train_df = checkpoint_to_shared_folder(
        filter_edition(seasons, edition).filter(HAS_LABEL)
    )
    labels = {"next_level": LABEL, "same_level": "league_level"}
    jobs = [
        partial(LevelForest.fit, train_df, label, settings) for label in labels.values()
    ]
    records = [
        {"target": target, "feature": feature, "importance": importance}
        for target, forest in zip(labels, run_concurrently(spark, jobs), strict=True)
        for feature, importance in forest.importances().items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records))
