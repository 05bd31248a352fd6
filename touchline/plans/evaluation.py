"""Queries that evaluate scout estimates against actual player outcomes."""

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs.forecast import run_backtest
from touchline.operators import evaluation
from touchline.sources.folders import new_run_path
from touchline.sources.tables import read_tables

INPUT_TABLES = ("players", "scout_estimates")


def outcome_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each training-edition estimate with the actual level and its confusion matrix cell."""
    return evaluation.outcome_pairs(*read_tables(spark, data_dir, *INPUT_TABLES))


def backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the potential flag's confusion matrix and metrics, and profile the outcome pairs."""
    return run_backtest(
        *read_tables(spark, data_dir, *INPUT_TABLES), new_run_path(spark, "backtest")
    )


def backtest_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backtest for each position, nationality and age segment."""
    return evaluation.matrix_by_segment(*read_tables(spark, data_dir, *INPUT_TABLES))


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every edition against a baseline that predicts no change in league level."""
    return evaluation.rolling_backtest(*read_tables(spark, data_dir, *INPUT_TABLES))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the estimates' exact ROC AUC for having a league and reaching the top division."""
    return evaluation.estimate_roc_areas(*read_tables(spark, data_dir, *INPUT_TABLES))


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC and precision-recall curves by backtesting every possible threshold."""
    return evaluation.threshold_curve(outcome_pairs(spark, data_dir))


def estimate_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare estimated and actual league levels for each bin of estimates."""
    return evaluation.calibration(outcome_pairs(spark, data_dir))
