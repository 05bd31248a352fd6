"""Yearly model promotion: a candidate is served only if it beats the incumbent on a holdout set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.scores import potential_flag, rmse
from touchline.jobs.scores import ForestStore
from touchline.operators.forecasting import LABEL, HAS_LABEL, is_held_out
from touchline.operators.forest import LevelForest
from touchline.operators.roster import filter_edition
from touchline.schema import EDITION_KEY, TRAINING_EDITION
from touchline.sources.folders import checkpoint_to_shared_folder
from touchline.sources.store import KeyedTable, StoredTable

DECISION_SCHEMA = """
    incumbent_edition int, candidate_edition int, incumbent_rmse double, candidate_rmse double,
    serving string
"""
FLAG_SCHEMA = "player_id bigint, score double, prediction int"


class ForestRegistry:
    """Append-only registry of next-level forest models, versioned by training edition.

    ``serving`` lists the promoted models, of which the latest is active. ``decisions`` records
    every model comparison, and ``flags`` holds the active model's scores for the latest edition.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.serving = StoredTable(spark, f"{folder}/serving", "edition int")
        self.decisions = StoredTable(spark, f"{folder}/decisions", DECISION_SCHEMA)
        self.flags = KeyedTable(spark, f"{folder}/flags", FLAG_SCHEMA, ["player_id"])

    def forests(self, edition: int) -> ForestStore:
        """Return the store for the model trained on ``edition``."""
        return ForestStore(self.spark, f"{self.folder}/forests/{edition}")

    def retrain(self, seasons: DataFrame, edition: int = TRAINING_EDITION) -> DataFrame:
        """Train a candidate on ``edition``, serve the better model, and flag the next edition.

        ``seasons`` comes from ``cohorts.labelled_seasons``. An empty registry is seeded with a
        model for the previous edition. A model with no training rows predicts null and loses, and
        a tie keeps the incumbent. A rerun compares the same two models. Returns both models' scores
        for the holdout set and the next edition, with the ``serving`` model's flag.
        """
        seasons = checkpoint_to_shared_folder(seasons)
        if not self.serving.exists():
            self._serve(edition - 1, since=edition - 1)
        incumbent_edition = (
            self.serving.read(before=edition).agg(F.max("edition")).first()[0]
        )
        editions_by_role = {"incumbent": incumbent_edition, "candidate": edition}

        version = F.col("fifa_version")
        is_test_row = (version == edition) & is_held_out() & F.expr(HAS_LABEL)
        scored = seasons.filter(is_test_row | (version == edition + 1))
        for role, training_edition in editions_by_role.items():
            scored = self._score(scored, f"{role}_score", seasons, training_edition)
        scored = checkpoint_to_shared_folder(scored)
        rmse_exprs = (rmse(f"{role}_score", LABEL) for role in editions_by_role)
        old_rmse, new_rmse = scored.filter(is_test_row).agg(*rmse_exprs).first()
        winner = (
            "candidate"
            if new_rmse is not None and (old_rmse is None or new_rmse < old_rmse)
            else "incumbent"
        )

        decision = [(*editions_by_role.values(), old_rmse, new_rmse, winner)]
        self.decisions.append(
            self.spark.createDataFrame(decision, DECISION_SCHEMA), edition
        )
        if winner == "candidate":
            self._serve(edition, since=edition)
        flagged = scored.withColumns(
            {"serving": F.lit(winner), "score": F.col(f"{winner}_score")}
        )
        flagged = flagged.withColumn("prediction", potential_flag("score"))
        self.flags.replace(filter_edition(flagged, edition + 1))
        return flagged.select(
            *EDITION_KEY,
            LABEL,
            "incumbent_score",
            "candidate_score",
            "serving",
            "prediction",
        )

    def _serve(self, edition: int, since: int) -> None:
        self.serving.append(
            self.spark.range(1).select(F.lit(edition).alias("edition")), since
        )

    def _score(
        self, df: DataFrame, output_col: str, seasons: DataFrame, edition: int
    ) -> DataFrame:
        store = self.forests(edition)
        if store.exists():
            return store.load().score(df, output_col)
        train_df = (
            filter_edition(seasons, edition).filter(HAS_LABEL).filter(~is_held_out())
        )
        if train_df.isEmpty():
            return df.withColumn(output_col, F.lit(None).cast("double"))
        return store.save(LevelForest.fit(train_df, LABEL)).score(df, output_col)
