"""Storage for a forest model that is trained once, and incremental scoring of the roster."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.scores import potential_flag
from touchline.operators.cohorts import fill_features, training_set
from touchline.operators.forest import DEFAULT_FOREST, ForestSettings, LevelForest
from touchline.operators.requests import PlayerIds, id_table
from touchline.schema import (
    FOREST_FEATURES,
    PLAYER_TYPES,
    POTENTIAL_PROFILE_COLUMNS,
    SCORING_FILL_VALUES,
    TRAINING_EDITION,
    to_ddl,
)
from touchline.sources import folders
from touchline.sources.store import COMMIT_MARKER, KeyedTable

SCORE_SCHEMA = to_ddl(
    {
        "player_id": "bigint",
        **dict.fromkeys(FOREST_FEATURES, "double"),
        "prediction": "double",
    }
)
PROFILE_COLUMNS = (*POTENTIAL_PROFILE_COLUMNS[2:], "league_level")
CARD_SCHEMA = to_ddl(
    {name: PLAYER_TYPES[name] for name in ("player_id", *PROFILE_COLUMNS)}
)


class ForestStore:
    """A folder that stores one trained forest. Saves without a commit marker are ignored."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def train(
        self,
        players: DataFrame,
        edition: int = TRAINING_EDITION,
        settings: ForestSettings = DEFAULT_FOREST,
    ) -> LevelForest:
        """Return the stored model, training and saving one first if none exists."""
        if self.exists():
            return self.load()
        return self.save(
            LevelForest.fit(training_set(players, edition), settings=settings)
        )

    def exists(self) -> bool:
        """Return whether a committed model exists."""
        return bool(self._saved_paths())

    def save(self, forest: LevelForest) -> LevelForest:
        """Save and return the model. The folder must not already contain one."""
        path = f"{self.folder}/forest-{uuid.uuid4().hex}"
        forest.save(path)
        folders.touch(self.spark, f"{path}/{COMMIT_MARKER}")
        return forest

    def load(self) -> LevelForest:
        """Load the stored model for scoring, without retraining."""
        paths = self._saved_paths()
        if not paths:
            raise FileNotFoundError(f"No forest has been saved in {self.folder}")
        return LevelForest.load(self.spark, paths[0])

    def _saved_paths(self) -> list[str]:
        markers = folders.glob_paths(
            self.spark, f"{self.folder}/forest-*/{COMMIT_MARKER}"
        )
        return [marker.rpartition("/")[0] for marker in markers]


class ScoreStore:
    """Stores player scores along with their input features and the model that produced them.

    ``roster`` is a table with one row per player.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.forests = ForestStore(spark, f"{folder}/model")
        self.scores = KeyedTable(spark, f"{folder}/scores", SCORE_SCHEMA, ["player_id"])
        self.cards = KeyedTable(
            spark, f"{folder}/potential-cards", CARD_SCHEMA, ["player_id"]
        )

    def initialise(self, players: DataFrame, roster: DataFrame) -> None:
        """Train on ``players`` and score the ``roster``, skipping either step if already done."""
        if not self.scores.exists():
            self.cards.replace(roster)
            self.scores.replace(
                self.forests.train(players).score(_prepare_features(roster))
            )

    def refresh(self, roster: DataFrame) -> DataFrame:
        """Score only players who are new or whose features changed, and upsert the results.

        Returns ``player_id, change, old_prediction, prediction`` for the whole roster.
        """
        features = F.struct(*FOREST_FEATURES)
        stored = self.scores.read().select(
            "player_id",
            features.alias("old_features"),
            F.col("prediction").alias("old_prediction"),
        )
        change_type = (
            F.when(F.isnull("old_features"), "new")
            .when(features != F.col("old_features"), "changed")
            .otherwise("same")
        )
        diff_df = (
            _prepare_features(roster)
            .join(stored, "player_id", "left")
            .withColumn("change", change_type)
        )
        diff_df = folders.checkpoint_to_shared_folder(diff_df.drop("old_features"))
        self.scores.upsert(
            self.forests.load().score(diff_df.filter("change != 'same'"))
        )
        self.cards.mirror(roster)
        report = diff_df.join(
            self.scores.read().select("player_id", "prediction"), "player_id"
        )
        return report.select("player_id", "change", "old_prediction", "prediction")

    def look_up(self, ids: PlayerIds) -> DataFrame:
        """Return the ``found`` status, ``score``, potential flag and profile for each id.

        Runs no training or scoring. Small lookups read only the buckets that contain their ids.
        """
        if not self.scores.exists():
            raise FileNotFoundError(f"No scores have been stored in {self.scores.path}")
        requested_ids = folders.checkpoint_to_shared_folder(
            id_table(self.scores.spark, ids)
        )
        scores = self.scores.read(among=requested_ids).selectExpr(
            "player_id", "prediction AS score"
        )
        results = scores.withColumn("prediction", potential_flag("score"))
        results = results.join(self.cards.read(among=requested_ids), "player_id")
        return requested_ids.join(results, "player_id", "left").select(
            "player_id",
            F.isnotnull("score").alias("found"),
            "score",
            "prediction",
            *PROFILE_COLUMNS,
        )


def _prepare_features(roster: DataFrame) -> DataFrame:
    return fill_features(
        roster.select("player_id", *FOREST_FEATURES), SCORING_FILL_VALUES
    )
