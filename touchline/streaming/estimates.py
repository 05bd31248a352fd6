"""Streaming backtest of scout estimates against actual league levels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.scores import (
    cell_counts,
    confusion_cell,
    is_finite,
    metric_columns,
)
from touchline.operators.roster import latest_rows
from touchline.operators.skew import salted_join
from touchline.schema import EDITION_KEY
from touchline.sources.folders import new_run_path
from touchline.sources.store import KeyedTable, StoredTable
from touchline.sources.tables import read_table, stream_table
from touchline.streaming.base import (
    StreamJob,
    add_to_totals,
    deduplicate_stream,
    get_batch_player_ids,
)

MATRIX_SCHEMA = "fifa_version int, tp bigint, fp bigint, fn bigint, tn bigint"
OUTCOME_SCHEMA = "player_id bigint, fifa_version int, next_league_level int"


class RunningBacktest(StreamJob):
    """Maintain a confusion matrix per edition from deduplicated estimates.

    Each player's league level in the next edition is recomputed and stored on every start.
    """

    def __init__(self, spark: SparkSession, folder: str, players: DataFrame):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, f"{folder}/matrix", MATRIX_SCHEMA, ["fifa_version"]
        )
        self.outcomes = StoredTable(
            spark, f"{folder}/outcomes", OUTCOME_SCHEMA, by_player=True
        )
        self.players = players

    def set_up(self) -> None:
        outcomes = latest_rows(self.players).selectExpr(
            "player_id",
            "try_subtract(fifa_version, 1) AS fifa_version",
            "league_level AS next_league_level",
        )
        self.outcomes.replace(outcomes.dropna())

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Add 0.0 to normalize -0.0 to 0.0; the state store would treat them as distinct keys.
        estimates = stream_df.select(
            *EDITION_KEY, (F.col("estimate") + 0.0).alias("estimate")
        )
        return deduplicate_stream(estimates.dropna().filter(is_finite("estimate")))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        outcomes = self.outcomes.read(among=get_batch_player_ids(batch_df))
        labeled_df = salted_join(
            batch_df, outcomes, EDITION_KEY, spread_by=["estimate"]
        )
        evaluated_df = labeled_df.withColumn("cell", confusion_cell())
        add_to_totals(
            self.table,
            evaluated_df.groupBy("fifa_version").agg(*cell_counts()),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.table.read().select("*", *metric_columns("accuracy"))


def stream_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream scout estimates and return the confusion matrix for each edition."""
    players = read_table(spark, data_dir, "players")
    job = RunningBacktest(spark, new_run_path(spark, "running-backtest"), players)
    return job.catch_up(stream_table(spark, data_dir, "scout_estimates"))
