"""Process the roster change feed. Results do not depend on arrival order or batch boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.scores import potential_flag
from touchline.jobs.ingest import KEYLESS_SCHEMA
from touchline.jobs.scores import ForestStore
from touchline.operators import roster
from touchline.operators.forest import LevelForest
from touchline.operators.templates import assign_templates
from touchline.schema import (
    CURRENT_EDITION,
    EDITION_KEY,
    FOREST_FEATURES,
    PLAYER_TYPES,
    SNAPSHOT_KEY,
    STYLE_RATINGS,
    to_ddl,
)
from touchline.sources.folders import new_run_path
from touchline.sources.store import KeyedTable, StoredTable
from touchline.sources.tables import read_table, stream_table
from touchline.streaming.base import (
    StreamJob,
    add_to_totals,
    deduplicate_stream,
    get_batch_player_ids,
)

RECORD_SCHEMA = to_ddl({"update_id": "bigint", **PLAYER_TYPES})
SCORE_SCHEMA = "update_id bigint, player_id bigint, score double, prediction int"
TEMPLATE_ASSIGNMENT_SCHEMA = """
    player_id bigint, fifa_update int, update_id bigint,
    places array<struct<template_id: bigint, distance: double>>
"""
TEMPLATE_TOTALS_SCHEMA = "template_id bigint, members bigint, cost double"
SNAPSHOT_SCHEMA = "player_id bigint, fifa_version int, fifa_update int"
LEVEL_SCHEMA = f"{SNAPSHOT_SCHEMA}, update_id bigint, league_level int"
LEVEL_CHANGE_SCHEMA = (
    f"{SNAPSHOT_SCHEMA}, old_level int, new_level int, reached_top boolean"
)


class RosterUpsert(StreamJob):
    """Upsert the latest record per player and edition.

    Rows with a missing key are deduplicated and written to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/roster", RECORD_SCHEMA, EDITION_KEY)
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", KEYLESS_SCHEMA, ["update_id"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.upsert(roster.rejected_updates(batch_df).distinct(), batch_id)
        existing_df = self.table.read(
            before=batch_id, among=get_batch_player_ids(batch_df)
        )
        self.table.upsert(
            roster.newer_records(batch_df, existing_df, EDITION_KEY), batch_id
        )


class UpdateScoring(StreamJob):
    """Score and flag each current-edition update once, including stale and late updates.

    The forest model is trained on the first start and reused across restarts.
    """

    forest: LevelForest

    def __init__(self, spark: SparkSession, folder: str, players: DataFrame):
        super().__init__(spark, folder)
        self.table = StoredTable(spark, f"{folder}/scores", SCORE_SCHEMA)
        self.players = players

    def set_up(self) -> None:
        self.forest = ForestStore(self.spark, f"{self.folder}/model").train(
            self.players
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        updates = roster.filter_edition(stream_df, CURRENT_EDITION).filter(
            "player_id IS NOT NULL"
        )
        features = updates.select("update_id", "player_id", *FOREST_FEATURES)
        return deduplicate_stream(features, ["update_id"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        scored_df = self.forest.score(batch_df, "score").withColumn(
            "prediction", potential_flag("score")
        )
        self.table.append(scored_df, batch_id)


class TemplateSizes(StreamJob):
    """Maintain each template's ``members`` and ``cost`` totals as player ratings change.

    ``placements`` stores each player's current template assignments, so that a newer record can
    retract the previous assignments from the totals and add the new ones.
    """

    def __init__(self, spark: SparkSession, folder: str, templates: DataFrame):
        super().__init__(spark, folder)
        self.templates = templates
        self.table = KeyedTable(
            spark, f"{folder}/totals", TEMPLATE_TOTALS_SCHEMA, ["template_id"]
        )
        self.placements = KeyedTable(
            spark, f"{folder}/placements", TEMPLATE_ASSIGNMENT_SCHEMA, ["player_id"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        updates = roster.filter_edition(stream_df, CURRENT_EDITION)
        return updates.select(
            "update_id", *SNAPSHOT_KEY, "player_positions", *STYLE_RATINGS
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        player_ids = get_batch_player_ids(batch_df)
        previous_assignments = self.placements.read(before=batch_id, among=player_ids)
        records = roster.newer_records(batch_df, previous_assignments, ["player_id"])
        # A player has at most one assignment for each position that has templates.
        new_assignments = (
            assign_templates(records, self.templates)
            .groupBy("player_id")
            .agg(F.collect_list(F.struct("template_id", "distance")).alias("places"))
        )
        self.placements.upsert(
            records.join(new_assignments, "player_id", "left"), batch_id
        )

        current_assignments = self.placements.read(among=player_ids)
        additions, retractions = (
            assignments.select(F.inline("places")).selectExpr(
                "template_id", f"{sign}L AS members", f"{sign} * distance AS cost"
            )
            for assignments, sign in (
                (current_assignments, 1),
                (previous_assignments, -1),
            )
        )
        add_to_totals(self.table, additions.unionByName(retractions), batch_id)

    def result(self) -> DataFrame:
        all_templates = self.templates.select("template_id", "position")
        return all_templates.join(self.table.read(), "template_id", "left").fillna(0)


class LevelChanges(StreamJob):
    """Maintain a table of players' league level changes.

    Late rows and corrections can insert, update or delete a change, so ``levels`` stores each
    player's full history and each batch recomputes the changes for the affected players.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, f"{folder}/changes", LEVEL_CHANGE_SCHEMA, SNAPSHOT_KEY
        )
        self.levels = KeyedTable(spark, f"{folder}/levels", LEVEL_SCHEMA, SNAPSHOT_KEY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*self.levels.schema.names)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        player_ids = get_batch_player_ids(batch_df)
        existing_levels = self.levels.read(before=batch_id, among=player_ids)
        self.levels.upsert(
            roster.newer_records(batch_df, existing_levels, SNAPSHOT_KEY), batch_id
        )

        changes = roster.level_changes(self.levels.read(among=player_ids))
        existing_changes = self.table.read(before=batch_id, among=player_ids)
        self.table.upsert(
            changes.join(existing_changes, changes.columns, "left_anti"),
            batch_id,
            delete=existing_changes.join(changes, list(SNAPSHOT_KEY), "left_anti"),
        )


def stream_roster_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream roster updates and return the latest record per player and edition."""
    job = RosterUpsert(spark, new_run_path(spark, "roster-upsert"))
    return roster.pack_style_ratings(
        job.catch_up(stream_table(spark, data_dir, "player_updates"))
    )


def stream_update_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream roster updates, scoring and flagging each with a pre-trained forest model."""
    players = read_table(spark, data_dir, "players")
    job = UpdateScoring(spark, new_run_path(spark, "update-scoring"), players)
    return job.catch_up(stream_table(spark, data_dir, "player_updates"))


def stream_template_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream roster updates and return the member count and cost of each style template."""
    templates = read_table(spark, data_dir, "style_templates")
    job = TemplateSizes(spark, new_run_path(spark, "template-sizes"), templates)
    return job.catch_up(stream_table(spark, data_dir, "player_updates"))


def stream_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream roster updates and return each player's league level changes."""
    job = LevelChanges(spark, new_run_path(spark, "level-changes"))
    return job.catch_up(stream_table(spark, data_dir, "player_updates"))
