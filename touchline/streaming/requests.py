"""Streaming jobs that deduplicate, respond to and count user requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.scores import potential_flag
from touchline.jobs.clusters import ClusterStore
from touchline.operators.cohorts import players_in
from touchline.operators.requests import requests_for_route
from touchline.operators.roster import current_roster, filter_edition
from touchline.operators.skew import salted_join
from touchline.schema import CURRENT_EDITION, POTENTIAL_ROUTE, ROUTES, SIMILARITY_ROUTE
from touchline.sources.folders import checkpoint_to_shared_folder, new_run_path
from touchline.sources.store import KeyedTable, StoredTable
from touchline.sources.tables import read_table, read_tables, stream_table
from touchline.streaming.base import (
    StreamJob,
    add_to_totals,
    deduplicate_stream,
    get_batch_player_ids,
)

SECONDS_PER_DAY = 86_400
PROFILE_SCHEMA = """
    player_id bigint, found boolean, prediction int,
    short_name string, overall int, club_name string
"""
PEERS_SCHEMA = "request_id bigint, player_id bigint, peer_ids array<bigint>"
MEMBERS_SCHEMA = "player_id bigint, position string, member_ids array<bigint>"
CLUSTER_ASSIGNMENT_SCHEMA = "player_id bigint, position string, first_member bigint"
COUNTS_SCHEMA = """
    request_day date, route string, request_count bigint, missed_count bigint, player_count bigint
"""


class PotentialAnswers(StreamJob):
    """Respond to each potential lookup with the player's flag, or ``found`` false if unmatched.

    Player profiles are recomputed and stored in ``cards`` on every start. A player with multiple
    estimates is flagged if any estimate is flagged.
    """

    def __init__(
        self, spark: SparkSession, folder: str, players: DataFrame, estimates: DataFrame
    ):
        super().__init__(spark, folder)
        self.table = StoredTable(
            spark, f"{folder}/answers", f"request_id bigint, {PROFILE_SCHEMA}"
        )
        self.cards = StoredTable(
            spark, f"{folder}/cards", PROFILE_SCHEMA, by_player=True
        )
        self.players, self.estimates = players, estimates

    def set_up(self) -> None:
        flags = (
            filter_edition(self.estimates, CURRENT_EDITION)
            .groupBy("player_id")
            .agg(
                F.max(potential_flag("estimate")).alias("prediction"),
                F.lit(True).alias("found"),
            )
        )
        self.cards.replace(current_roster(self.players).join(flags, "player_id"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            requests_for_route(stream_df, POTENTIAL_ROUTE), ["request_id"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        profiles = self.cards.read(among=get_batch_player_ids(batch_df))
        responses = salted_join(
            batch_df, profiles, ["player_id"], "left", spread_by=["request_id"]
        )
        self.table.append(responses.fillna({"found": False}), batch_id)


class SimilarityAnswers(StreamJob):
    """Respond to each similarity request with the IDs of the player's cluster peers.

    Clusters are fitted on the first start and reused across restarts. ``members`` stores one row
    per cluster, keyed by its lowest player ID, and ``homes`` maps each player to those keys, so a
    batch reads only the clusters it needs.
    """

    def __init__(self, spark: SparkSession, folder: str, players: DataFrame):
        super().__init__(spark, folder)
        self.table = StoredTable(spark, f"{folder}/answers", PEERS_SCHEMA)
        self.clusters = ClusterStore(spark, f"{folder}/clusters")
        self.members = StoredTable(
            spark, f"{folder}/members", MEMBERS_SCHEMA, by_player=True
        )
        self.homes = StoredTable(
            spark, f"{folder}/homes", CLUSTER_ASSIGNMENT_SCHEMA, by_player=True
        )
        self.players = players

    def set_up(self) -> None:
        if self.homes.exists():
            return
        self.clusters.fit(current_roster(self.players))
        clusters = self.clusters.assignments.read().groupBy("position", "cluster")
        member_ids = F.collect_list("player_id").alias("member_ids")
        self.members.replace(
            clusters.agg(F.min("player_id").alias("player_id"), member_ids)
        )
        members = self.members.read().withColumnRenamed("player_id", "first_member")
        self.homes.replace(members.withColumn("player_id", F.explode("member_ids")))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            requests_for_route(stream_df, SIMILARITY_ROUTE), ["request_id"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        assignments = checkpoint_to_shared_folder(
            self.homes.read(among=get_batch_player_ids(batch_df))
        )
        members = self.members.read(
            among=assignments.selectExpr("first_member AS player_id")
        )
        clusters = members.withColumnRenamed("player_id", "first_member")
        peer_ids = F.sort_array(
            F.array_distinct(F.flatten(F.collect_list("member_ids")))
        )
        peers = (
            salted_join(
                assignments,
                clusters,
                ["first_member", "position"],
                spread_by=["player_id"],
            )
            .groupBy("player_id")
            .agg(peer_ids.alias("peer_ids"))
        )
        responses = salted_join(
            batch_df, peers, ["player_id"], "left", spread_by=["request_id"]
        )
        responses = responses.withColumn("peer_ids", F.coalesce("peer_ids", F.array()))
        self.table.append(responses, batch_id)


class RequestCounts(StreamJob):
    """Count requests, misses and distinct players per UTC day and route.

    A miss is a request that matches no player in the current edition.
    """

    def __init__(self, spark: SparkSession, folder: str, players: DataFrame):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, f"{folder}/counts", COUNTS_SCHEMA, ["request_day", "route"]
        )
        self.current_players = players_in(players, CURRENT_EDITION)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        day_expr = f"date_from_unix_date(int(floor(unix_seconds(requested_at) / {SECONDS_PER_DAY})))"
        requests = stream_df.filter(F.col("route").isin(*ROUTES))
        # Emit an extra row with a null request ID for each request. Deduplication leaves one per
        # day, route and player, so all counts, even distinct players, are additive across batches.
        events = requests.selectExpr(
            f"{day_expr} AS request_day",
            "route",
            "player_id",
            "explode(array(request_id, NULL)) AS request_id",
        )
        return deduplicate_stream(events)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_by_player = batch_df.groupBy(*self.table.keys, "player_id").agg(
            F.count("request_id").alias("request_count"),
            F.expr(
                "count_if(request_id IS NULL AND player_id IS NOT NULL) AS player_count"
            ),
        )
        known_players = self.current_players.join(
            get_batch_player_ids(batch_df), "player_id", "left_semi"
        )
        deltas = (
            counts_by_player.join(
                known_players.withColumn("known", F.lit(True)), "player_id", "left"
            )
            .withColumn("missed_count", F.expr("IF(known, 0, request_count)"))
            .drop("player_id", "known")
        )
        add_to_totals(self.table, deltas, batch_id)


def stream_potential_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream requests and return one response per potential lookup, based on scout estimates."""
    players, estimates = read_tables(spark, data_dir, "players", "scout_estimates")
    job = PotentialAnswers(
        spark, new_run_path(spark, "potential-answers"), players, estimates
    )
    return job.catch_up(stream_table(spark, data_dir, "scout_requests"))


def stream_similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream requests and return one response per similarity request, using pre-fitted clusters."""
    players = read_table(spark, data_dir, "players")
    job = SimilarityAnswers(spark, new_run_path(spark, "similarity-answers"), players)
    return job.catch_up(stream_table(spark, data_dir, "scout_requests"))


def stream_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream requests and return daily request, miss and distinct player counts per route."""
    players = read_table(spark, data_dir, "players")
    job = RequestCounts(spark, new_run_path(spark, "request-counts"), players)
    return job.catch_up(stream_table(spark, data_dir, "scout_requests"))
