"""Jobs to fit, persist, query and incrementally update style clusters."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.positions import position_tags
from touchline.operators.clustering import (
    SEED,
    StyleClusters,
    cluster_centres,
    cluster_peers,
    merge_peers,
    nearest_clusters,
)
from touchline.operators.pools import PLAYERS_PER_CLUSTER, by_position, pool_members
from touchline.operators.requests import PlayerIds, id_table
from touchline.operators.similarity import with_cards
from touchline.operators.sizes import measured
from touchline.operators.skew import lookup_join
from touchline.schema import PLAYER_TYPES, SIMILAR_CARD, to_ddl
from touchline.session import run_concurrently
from touchline.sources.folders import checkpoint_to_shared_folder, checkpointed_with
from touchline.sources.reports import write_reports
from touchline.sources.store import KeyedTable, StoredTable

ASSIGNMENT_KEY = ["player_id", "position"]
ASSIGNMENT_SCHEMA = """
    position string, player_id bigint, short_name string, k int, cluster int, vector array<int>
"""
CENTRE_SCHEMA = "position string, cluster int, k int, centre array<double>"

CARD_SCHEMA = to_ddl({name: PLAYER_TYPES[name] for name in SIMILAR_CARD})

# Position pools are hashed into this many buckets, each written as soon as it is fitted.
POOL_GROUPS = 3


def find_similar_players(
    roster: DataFrame, ids: PlayerIds, reports_path: str
) -> DataFrame:
    """Return the profiles of players who share a style cluster with a target in any position.

    ``roster`` must have one row per player. Only position pools containing a target are clustered.
    IDs missing from the roster are written to the ``unknown_ids`` report.
    """
    spark = roster.sparkSession
    known = roster.select("player_id", "player_positions", F.lit(True).alias("known"))
    targets = checkpoint_to_shared_folder(
        id_table(spark, ids).join(known, "player_id", "left")
    )
    unknown_ids = targets.filter("known IS NULL").select("player_id")
    write_reports(spark, reports_path, {"unknown_ids": unknown_ids})

    pools = by_position(targets).select("position").distinct()
    members = checkpoint_to_shared_folder(
        lookup_join(pool_members(roster), pools, ["position"], "left_semi")
    )
    assignments = StyleClusters.fit(members).assignments()
    return _get_peer_cards(
        checkpoint_to_shared_folder(assignments.drop("vector")), targets, roster
    )


class ClusterStore:
    """Persisted cluster ``assignments``, ``centres`` and player profiles (``cards``).

    Methods that take a ``roster`` expect one row per player.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.assignments = KeyedTable(
            spark, f"{path}/assignments", ASSIGNMENT_SCHEMA, ASSIGNMENT_KEY
        )
        self.centres = StoredTable(spark, f"{path}/centres", CENTRE_SCHEMA)
        self.cards = KeyedTable(
            spark, f"{path}/similar-cards", CARD_SCHEMA, ["player_id"]
        )

    def fit(
        self,
        roster: DataFrame,
        cluster_size: int = PLAYERS_PER_CLUSTER,
        seed: int = SEED,
        num_buckets: int = POOL_GROUPS,
    ) -> None:
        """Cluster and persist the position pools not yet stored, resuming any interrupted run.

        Pools are fitted concurrently in ``num_buckets`` buckets, each committed atomically. Resume
        with the same roster and parameters; if the roster changed, use ``refresh`` or a new store.
        """
        unfitted = self._pools_not_in(pool_members(roster), self.assignments)
        bucket = F.pmod(F.xxhash64("position"), F.lit(num_buckets))
        setup_tasks = [partial(checkpointed_with, unfitted, F.collect_set(bucket))]
        if not self.cards.exists():
            setup_tasks.append(partial(self.cards.replace, roster))
        members, (pending_buckets,) = run_concurrently(self.spark, setup_tasks)[0]
        if not pending_buckets and not self.assignments.exists():
            self.assignments.append(self.assignments.read())
        names = self.cards.read().select("player_id", "short_name")

        def fit_bucket(version: int, bucket_id: int) -> None:
            model = StyleClusters.fit(
                members.filter(bucket == bucket_id), cluster_size, seed
            )
            self.assignments.append(
                model.assignments().join(names, "player_id"), version
            )

        task_args = enumerate(
            sorted(pending_buckets), start=self.assignments.next_version()
        )
        run_concurrently(self.spark, [partial(fit_bucket, *args) for args in task_args])

    def look_up(self, ids: PlayerIds) -> DataFrame:
        """Return ``target_id``, ``status`` and peer profiles using only the stored tables.

        A target that is not 'ok' gets one row with null profile columns and the status
        'unknown_player' or 'no_position'. A pool added after fitting is treated as one cluster.
        """
        self._require_fit()
        targets = checkpoint_to_shared_folder(id_table(self.spark, ids))
        tag_count = F.size(position_tags()).alias("tags")
        known = self.cards.read(among=targets).select("player_id", tag_count)
        invalid_targets = targets.join(known, "player_id", "left").filter(
            "nvl(tags, 0) = 0"
        )
        status = "IF(tags IS NULL, 'unknown_player', 'no_position') AS status"

        assignments = self.assignments.read().fillna({"cluster": 0})
        peers = _get_peer_cards(assignments, targets, self.cards.read())
        ok_rows = peers.select("target_id", F.lit("ok").alias("status"), *SIMILAR_CARD)
        error_rows = invalid_targets.selectExpr("player_id AS target_id", status)
        return ok_rows.unionByName(error_rows, allowMissingColumns=True)

    def similar_players(self, roster: DataFrame, ids: PlayerIds) -> DataFrame:
        """Return peer profiles like ``find_similar_players``, using the stored clusters."""
        return _get_peer_cards(self._fitted(), id_table(self.spark, ids), roster)

    def refresh(self, roster: DataFrame) -> DataFrame:
        """Sync the assignments with an updated roster without refitting.

        Players who are new to a pool or whose ratings changed are assigned to its nearest stored
        centre, or a null cluster if the pool was never fitted. Players who left a pool are removed.
        Returns ``position, player_id, change, old_cluster, cluster`` for the whole roster.
        """
        self._store_centres()
        stored = self.assignments.read().selectExpr(
            *ASSIGNMENT_KEY, "vector AS old_vector", "cluster AS old_cluster"
        )
        change_type = (
            F.when(F.isnull("vector"), "left")
            .when(F.isnull("old_vector"), "new")
            .when(F.col("vector") != F.col("old_vector"), "changed")
            .otherwise("same")
        )
        diff = checkpoint_to_shared_folder(
            pool_members(roster)
            .join(stored, ASSIGNMENT_KEY, "full")
            .withColumn("change", change_type)
            .withColumn("vector", F.expr("IF(change = 'same', NULL, vector)"))
            .drop("old_vector")
        )
        updates = self._place(diff.filter("change IN ('new', 'changed')"))
        self.assignments.upsert(
            updates.join(roster.select("player_id", "short_name"), "player_id"),
            delete=diff.filter("change = 'left'"),
        )
        self.cards.mirror(roster)
        report = diff.join(self.assignments.read(), ASSIGNMENT_KEY)
        return report.select(
            "position", "player_id", "change", "old_cluster", "cluster"
        )

    def _require_fit(self) -> None:
        if not self.assignments.exists():
            raise FileNotFoundError(
                f"No clusters have been stored in {self.assignments.path}"
            )

    def _fitted(self) -> DataFrame:
        self._require_fit()
        return self.assignments.read().filter("cluster IS NOT NULL")

    def _store_centres(self) -> None:
        """Persist centres for pools that have none. Must run before their assignments change."""
        fitted = self._fitted().withColumn("weight", F.lit(1))
        pending = self._pools_not_in(fitted, self.centres)
        if not pending.isEmpty():
            self.centres.append(cluster_centres(pending, carry=["k"]))

    def _place(self, members: DataFrame) -> DataFrame:
        centres = self.centres.read()
        nearest = nearest_clusters(
            members.withColumnRenamed("player_id", "id"), centres
        )
        joined = members.join(
            nearest.withColumnRenamed("id", "player_id"), ASSIGNMENT_KEY, "left"
        )
        k_by_position = centres.filter("cluster = 0").select("position", "k")
        return lookup_join(joined, k_by_position, ["position"], "left")

    @staticmethod
    def _pools_not_in(df: DataFrame, table: StoredTable) -> DataFrame:
        if not table.exists():
            return df
        stored_positions = measured(table.read().select("position").distinct())
        return lookup_join(df, stored_positions, ["position"], "left_anti")


def _get_peer_cards(
    assignments: DataFrame, targets: DataFrame, roster: DataFrame
) -> DataFrame:
    peers = merge_peers(cluster_peers(assignments, targets))
    return with_cards(peers.select("target_id", "player_id"), roster)
