"""K-means for all position pools at once, where the number of clusters grows with the pool.

With a cluster for every ten players, plain k-means takes quadratic time and its centres do not fit
on one machine. So each pool is partitioned into cells of similar styles (see ``cells``), the pool's
clusters are allocated across its cells, and each cell is clustered independently, in linear time.
From that initialisation, players are reassigned to the nearest centre in their whole pool and the
centres are recomputed (see ``blocks``), until convergence or for at most ``ITERATIONS``. The result
depends on the data and the seed, not on how the data are partitioned.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.functions.kmeans import kmeans, refine_lloyd, refine_hartigan
from touchline.functions.vectors import as_lists, as_matrix
from touchline.operators.blocks import (
    NO_CLUSTER,
    block_count,
    nearest_in_blocks,
    settle_in_blocks,
)
from touchline.operators.cells import CellIndex
from touchline.operators.pools import (
    PLAYERS_PER_CLUSTER,
    deduplicate_styles,
    expand_styles_to_players,
)
from touchline.operators.sizes import measured
from touchline.operators.skew import (
    hot_keys,
    lookup_join,
    max_rows_per_tile_side,
    tiled_join,
)
from touchline.schema import STYLE_RATINGS
from touchline.session import get_parallelism
from touchline.sources.folders import checkpoint_to_shared_folder

ITERATIONS = 20
SEED = 1

STYLE_COLUMNS = ["position", "id", "vector", "weight"]
LABEL_SCHEMA = "pool_size bigint, block int, blocks int, clusters array<int>"
SUM_COLUMNS = [f"sum_{rating}" for rating in STYLE_RATINGS]


@dataclass(frozen=True)
class StyleClusters:
    """A fitted clustering: the pools' ``members`` and their distinct ``styles`` with clusters."""

    members: DataFrame
    styles: DataFrame

    @classmethod
    def fit(
        cls,
        members: DataFrame,
        cluster_size: int = PLAYERS_PER_CLUSTER,
        seed: int = SEED,
    ) -> Self:
        """Split each pool of n ``members`` into k = max(n // cluster_size, 1) clusters.

        Cluster ids are consecutive from 0. Players with identical ratings share a cluster, so a
        pool with few distinct styles gets fewer than k. ``assignments`` reads ``members`` again.
        """
        return cls(members, measured(_cluster_styles(members, [cluster_size], seed)))

    def assignments(self) -> DataFrame:
        """``position, player_id, vector, k, cluster`` for every member."""
        players = expand_styles_to_players(self.styles, self.members)
        return players.select("position", "player_id", "vector", "k", "cluster")

    def centroids(self) -> DataFrame:
        """Return each cluster's ``centre`` and the number of pool ``members`` nearest to it."""
        centres = checkpoint_to_shared_folder(
            cluster_centres(self.styles, carry=["pool_size"])
        )
        nearest = nearest_clusters(self.styles, centres)
        weights = self.styles.select("id", "position", "weight")
        member_counts = (
            nearest.join(weights, ["id", "position"])
            .groupBy("position", "cluster")
            .agg(F.sum("weight").alias("members"))
        )
        return (
            centres.join(member_counts, ["position", "cluster"], "left")
            .fillna({"members": 0})
            .select("position", "cluster", "pool_size", "members", "centre")
        )


def cluster_centres(points: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Compute ``centre``, the weighted mean ``vector``, per ``position`` and ``cluster``."""
    centre = F.expr(
        f"transform(array({', '.join(SUM_COLUMNS)}), total -> total / weight)"
    )
    group_keys = ["position", "cluster", *carry]
    return _sum_ratings(points, group_keys).select(*group_keys, centre.alias("centre"))


def nearest_clusters(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Return the exact nearest centre of each point as ``position, id, cluster``.

    Points whose pool has no centres are omitted.
    """
    return nearest_in_blocks(points.select("position", "id", "vector"), centres)


def cluster_peers(
    assignments: DataFrame, targets: DataFrame, group: str = "cluster"
) -> DataFrame:
    """Return ``position, target_id, player_id`` for everyone in a target's group, itself included.

    ``targets`` holds distinct ``player_id`` values. ``assignments`` is read several times.
    """
    join_keys = [group, "position"]
    members = assignments.select(*join_keys, "player_id")
    target_members = members.join(targets, "player_id", "left_semi")
    target_members = measured(
        target_members.withColumnRenamed("player_id", "target_id")
    )
    if (
        hot_keys(
            target_members,
            join_keys,
            max_rows_per_tile_side(target_members.sparkSession),
        )
        is None
    ):
        peers = lookup_join(members, target_members, join_keys)
    else:
        peers = tiled_join(target_members, members, join_keys)
    return peers.select("position", "target_id", "player_id")


def merge_peers(peers: DataFrame) -> DataFrame:
    """Merge a target's peers across positions; ``shared_groups`` counts their groups in common."""
    shared_groups = F.count("*").cast("int").alias("shared_groups")
    return peers.groupBy("target_id", "player_id").agg(shared_groups)


def clustering_costs(
    members: DataFrame, cluster_sizes: Sequence[int], seed: int = SEED
) -> DataFrame:
    """Cluster each pool at several cluster sizes in one pass, and compute each k-means cost.

    ``cost`` is the sum of squared distances from players to their cluster mean, and ``total_cost``
    is the sum of squared distances to the pool mean.
    """
    pool_keys = ["position", "cluster_size", "pool_size", "k"]
    sum_of_squares = F.expr(
        "sum(weight * aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
    )
    styles = _cluster_styles(members, cluster_sizes, seed)
    cluster_sums = _sum_ratings(
        styles, [*pool_keys, "cluster"], sum_of_squares.alias("squares")
    )
    squared_error = F.expr(
        f"squares - ({' + '.join(f'{s} * {s}' for s in SUM_COLUMNS)}) / weight"
    )
    sum_exprs = [
        F.expr(f"sum({name}) AS {name}")
        for name in ("cost", "weight", "squares", *SUM_COLUMNS)
    ]
    return (
        cluster_sums.withColumn("cost", squared_error)
        .groupBy(*pool_keys)
        .agg(*sum_exprs)
        .select(*pool_keys, squared_error.alias("total_cost"), "cost")
    )


def _sum_ratings(
    styles: DataFrame, group_keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    sum_exprs = [
        F.expr(f"sum(double(weight) * get(vector, {i})) AS {s}")
        for i, s in enumerate(SUM_COLUMNS)
    ]
    return styles.groupBy(*group_keys).agg(
        *sum_exprs, *extra_aggs, F.sum("weight").alias("weight")
    )


def _cluster_styles(
    members: DataFrame, cluster_sizes: Sequence[int], seed: int
) -> DataFrame:
    spark = members.sparkSession
    if min(cluster_sizes) < 1:
        raise ValueError("A cluster size must be at least 1.")
    index = CellIndex.build(deduplicate_styles(members))
    styles = index.points
    num_partitions = get_parallelism(spark, index.cell_count)

    def fit_cell(styles: pa.Table, quotas: pa.Table) -> pa.Table:
        styles = styles.select(STYLE_COLUMNS).sort_by("id")
        return _assign_cluster_labels(styles, quotas.sort_by("trial").to_pylist(), seed)

    quotas = _allocate_cluster_quotas(styles, cluster_sizes).withColumnRenamed(
        "cell", "quota_cell"
    )
    schema = StructType(
        [*styles.select(*STYLE_COLUMNS).schema, *StructType.fromDDL(LABEL_SCHEMA)]
    )
    fitted = (
        styles.repartition(num_partitions, "cell")
        .groupBy("cell")
        .cogroup(quotas.repartition(num_partitions, "quota_cell").groupBy("quota_cell"))
        .applyInArrow(fit_cell, schema)
    )
    # Each cell is already refined locally, so assignments can only change if a pool has several cells.
    refined = settle_in_blocks(fitted, ITERATIONS) if index.levels else fitted
    return (
        refined.select("*", F.posexplode("clusters").alias("trial", "cluster"))
        .withColumn("cluster_size", F.get(F.lit(list(cluster_sizes)), "trial"))
        .withColumn("k", _cluster_count().cast("int"))
        .select(*STYLE_COLUMNS, "cluster_size", "pool_size", "k", "cluster")
    )


def _cluster_count() -> Column:
    return F.expr("greatest(pool_size DIV cluster_size, 1)")


def _allocate_cluster_quotas(
    styles: DataFrame, cluster_sizes: Sequence[int]
) -> DataFrame:
    """Allocate one cluster per cell, and the rest of the pool's k in proportion to style counts.

    Ranges of consecutive cells form the pool's blocks. The window functions process one row per
    cell, which is thousands of times fewer rows than there are players.
    """
    pool_window = Window.partitionBy("position", "trial")
    running_window = pool_window.orderBy("cell").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cells = (
        styles.groupBy("position", "cell")
        .agg(F.count("*").alias("styles"), F.sum("weight").alias("players"))
        .select(
            "*", F.posexplode(F.lit(list(cluster_sizes))).alias("trial", "cluster_size")
        )
        .withColumns(
            {
                "pool_size": F.sum("players").over(pool_window),
                "pool_styles": F.sum("styles").over(pool_window),
                "pool_cells": F.count("*").over(pool_window),
                "styles_so_far": F.sum("styles").over(running_window),
            }
        )
    )
    k = _cluster_count()
    remaining_clusters = F.greatest(k - F.col("pool_cells"), F.lit(0))
    allocated_before = F.floor(
        remaining_clusters * F.expr("(styles_so_far - styles) / pool_styles")
    )
    allocated_after = F.floor(
        remaining_clusters * F.expr("styles_so_far / pool_styles")
    )
    quota = F.least(1 + allocated_after - allocated_before, "styles")
    first_cluster = F.sum("quota").over(running_window) - F.col("quota")
    num_blocks = block_count(styles.sparkSession, F.col("pool_styles"))
    block_id = F.expr("int((styles_so_far - styles) * blocks DIV pool_styles)")
    return cells.withColumns({"k": k, "quota": quota, "blocks": num_blocks}).select(
        *("cell", "trial", "pool_size", "k", "quota", "blocks"),
        block_id.alias("block"),
        first_cluster.alias("first_cluster"),
    )


def _assign_cluster_labels(styles: pa.Table, quotas: list[dict], seed: int) -> pa.Table:
    """Add a ``clusters`` column to a cell's styles, with one label per quota.

    If a pool has more cells than clusters, styles in the surplus cells get ``NO_CLUSTER`` and are
    assigned to their nearest centres during pool-wide refinement.
    """
    points = as_matrix(styles["vector"])
    weights = styles["weight"].to_numpy().astype(float)
    clusters = np.empty((len(points), len(quotas)), np.int32)
    for trial, quota in enumerate(quotas):
        labels, _ = kmeans(points, weights, quota["quota"], seed, ITERATIONS)
        labels = refine_hartigan(points, weights, labels, ITERATIONS)
        labels = quota["first_cluster"] + refine_lloyd(
            points, weights, labels, ITERATIONS
        )
        clusters[:, trial] = np.where(labels < quota["k"], labels, NO_CLUSTER)
    for name, dtype in (
        ("pool_size", np.int64),
        ("block", np.int32),
        ("blocks", np.int32),
    ):
        styles = styles.append_column(
            name, pa.array(np.full(len(styles), quotas[0][name], dtype))
        )
    return styles.append_column("clusters", as_lists(clusters))
