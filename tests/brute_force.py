"""Brute-force NumPy references for validating the distributed style computations."""

from collections import defaultdict
from typing import NamedTuple

import numpy as np

from tests.builders import make_player, style
from tests.comparing import rows, run_sql
from touchline.plans.ingest_sql import MERGED_ROSTER
from touchline.plans.sql_fragments import POOL_MEMBERS, POSITIONS, VECTOR

POOLS_SQL = f"SELECT position, player_id, {VECTOR} FROM {POOL_MEMBERS}"
POOLS_AFTER_UPDATES_SQL = f"""
SELECT unnest({POSITIONS}), player_id, [coalesce(rating, 0)::DOUBLE FOR rating IN style_ratings]
FROM ({MERGED_ROSTER}) WHERE fifa_version = 23
"""


class Pool(NamedTuple):
    ids: list[int]
    points: np.ndarray


def read_pools(data_dir, sql=POOLS_SQL):
    """Return the player ids and style vectors for each position, in ascending id order."""
    members = defaultdict(dict)
    for position, player_id, vector in rows(run_sql(data_dir, sql)):
        members[position][player_id] = vector
    return {
        tag: Pool(list(pool), np.array(list(pool.values())))
        for tag, pool in members.items()
    }


def generate_random_players(count, tags, stddev, dimensions, seed=0, first_id=0):
    """Generate players whose first ``dimensions`` ratings are normally distributed around 50."""
    ratings = (
        np.random.default_rng(seed).normal(50, stddev, (count, dimensions)).astype(int)
    )
    return [
        make_player(first_id + i, tags=tags[i % len(tags)], **style(*values))
        for i, values in enumerate(ratings.tolist())
    ]


def distances(left, right):
    return np.array([np.square(right - point).sum(1) for point in left])


def run_lloyd(points, centroids, iterations=20):
    centroids = centroids.copy()
    for _ in range(iterations):
        labels = distances(points, centroids).argmin(1)
        for label in np.unique(labels):
            centroids[label] = points[labels == label].sum(0) / (labels == label).sum()
    return labels, centroids


def kmeans_cost(points, labels):
    clusters = (points[labels == label] for label in np.unique(labels))
    return sum(np.square(cluster - cluster.mean(0)).sum() for cluster in clusters)


def reference_kmeans_cost(pools, cluster_size=10):
    """Return the total k-means cost over whole pools, initialized from each pool's lowest ids."""
    total = 0
    for _, points in pools.values():
        labels, _ = run_lloyd(points, points[: max(len(points) // cluster_size, 1)])
        total += kmeans_cost(points, labels)
    return total


def within_pool_distances(pools):
    """Return each player's squared distance to every other player who shares a position."""
    distances_by_player = defaultdict(dict)
    for ids, points in pools.values():
        for player_id, row in zip(ids, distances(points, points).tolist(), strict=True):
            distances_by_player[player_id].update(zip(ids, row, strict=True))
            del distances_by_player[player_id][player_id]
    return distances_by_player


def find_nearest_players(pools, count=20):
    """Return the nearest neighbors as sorted (target id, rank, distance, neighbor id) rows."""
    ranked = []
    for target_id, candidates in within_pool_distances(pools).items():
        nearest = sorted(
            (distance, player_id) for player_id, distance in candidates.items()
        )[:count]
        ranked += [
            (target_id, rank, *neighbor) for rank, neighbor in enumerate(nearest, 1)
        ]
    return sorted(ranked)
