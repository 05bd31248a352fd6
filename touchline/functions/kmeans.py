"""K-means for the few thousand weighted points of one cell, as run inside a task."""

import numpy as np

from touchline.functions.vectors import (
    nearest_centres,
    relative_distances,
    squared_norms,
    sums_by_label,
)

SEEDING_TRIALS = 4
CLUSTERS_PER_BATCH = 32
# A transfer has to save at least this share of the point's cost, which outweighs rounding.
MIN_COST_REDUCTION = 1e-3


def kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Labels and centres of exactly ``k`` non-empty clusters of at least ``k`` weighted points."""
    origin = np.median(points, axis=0)
    centred = (points - origin).astype("f4")
    weighted = centred * weights[:, None]
    centres = centred[
        _init_kmeans_plus_plus(centred, weights, k, np.random.default_rng(seed))
    ]
    labels = None
    for _ in range(iterations):
        earlier = labels
        labels = relative_distances(centred, centres.astype("f4")).argmin(1)
        _refill_empty_clusters(labels, centred, centres)
        if np.array_equal(labels, earlier):
            break
        centres = (
            sums_by_label(weighted, labels, k)
            / np.bincount(labels, weights, k)[:, None]
        )
    return labels, centres + origin


def refine_hartigan(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray, iterations: int
) -> np.ndarray:
    """Improve ``labels`` by Hartigan's rule: move a point wherever that lowers the total cost.

    In a small cluster a point draws the centre so close that ``kmeans`` never lets it go. This
    rule allows for both centres shifting. No cluster becomes empty.
    """
    centred = points - np.median(points, axis=0)
    columns = np.c_[
        -2 * centred, np.ones(len(points)), squared_norms(centred)
    ].T.astype("f4")
    labels, changed = labels.copy(), np.arange(labels.max() + 1)
    # What each point costs, per unit of weight, in every other cluster and in its own.
    to_join = np.empty((len(changed), len(points)), "f4")
    to_stay = np.empty(len(points))
    for _ in range(iterations):
        for start in range(0, len(changed), CLUSTERS_PER_BATCH):
            clusters = changed[start : start + CLUSTERS_PER_BATCH]
            inside = np.flatnonzero(np.isin(labels, clusters))
            slot = np.searchsorted(clusters, labels[inside])
            weight = weights[inside]
            sizes = np.bincount(slot, weight)[:, None]
            centres = (
                sums_by_label(centred[inside] * weight[:, None], slot, len(sizes))
                / sizes
            )
            rows = np.c_[centres, squared_norms(centres), np.ones(len(sizes))] * sizes
            # Each cluster's size times its squared distance to each point.
            pull = rows.astype("f4") @ columns
            others = sizes[slot, 0] - weight
            to_stay[inside] = pull[slot, inside] / np.where(others > 0, others, np.inf)
            pull[slot, inside] = np.inf
            to_join[clusters] = pull / (sizes.astype("f4") + weights.astype("f4"))

        savings = weights * (
            to_stay * (1 - MIN_COST_REDUCTION) - np.abs(to_join.min(0))
        )
        eager = np.argsort(-savings)[: np.count_nonzero(savings > 0)]
        moves = _select_disjoint_moves(
            np.c_[eager, labels[eager], to_join[:, eager].argmin(0)]
        )
        if not len(moves):
            break
        labels[moves[:, 0]], changed = moves[:, 2], np.unique(moves[:, 1:])
    return labels


def refine_lloyd(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray, iterations: int
) -> np.ndarray:
    """Move points to the exactly nearest cluster mean until none moves. Labels stay gapless."""
    for _ in range(iterations):
        sizes = np.bincount(labels, weights)
        means = (
            sums_by_label(points * weights[:, None], labels, len(sizes))
            / sizes[:, None]
        )
        nearest = nearest_centres(points, means)
        if np.array_equal(nearest, labels):
            break
        labels = np.unique(nearest, return_inverse=True)[1]
    return labels


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, random: np.random.Generator
) -> list[int]:
    """Greedy k-means++: draw far-off points and keep the one that lowers the cost most."""
    norms = squared_norms(points)
    columns = np.ascontiguousarray(-2 * points.T)
    weights = weights.astype(points.dtype)
    chosen, nearest, odds = [], np.inf, weights
    for _ in range(k):
        cumulative = np.cumsum(odds, dtype=float)
        trials = np.searchsorted(
            cumulative, random.random(SEEDING_TRIALS) * cumulative[-1]
        )
        distances = points[trials] @ columns + norms + norms[trials, None]
        outcomes = np.minimum(np.abs(distances), nearest)
        best = (outcomes @ weights).argmin()
        chosen.append(trials[best])
        nearest = outcomes[best]
        odds = nearest * weights
    return chosen


def _refill_empty_clusters(
    labels: np.ndarray, points: np.ndarray, centres: np.ndarray
) -> None:
    """Give each empty cluster the worst-fitting point that another cluster can spare."""
    for empty in np.flatnonzero(np.bincount(labels, minlength=len(centres)) == 0):
        spare = np.bincount(labels)[labels] > 1
        labels[
            np.where(spare, squared_norms(points - centres[labels]), -1).argmax()
        ] = empty


def _select_disjoint_moves(moves: np.ndarray) -> np.ndarray:
    """Of rows of point, origin and goal, the earliest such that no cluster is in two of them."""
    chosen, busy = [], set()
    for place, ends in enumerate(moves[:, 1:].tolist()):
        if busy.isdisjoint(ends):
            busy.update(ends)
            chosen.append(place)
    return moves[chosen]
