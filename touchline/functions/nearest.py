"""The exact nearest of many centres for the points of one block, as found inside a task.

The centres are grouped around pivots, and the planes between the pivots bound the distance from a
point to each group. A point is compared only with the groups that may hold a nearer centre.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from touchline.functions import vectors
from touchline.functions.kmeans import kmeans

CENTRES_PER_GROUP = 384
SAMPLE_PER_GROUP = 16
PIVOT_ITERATIONS = 5
# For fewer points, grouping the centres costs more than it saves.
MIN_POINTS_FOR_GROUPS = 2000
BOUNDS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class CentreGroups:
    """The ``members`` of each pivot's group, as rows of the centres.

    ``clearances[other, own]`` is the least by which a centre of a group is further, in squared
    distance, from another pivot than from its own.
    """

    pivots: np.ndarray
    members: list[np.ndarray]
    clearances: np.ndarray
    apart: np.ndarray

    @classmethod
    def of(cls, centres: np.ndarray) -> Self:
        """Group all ``centres``; only the pivots come from a sample."""
        sample = centres[:: CENTRES_PER_GROUP // SAMPLE_PER_GROUP]
        count = len(centres) // CENTRES_PER_GROUP
        _, pivots = kmeans(sample, np.ones(len(sample)), count, 0, PIVOT_ITERATIONS)
        homes = np.empty(len(centres), int)
        clearances = np.full((count, count), np.inf)
        for rows in _split_batches(np.arange(len(centres)), count):
            homes[rows], excess = _pivot_distance_margins(centres[rows], pivots)
            for home in np.unique(homes[rows]):
                clearances[home] = np.minimum(
                    clearances[home], excess[homes[rows] == home].min(0)
                )
        members = [np.flatnonzero(homes == home) for home in range(count)]
        apart = np.sqrt([vectors.squared_norms(pivots - pivot) for pivot in pivots])
        return cls(pivots, members, clearances.T.copy(), apart)


@dataclass(frozen=True)
class NearestCentres:
    """For each of the ``points``, the label of the nearest centre so far and its squared distance.

    Of equally near centres the lowest label wins, in whatever order they are offered.
    """

    points: np.ndarray
    labels: np.ndarray
    distances: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> Self:
        """Points that have not seen a centre yet, and so have the label -1."""
        return cls(points, np.full(len(points), -1), np.full(len(points), np.inf))

    def start_from(
        self, rows: np.ndarray, own: np.ndarray, labels: np.ndarray, centres: np.ndarray
    ) -> None:
        """Put the points in ``rows`` at their ``own`` label, one of the ascending ``labels``."""
        for step in _split_batches(rows, centres.shape[1]):
            offsets = self.points[step] - centres[np.searchsorted(labels, own[step])]
            self.labels[step], self.distances[step] = own[step], vectors.squared_norms(
                offsets
            )

    def offer(self, rows: np.ndarray, labels: np.ndarray, centres: np.ndarray) -> None:
        """Let the points in ``rows`` take any nearer one of ``centres``; ``labels`` ascend."""
        if len(rows) < MIN_POINTS_FOR_GROUPS or len(centres) < 2 * CENTRES_PER_GROUP:
            for step in _split_batches(rows, centres.shape[1]):
                self._compare(step, labels, centres)
            return
        groups = CentreGroups.of(centres)
        grouped = [(labels[members], centres[members]) for members in groups.members]
        for step in _split_batches(rows, max(groups.pivots.shape)):
            homes, excess = _pivot_distance_margins(
                self.points[step].astype(float), groups.pivots
            )
            for number, group in enumerate(grouped):
                self._compare(step[homes == number], *group)
            reach = np.sqrt(self.distances[step]) * (
                1 + vectors.DOUBLE_PRECISION_TOLERANCE
            )
            # An infinite reach times pivots that coincide is undefined, and rules nothing out.
            with np.errstate(invalid="ignore"):
                allowed = 2 * reach[:, None] * groups.apart[homes]
            beyond = excess + groups.clearances[homes] > allowed
            beyond[np.arange(len(step)), homes] = True
            for in_reach, group in zip(~beyond.T, grouped, strict=True):
                self._compare(step[in_reach], *group)

    def _compare(
        self, rows: np.ndarray, labels: np.ndarray, centres: np.ndarray
    ) -> None:
        if not len(rows) or not len(centres):
            return
        queries = self.points[rows].astype(float)
        radius = self.distances[rows]
        for query, centre, distance in vectors.close_pairs(queries, centres, radius, 1):
            row, label = rows[query], labels[centre]
            wins = (distance < self.distances[row]) | (label < self.labels[row])
            self.labels[row[wins]], self.distances[row[wins]] = (
                label[wins],
                distance[wins],
            )


def _pivot_distance_margins(
    points: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest pivot, and at least how much further, squared, every pivot is."""
    distances = vectors.relative_distances(points, pivots)
    scale = vectors.squared_norms(points) + vectors.squared_norms(pivots).max()
    to_nearest = distances.min(1) + vectors.DOUBLE_PRECISION_TOLERANCE * scale
    return distances.argmin(1), distances - to_nearest[:, None]


def _split_batches(rows: np.ndarray, width: int) -> list[np.ndarray]:
    size = BOUNDS_PER_BATCH // width
    return [rows[start : start + size] for start in range(0, len(rows), size)]
