"""Plan sequence packing from a length histogram using non-negative least squares (NNLS).

This follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The
cost is bounded by the sequence capacity and does not grow with the corpus size.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

# Above this capacity, adjacent lengths are binned into one size class.
MAX_CLASSES = 1024
ITERATIONS_PER_CLASS = 6
# Convergence threshold: stop when no additional shape would be used at least this many times.
MIN_GRADIENT = 0.1
LINEAR_INDEPENDENCE_TOLERANCE = 1e-9
# Added to the fitted repeat counts before flooring. Lower values leave more to best-fit packing.
ROUNDING_BIASES = (0.5, 0, -1)


class PackingPattern(NamedTuple):
    """An ordered tuple of piece ``lengths`` shared by ``repeats`` packed sequences."""

    lengths: tuple[int, ...]
    repeats: int


def plan_patterns(histogram: np.ndarray, capacity: int) -> list[PackingPattern]:
    """Return packing patterns that together hold exactly ``histogram[n]`` pieces of each length n.

    Fits and rounds repeat counts for all full patterns of up to three pieces, then packs the
    remaining pieces by best fit. Uses the rounding bias that produces the fewest sequences.
    """
    fit = PatternFit.of(histogram, capacity)
    roundings = (fit.rounded(bias) for bias in ROUNDING_BIASES)
    plans = (
        pack_best_fit(remaining, capacity, fitted_patterns)
        for fitted_patterns, remaining in roundings
    )
    return min(plans, key=count_sequences)


def count_sequences(patterns: list[PackingPattern]) -> int:
    """Return the total number of sequences the patterns produce."""
    return sum(pattern.repeats for pattern in patterns)


@dataclass(frozen=True)
class PatternFit:
    """Fractional ``repeats`` for ``shapes``: triples of size classes with bin width ``unit``."""

    histogram: np.ndarray
    unit: int
    shapes: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, histogram: np.ndarray, capacity: int) -> Self:
        """Fit the repeat counts that best approximate the histogram."""
        bin_width = math.ceil(capacity / MAX_CLASSES)
        n_classes = capacity // bin_width
        class_by_length = (np.arange(len(histogram)) + bin_width - 1) // bin_width
        target_counts = np.bincount(class_by_length, histogram, n_classes + 1)[
            : n_classes + 1
        ]
        return cls(
            histogram,
            bin_width,
            *_solve_nnls(_enumerate_full_shapes(n_classes), target_counts),
        )

    def rounded(self, bias: float) -> tuple[list[PackingPattern], np.ndarray]:
        """Return patterns with integer repeats, capped by available pieces, and the remaining histogram."""
        remaining, patterns = self.histogram.copy(), []
        for index in np.argsort(-self.repeats, kind="stable"):
            n_pending = math.floor(self.repeats[index] + bias)
            while n_pending > 0 and (
                lengths := _longest_available(self.shapes[index], self.unit, remaining)
            ):
                length_counts = Counter(lengths).items()
                n_packed = min(
                    n_pending,
                    *(
                        int(remaining[length]) // count
                        for length, count in length_counts
                    ),
                )
                np.subtract.at(remaining, list(lengths), n_packed)
                patterns.append(PackingPattern(lengths, n_packed))
                n_pending -= n_packed
        return patterns, remaining


def pack_best_fit(
    histogram: np.ndarray, capacity: int, initial_patterns: list[PackingPattern]
) -> list[PackingPattern]:
    """Pack pieces using best-fit decreasing, updating identical sequences as a batch."""

    def free_space(pattern: PackingPattern) -> int:
        return capacity - sum(pattern.lengths)

    patterns = sorted(
        [*initial_patterns, PackingPattern((), int(histogram.sum()))], key=free_space
    )
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            best_fit = patterns.pop(bisect_left(patterns, length, key=free_space))
            n_per_sequence = min(free_space(best_fit) // length, remaining)
            n_filled = min(best_fit.repeats, remaining // n_per_sequence)
            insort(
                patterns,
                PackingPattern(best_fit.lengths + (length,) * n_per_sequence, n_filled),
                key=free_space,
            )
            if n_filled < best_fit.repeats:
                insort(
                    patterns,
                    PackingPattern(best_fit.lengths, best_fit.repeats - n_filled),
                    key=free_space,
                )
            remaining -= n_per_sequence * n_filled
    return [pattern for pattern in patterns if pattern.lengths]


def _enumerate_full_shapes(n_classes: int) -> np.ndarray:
    """Return all descending size class triples that sum to ``n_classes``; 0 means no piece."""
    third, second = np.triu_indices(n_classes // 2 + 1)
    first = n_classes - second - third
    return np.column_stack([first, second, third])[first >= second]


def _longest_available(
    shape: np.ndarray, bin_width: int, remaining: np.ndarray
) -> tuple[int, ...]:
    """Return the longest available length for each class in the shape, or ``()`` if any is exhausted."""
    lengths = []
    for size_class in shape[shape > 0].tolist():
        candidates = range(size_class * bin_width, (size_class - 1) * bin_width, -1)
        length = next(
            (
                candidate
                for candidate in candidates
                if remaining[candidate] > lengths.count(candidate)
            ),
            None,
        )
        if length is None:
            return ()
        lengths.append(length)
    return tuple(lengths)


def _solve_nnls(
    shapes: np.ndarray, target_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the active shapes and their positive repeats, using the Lawson-Hanson active-set method.

    At most one shape per class stays active, so the rounding error is small.
    """
    first, second, third = shapes.T.copy()
    norms = np.sqrt(np.count_nonzero(shapes, axis=1))
    active_set = _ActiveSet(target_counts)
    for _ in range(ITERATIONS_PER_CLASS * len(target_counts)):
        residual = active_set.residual()
        gradients = (residual[first] + residual[second] + residual[third]) / norms
        best_index = gradients.argmax()
        if gradients[best_index] < MIN_GRADIENT or not active_set.admit(
            shapes[best_index]
        ):
            break
        active_set.settle()
    return active_set.shapes, active_set.repeats


class _ActiveSet:
    """Tracks the active shapes and their repeats, incrementally updating their inverse Gram matrix."""

    def __init__(self, target_counts: np.ndarray) -> None:
        self._wanted = target_counts
        self._is_piece = np.arange(len(target_counts)) > 0
        self._space = np.zeros((len(target_counts) + 1, len(target_counts) + 1))
        self.shapes = np.zeros((0, 3), int)
        self.repeats = np.zeros(0)

    @property
    def _inverse(self) -> np.ndarray:
        return self._space[: len(self.shapes), : len(self.shapes)]

    def residual(self) -> np.ndarray:
        """Return the target piece count minus the fitted count for each size class."""
        fitted_counts = np.bincount(
            self.shapes.ravel(), self.repeats.repeat(3), len(self._wanted)
        )
        return self._is_piece * (self._wanted - fitted_counts)

    def admit(self, shape: np.ndarray) -> bool:
        """Add a shape with zero repeats, or return False if it is linearly dependent on the active set."""
        column = self._is_piece * np.bincount(shape, minlength=len(self._wanted))
        inner_products = column[self.shapes].sum(axis=1)
        coefficients = self._inverse @ inner_products
        schur_complement = column[shape].sum() - inner_products @ coefficients
        if schur_complement < LINEAR_INDEPENDENCE_TOLERANCE:
            return False
        self.shapes, self.repeats = np.vstack([self.shapes, shape]), np.append(
            self.repeats, 0
        )
        update_vector = np.append(coefficients, -1)
        self._inverse[:] += np.outer(update_vector, update_vector / schur_complement)
        return True

    def settle(self) -> None:
        """Step to the least-squares solution, removing any shape whose repeat count drops to zero."""
        while True:
            step = self._inverse @ self.residual()[self.shapes].sum(axis=1)
            infeasible_indices = np.flatnonzero(self.repeats + step < 0)
            if not len(infeasible_indices):
                self.repeats += step
                return
            step_sizes = self.repeats[infeasible_indices] / -step[infeasible_indices]
            self.repeats = np.maximum(self.repeats + step_sizes.min() * step, 0)
            self._dismiss(infeasible_indices[step_sizes.argmin()])

    def _dismiss(self, index: int) -> None:
        inverse = self._inverse
        inverse -= np.outer(inverse[index], inverse[index] / inverse[index, index])
        for array in (inverse, inverse.T, self.shapes, self.repeats):
            array[index] = array[-1]
            array[-1] = 0
        self.shapes, self.repeats = self.shapes[:-1], self.repeats[:-1]
