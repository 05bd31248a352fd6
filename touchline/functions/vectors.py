"""NumPy helpers for processing size-bounded blocks of rows inside a Spark task."""

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

DISTANCES_PER_BATCH = 1 << 18

# Upper bounds on the relative rounding error of distances computed by matrix multiplication.
SINGLE_PRECISION_TOLERANCE = 2e-5
DOUBLE_PRECISION_TOLERANCE = 1e-12


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type | None = np.float64
) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix.

    Pass ``dtype=None`` to preserve the element type.
    """
    return np.asarray(pc.list_flatten(vectors), dtype=dtype).reshape(len(vectors), -1)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def serialize_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize numeric arrays to compressed bytes, downcasting each one where lossless."""
    uncompressed = io.BytesIO()
    compressed = pa.BufferOutputStream()
    np.savez(uncompressed, *map(_downcast, arrays))
    with pa.CompressedOutputStream(compressed, "zstd") as stream:
        stream.write(uncompressed.getvalue())
    return compressed.getvalue().to_pybytes()


def deserialize_arrays(compressed: bytes) -> list[np.ndarray]:
    """Deserialize the output of ``serialize_arrays``. The arrays keep their downcast dtypes."""
    uncompressed = pa.CompressedInputStream(pa.BufferReader(compressed), "zstd").read()
    return list(np.load(io.BytesIO(uncompressed)).values())


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def relative_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances to all centres, omitting each point's constant squared norm."""
    distances = points @ (-2 * centres.T)
    distances += squared_norms(centres)
    return distances


def covering_radius(queries: np.ndarray, points: np.ndarray, count: int) -> np.ndarray:
    """Return a tight upper bound on each query's squared distance to its ``count``-th neighbour."""
    if len(points) < count:
        return np.full(len(queries), np.inf)
    radius = np.empty(len(queries))
    for rows, upper_bounds in _approximate_distances(
        queries, points, 1 + SINGLE_PRECISION_TOLERANCE
    ):
        upper_bounds.partition(count - 1, axis=1)
        radius[rows] = upper_bounds[:, count - 1]
    return radius


def close_pairs(
    queries: np.ndarray,
    points: np.ndarray,
    radius: np.ndarray,
    count: int | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query indices, point indices and squared distances within each query's ``radius``.

    If ``count`` is given, keep at most that many nearest points per query, breaking ties by lowest
    index. A fast matrix product prunes pairs; the remaining distances are computed exactly.
    """
    if count is not None and (unbounded := np.isinf(radius)).any():
        radius = radius.copy()
        radius[unbounded] = covering_radius(queries[unbounded], points, count)
    for rows, lower_bounds in _approximate_distances(
        queries, points, 1 - SINGLE_PRECISION_TOLERANCE
    ):
        is_candidate = lower_bounds <= radius[rows, None].astype("f4")
        query, point = np.divmod(np.flatnonzero(is_candidate), len(points))
        query += rows.start
        distance = squared_norms(queries[query] - points[point])
        keep = np.flatnonzero(distance <= radius[query])
        if count is not None:
            keep = keep[np.lexsort((distance[keep], query[keep]))]
            keep = keep[
                np.arange(len(keep)) - np.searchsorted(query[keep], query[keep]) < count
            ]
        yield query[keep], point[keep], distance[keep]


def nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's exact nearest centre, breaking ties by lowest index."""
    distances = relative_distances(points, centres)
    nearest = distances.argmin(1)
    tolerance = DOUBLE_PRECISION_TOLERANCE * (
        squared_norms(points) + squared_norms(centres).max()
    )
    cutoff = distances[np.arange(len(points)), nearest] + tolerance
    tied = np.flatnonzero(np.count_nonzero(distances <= cutoff[:, None], axis=1) > 1)
    for query, centre, _ in close_pairs(
        points[tied], centres, np.full(len(tied), np.inf), 1
    ):
        nearest[tied[query]] = centre
    return nearest


def sums_by_label(points: np.ndarray, labels: np.ndarray, k: int) -> np.ndarray:
    """Sum the points grouped by label, for labels 0 to ``k`` - 1."""
    n_features = points.shape[1]
    flat_indices = (labels[:, None] * n_features + np.arange(n_features)).ravel()
    return np.bincount(flat_indices, points.ravel(), k * n_features).reshape(
        k, n_features
    )


def find_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an edge list and the lowest node in each one's connected component."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(0), edges.min(0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        edges = root[edges]
    return nodes, nodes[root]


def _downcast(values: np.ndarray) -> np.ndarray:
    low = values.min(initial=0)
    high = values.max(initial=0)
    for dtype in (np.int8, np.int16, np.int32):
        if np.iinfo(dtype).min <= low and high <= np.iinfo(dtype).max:
            converted = values.astype(dtype)
            return converted if np.array_equal(converted, values) else values
    return values


def _approximate_distances(
    queries: np.ndarray, points: np.ndarray, scale: float
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield single-precision squared distances for each batch of queries, reusing one buffer.

    Multiplying the squared norms by ``scale`` adds a bias larger than any rounding error, so the
    result is a guaranteed upper or lower bound.
    """
    left = np.c_[queries, squared_norms(queries) * scale, np.ones(len(queries))].astype(
        "f4"
    )
    right = np.c_[
        -2 * points, np.ones(len(points)), squared_norms(points) * scale
    ].astype("f4")
    batch_size = max(1, DISTANCES_PER_BATCH // len(points))
    right_t = right.T.copy()
    buffer = np.empty((batch_size, len(points)), "f4")
    for start in range(0, len(queries), batch_size):
        batch = left[start : start + batch_size]
        yield slice(start, start + batch_size), np.matmul(
            batch, right_t, out=buffer[: len(batch)]
        )
