"""Test the NumPy helpers against brute-force references, including ties and extreme ratings."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.brute_force import kmeans_cost, distances
from touchline.functions import nearest, vectors
from touchline.functions.kmeans import kmeans, refine_hartigan

ratings = st.sampled_from([0, 1, 2, 50, 51, 99, -7, 2**24, 2**24 + 1])
matrices = arrays(float, st.tuples(st.integers(1, 25), st.just(4)), elements=ratings)
property_test_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=200
)


@property_test_settings
@given(
    matrices,
    matrices,
    st.sampled_from([0, 1, 40, np.inf]),
    st.sampled_from([None, 1, 3, 50]),
)
def test_close_pairs_returns_nearest_neighbours_within_radius(
    queries, points, radius, count
):
    expected = set()
    for query, row in enumerate(distances(queries, points)):
        neighbours = sorted((d, point) for point, d in enumerate(row) if d <= radius)[
            :count
        ]
        expected |= {(query, point, distance) for distance, point in neighbours}
    blocks = vectors.close_pairs(
        queries, points, np.full(len(queries), float(radius)), count
    )
    assert {pair for block in blocks for pair in zip(*block, strict=True)} == expected


@property_test_settings
@given(matrices, matrices)
def test_nearest_centres_breaks_ties_by_lowest_index(points, centres):
    expected = distances(points, centres).argmin(1)
    assert vectors.nearest_centres(points, centres).tolist() == expected.tolist()


@property_test_settings
@given(matrices, matrices)
def test_grouped_search_finds_nearest_centre_regardless_of_batch_order(points, centres):
    search = nearest.NearestCentres.of(points)
    point_indices = np.arange(len(points))
    labels = np.arange(len(centres))
    with pytest.MonkeyPatch.context() as patch:
        for limit in ("CENTRES_PER_GROUP", "SAMPLE_PER_GROUP", "MIN_POINTS_FOR_GROUPS"):
            patch.setattr(nearest, limit, 2)
        for batch_labels in (labels[1::2], labels[::2]):
            search.offer(point_indices, batch_labels, centres[batch_labels])
    assert search.labels.tolist() == distances(points, centres).argmin(1).tolist()


def test_grouped_search_prunes_most_candidates_and_stays_exact(monkeypatch):
    rng = np.random.default_rng(0)
    pair_counts = []
    original_close_pairs = vectors.close_pairs
    points = rng.integers(0, 99, (2500, 4))
    centres = rng.uniform(0, 99, (8000, 4))

    def close_pairs_spy(queries, candidates, *limits):
        pair_counts.append(len(queries) * len(candidates))
        return original_close_pairs(queries, candidates, *limits)

    monkeypatch.setattr(vectors, "close_pairs", close_pairs_spy)
    search = nearest.NearestCentres.of(points)
    search.offer(np.arange(len(points)), np.arange(len(centres)), centres)
    assert search.labels.tolist() == distances(points, centres).argmin(1).tolist()
    assert sum(pair_counts) < len(points) * len(centres) / 4


def test_serialization_downcasts_arrays_losslessly():
    input_arrays = [[-128.0, 127.0], [128], [2**31 - 1, -(2**31)], [2**40], [0.5], []]
    restored = vectors.deserialize_arrays(
        vectors.serialize_arrays(*map(np.array, input_arrays))
    )
    assert [values.tolist() for values in restored] == input_arrays
    assert [values.itemsize for values in restored] == [1, 2, 4, 8, 8, 1]


@property_test_settings
@given(matrices, st.integers(1, 25))
def test_kmeans_leaves_no_cluster_empty(points, k):
    k = min(k, len(points))
    labels, centres = kmeans(points, np.ones(len(points)), k, seed=1, iterations=20)
    assert sorted(set(labels)) == list(range(k))
    assert np.isfinite(centres).all()


def test_kmeans_centre_is_the_weighted_mean():
    _, centres = kmeans(np.array([[0.0], [10.0]]), np.array([9.0, 1.0]), 1, 1, 20)
    assert centres.tolist() == [[1.0]]


def test_hartigan_refinement_escapes_lloyd_local_minimum():
    points = np.array([[0.0], [10.0], [16.0], [16.0]])
    labels = np.array([0, 0, 1, 1])
    assert (
        distances(points, np.array([[5.0], [16.0]])).argmin(1).tolist()
        == labels.tolist()
    )
    assert refine_hartigan(points, np.ones(4), labels, 10).tolist() == [0, 1, 1, 1]


@property_test_settings
@given(st.integers(0, 10**6), st.integers(1, 12))
def test_hartigan_refinement_never_increases_cost_or_empties_a_cluster(seed, k):
    rng = np.random.default_rng(seed)
    points = rng.integers(1, 99, (30, 4)).astype(float)
    weights = rng.integers(1, 5, 30)
    before = np.arange(30) % k
    after = refine_hartigan(points, weights.astype(float), before, 60)
    costs = [
        kmeans_cost(points.repeat(weights, 0), labels.repeat(weights))
        for labels in (before, after)
    ]
    assert costs[1] <= costs[0] and set(after) == set(before)


@property_test_settings
@given(st.lists(st.tuples(st.integers(-9, 20), st.integers(-9, 20)), min_size=1))
def test_connected_components_are_labelled_by_lowest_node(edges):
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    nodes, labels = vectors.find_connected_components(*np.array(edges).T)
    assert dict(zip(nodes, labels, strict=True)) == {
        n: min(c) for n, c in components.items()
    }
