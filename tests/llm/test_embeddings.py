import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import rows
from tests.llm.corpora import frame, with_conflicting_columns
from tests.llm.graphs import reference_component_ids
from touchline.llm import queries
from touchline.llm.embeddings import IndexSettings, group_near_duplicate_embeddings

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def reference_groups(records):
    buckets = {}
    for i, (_, vector, label) in enumerate(records):
        values = np.array(vector or [], np.float32).astype(float)
        if label is not None and np.isfinite(values).all() and values.any():
            buckets.setdefault((label, len(values)), {})[i] = values / np.linalg.norm(
                values
            )
    edges = []
    for members in buckets.values():
        indices = np.array(list(members))
        unit_vectors = np.array(list(members.values()))
        edges += indices[
            np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.98, 1))
        ].tolist()
    ids = [record[0] for record in records]
    degrees = Counter(np.ravel(edges).tolist())
    groups = enumerate(zip(ids, reference_component_ids(ids, edges), strict=True))
    return [
        (vec_id, degrees[i], group_id, vec_id == group_id)
        for i, (vec_id, group_id) in groups
    ]


def make_vectors_at_cosine(vectors, cosine, rng):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def make_embedding_records(vectors):
    return [(i, vector, 0) for i, vector in enumerate(vectors.tolist())]


def test_handles_edge_case_vectors(spark):
    def unit_vector(degrees):
        return [math.cos(math.radians(degrees)), math.sin(math.radians(degrees))]

    chain = [(10 + step, unit_vector(11 * step), 1) for step in range(4)]
    isolated = [
        (20, unit_vector(45), 1),
        (21, unit_vector(0), 2),
        (22, [1.0, 0.0, 0.0], 1),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    records = [
        *chain,
        *isolated,
        *((30 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)),
        *[
            (50, unit_vector(0), None),
            (51, unit_vector(0), None),
            chain[0],
            (None, unit_vector(1), 1),
        ],
        *[(60, [3e38, 3e38], 3), (61, [1e-44, 1e-44], 3), (None, unit_vector(180), 1)],
    ]
    result_df = group_near_duplicate_embeddings(
        with_conflicting_columns(frame(spark, records, EMBEDDINGS_SCHEMA))
    )
    assert Counter(rows(result_df)) == Counter(reference_groups(records))


@pytest.mark.parametrize("common_direction", [0, 2])
def test_high_recall_at_threshold_without_false_positives(spark, common_direction):
    rng = np.random.default_rng(1)
    originals = rng.normal(size=(2000, 64)) + common_direction
    perturbed = make_vectors_at_cosine(
        originals[:1500], 0.9801, rng
    ), make_vectors_at_cosine(originals[1500:], 0.9799, rng)
    records = make_embedding_records(np.vstack([originals, *perturbed]))
    actual = np.array(
        rows(group_near_duplicate_embeddings(frame(spark, records, EMBEDDINGS_SCHEMA)))
    )[:, 1]
    expected = np.array(reference_groups(records))[:, 1]
    assert (actual <= expected).all()
    assert actual.sum() >= 0.97 * expected.sum() > 0


def test_handles_skewed_group_with_small_blocks(spark, tight_limits):
    rng = np.random.default_rng(2)
    near_duplicates = make_vectors_at_cosine(np.ones((100, 32)), 0.992, rng)
    records = make_embedding_records(
        np.vstack([rng.normal(size=(240, 32)), near_duplicates, near_duplicates[:20]])
    )
    settings = IndexSettings(pivots=40, permutation_length=6, block_rows=30)
    result_df = group_near_duplicate_embeddings(
        frame(spark, records, EMBEDDINGS_SCHEMA), settings=settings
    )
    assert rows(result_df) == reference_groups(records)


def test_clique_and_boundary_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    clique = make_vectors_at_cosine(np.ones((300, 32)), 0.998, rng)
    boundary = [
        make_vectors_at_cosine(np.ones((15, 32)), cosine, rng)
        for cosine in (0.9949, 0.9951, 0.982)
    ]
    records = make_embedding_records(
        np.vstack([clique, clique[:10], *boundary, rng.normal(size=(50, 32))])
    )
    other_label = [(1000 + vec_id, vector, 1) for vec_id, vector, _ in records[:40]]
    extra_dimension = [
        (2000 + vec_id, [*vector, 0.0], 0) for vec_id, vector, _ in records[:5]
    ]
    records += other_label + extra_dimension
    settings = IndexSettings(pivots=40, permutation_length=6, block_rows=30)
    result_df = group_near_duplicate_embeddings(
        frame(spark, records, EMBEDDINGS_SCHEMA), settings=settings
    )
    assert rows(result_df) == reference_groups(records)


def test_query_matches_brute_force(spark, small_dir):
    records = rows(queries.read_corpus_table(spark, small_dir, "embeddings"))
    assert rows(queries.embedding_near_dedup(spark, small_dir)) == reference_groups(
        records
    )


@pytest.mark.parametrize("records", [[], [(1, None, 1)], [(1, [2.0], 1)]])
def test_handles_empty_or_single_row_input(spark, records):
    assert rows(
        group_near_duplicate_embeddings(frame(spark, records, EMBEDDINGS_SCHEMA))
    ) == reference_groups(records)
