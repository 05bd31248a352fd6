import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.comparing import rows
from tests.llm.corpora import (
    documents,
    generate_prose,
    with_conflicting_columns,
    with_edge_case_rows,
    split_words,
)
from tests.llm.graphs import reference_component_ids
from touchline.llm import queries, simhash


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    set_bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * set_bit_counts[bit] > len(hashes))


def reference_groups(records):
    ids = [doc_id for doc_id, _ in records]
    fingerprints = [reference_fingerprint(text) for _, text in records]
    pairs = combinations(range(len(fingerprints)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return list(
        zip(ids, fingerprints, reference_component_ids(ids, edges), strict=True)
    )


def make_near_duplicates():
    originals = [generate_prose(900, seed) for seed in range(4)]
    return [
        f"{text} {generate_prose(extra_words, extra_words)}"
        for text in originals
        for extra_words in range(12)
    ]


def test_groups_match_brute_force(spark, any_limits):
    records = with_edge_case_rows(
        [*make_near_duplicates(), generate_prose(70_000, 9), "ONE", "é", "É"]
    )
    actual = rows(
        simhash.simhash_groups(with_conflicting_columns(documents(spark, records)))
    )
    actual_unsigned = Counter(
        (doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in actual
    )
    assert actual_unsigned == Counter(reference_groups(records))
    assert len({group for *_, group in actual}) < len(
        {fingerprint for _, fingerprint, _ in actual}
    )


def test_query_matches_brute_force(spark, small_dir):
    docs_df = queries.read_corpus_table(spark, small_dir, "documents")
    groups = reference_groups(rows(docs_df.select("doc_id", "text")))
    expected = [
        (doc_id, f"{fingerprint:016x}", group) for doc_id, fingerprint, group in groups
    ]
    assert rows(queries.simhash_near_dedup(spark, small_dir)) == expected


@pytest.mark.parametrize(
    ("distance", "cell_rows"), [(0, 32), (2, 32), (2, 1e-6), (4, 32)]
)
def test_edges_match_brute_force_in_dense_or_fine_grained_cells(
    spark, monkeypatch, distance, cell_rows
):
    monkeypatch.setattr(simhash, "CELL_ROWS", cell_rows)
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(3)]
    for _ in range(400):
        fingerprints.append(rng.choice(fingerprints) ^ 1 << rng.randrange(64))
    nodes = np.unique(np.array(fingerprints, np.uint64).view(np.int64))
    pairs = combinations(nodes.tolist(), 2)
    expected = {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance}
    nodes_df = spark.createDataFrame(pa.table({"node": nodes}))
    assert (
        set(rows(simhash.fingerprint_links(nodes_df, distance, block_rows=20)))
        == expected
    )


def test_dense_group_is_split_to_avoid_all_pairs_comparison(spark):
    # Near duplicates differ only in the few bits where the shingle votes are nearly tied.
    bit_flips = np.random.default_rng(2).random((6000, 24)) < 0.12
    nodes = np.unique(bit_flips @ (1 << 2 * np.arange(24)))
    nodes_df = spark.createDataFrame(pa.table({"node": nodes}))

    def get_max_cell_size(block_rows):
        sizes_df = (
            simhash.fingerprint_cells(nodes_df, block_rows=block_rows)
            .groupBy("cell")
            .count()
        )
        return max(size for _, size in rows(sizes_df))

    assert (
        get_max_cell_size(block_rows=120)
        <= 120
        < get_max_cell_size(block_rows=len(nodes)) / 5
    )
    src_indices, dst_indices = np.nonzero(
        np.triu(np.bitwise_count(nodes[:, None] ^ nodes) <= 2, 1)
    )
    expected = set(
        zip(nodes[src_indices].tolist(), nodes[dst_indices].tolist(), strict=True)
    )
    assert (
        set(rows(simhash.fingerprint_links(nodes_df, block_rows=120).distinct()))
        == expected
    )


def test_pairs_are_pruned_by_max_difference_of_packed_distances(spark):
    rng = np.random.default_rng(3)
    left = rng.integers(0, 65, (640, simhash.NUM_PIVOTS))
    right = (left + rng.integers(-2, 3, left.shape)).clip(0, 64)
    right[np.arange(640), np.arange(640) % simhash.NUM_PIVOTS] = rng.integers(
        0, 65, 640
    )
    pairs_df = spark.createDataFrame(
        pa.table({"left": list(left), "right": list(right)})
    )
    packed_df = pairs_df.withColumns(
        {side: simhash._pack_distances(pairs_df[side]) for side in pairs_df.columns}
    )
    actual = packed_df.select(
        simhash._differ_by_at_most(packed_df.left, packed_df.right, 2)
    ).collect()
    assert [is_close for (is_close,) in actual] == (
        abs(left - right).max(axis=1) <= 2
    ).tolist()


def test_deduplication_keeps_one_complete_row_per_group(spark):
    records = [
        *with_edge_case_rows(make_near_duplicates()),
        (None, make_near_duplicates()[0]),
        *[(90, "same")] * 50,
    ]
    docs_df = with_conflicting_columns(documents(spark, records))
    deduplicated = simhash.drop_near_duplicates(docs_df)
    assert deduplicated.columns == docs_df.columns
    deduplicated = rows(deduplicated)
    assert set(deduplicated) <= set(rows(docs_df))
    sorted_records = sorted(records, key=lambda record: (record[0] is None, record[0]))
    groups = reference_groups(list(enumerate(text for _, text in sorted_records)))
    assert Counter(row[:2] for row in deduplicated) == Counter(
        {sorted_records[first_idx] for *_, first_idx in groups}
    )


def test_empty_input(spark):
    assert simhash.simhash_groups(documents(spark, [])).isEmpty()
