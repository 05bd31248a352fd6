from collections import Counter

import pytest

from tests.comparing import rows
from tests.llm.corpora import (
    documents,
    generate_prose,
    with_conflicting_columns,
    with_edge_case_rows,
    split_words,
)
from touchline.llm import queries
from touchline.llm.mixing import SourceMix


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: 1 + rank % 3 for rank, name in enumerate(names)}
    targets, remaining = {}, sum(sizes.values())
    while True:
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        over_cap = [name for name, share in shares.items() if share > 3 * sizes[name]]
        if not over_cap:
            return targets | shares
        for name in over_cap:
            targets[name] = 3 * sizes[name]
            remaining -= targets[name]
            del weights[name]


def source_sizes(records):
    sizes = Counter()
    for _, text, source in records:
        sizes[source] += len(split_words(text))
    return sizes


def assert_meets_targets(usage, records):
    sizes = source_sizes(records)
    sampled_by_source = Counter()
    targets = reference_targets(sizes)
    expected = Counter((doc_id, len(split_words(text))) for doc_id, text, _ in records)
    assert Counter(row[:2] for row in usage) == expected
    for _, size, source_size, target, sampled_words, source in usage:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert 0 <= sampled_words <= 3 * size
        sampled_by_source[source] += sampled_words
    assert all(
        abs(sampled_by_source[source] - target) <= 0.5
        for source, target in targets.items()
    )


def make_skewed_sources():
    counts = {"hot": 150, "Zed": 40, "é": 2, "😀": 9, "～": 20, "": 1, None: 12}
    sources = Counter(counts).elements()
    return [
        *(
            (100 + i, generate_prose(20 + i % 9, i), source)
            for i, source in enumerate(sources)
        ),
        *(
            (*record, "odd")
            for record in with_edge_case_rows([generate_prose(3000, 1)])
        ),
        *[(7, "same row again", "copies")] * 150,
        (8, None, "silent"),
    ]


def test_query_meets_source_targets(spark, tiny_dir):
    docs = queries.read_corpus_table(spark, tiny_dir, "documents")
    records = rows(docs.select("doc_id", "text", "source"))
    assert_meets_targets(rows(queries.source_mixing(spark, tiny_dir)), records)


def test_caps_skewed_sources_and_is_deterministic(spark, request):
    records = make_skewed_sources()
    docs = with_conflicting_columns(documents(spark, records))
    usage = rows(SourceMix.plan(docs, (1, 2, 3), block_words=64).usage())
    assert_meets_targets(usage, records)

    request.getfixturevalue("tight_limits")
    rerun = SourceMix.plan(docs.repartition(5), (1, 2, 3), block_words=64)
    assert rows(rerun.usage()) == usage
    mixed_rows = rows(rerun.documents())
    expected_copies = Counter()
    for doc_id, size, _, _, sampled_words, source in usage:
        expected_copies[doc_id, source] += (
            (2 * sampled_words + size) // (2 * size) if size else 0
        )
    assert Counter((row[0], row[3]) for row in mixed_rows) == expected_copies
    assert set(mixed_rows) <= set(rows(docs))


def test_every_schedule_prefix_approximates_source_weights(spark):
    weights = {"a": 0.5, "b": 0.3, None: 0.2}
    records = [
        (i, generate_prose(40, i), [*weights, "unlisted"][i % 4]) for i in range(200)
    ]
    pieces_df = SourceMix.plan(
        documents(spark, records), weights, block_words=8
    ).pieces()
    words_by_slot, source_by_slot = Counter(), {}
    for slot, offset, source, _, _, first_word, n_words in rows(pieces_df):
        assert (offset, source_by_slot.setdefault(slot, source)) == (
            words_by_slot[slot],
            source,
        )
        assert 0 <= first_word < first_word + n_words <= 40
        words_by_slot[slot] += n_words
    assert Counter(words_by_slot.values()) == {8: 1000}
    slot_counts = Counter()
    for num_slots, source in enumerate(source_by_slot.values(), 1):
        slot_counts[source] += 1
        assert all(
            abs(slot_counts[name] - num_slots * share) <= 4
            for name, share in weights.items()
        )


def test_handles_empty_input(spark):
    assert SourceMix.plan(documents(spark, []), (1, 2, 3)).usage().isEmpty()
