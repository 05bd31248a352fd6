import os
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import rows
from tests.llm.corpora import (
    documents,
    generate_prose,
    with_conflicting_columns,
    with_edge_case_rows,
)
from touchline.llm import queries
from touchline.llm.pack_patterns import (
    PatternFit,
    count_sequences,
    pack_best_fit,
    plan_patterns,
)
from touchline.llm.packing import assemble_sequences, pack_documents


def reference_pieces(records, tokenizer, capacity):
    for doc_id, text in records:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        piece = 0
        start = 0
        length = len(ids) % capacity or capacity
        while start < len(ids):
            data = struct.pack(f"<{length}I", *ids[start : start + length])
            yield doc_id, piece, start, length, zlib.crc32(data)
            piece = piece + 1
            start = start + length
            length = capacity


def validate_and_count_tokens(pieces_df, records, tokenizer, capacity):
    """Assert that pieces match the reference and are contiguous; return token counts by sequence."""
    actual = rows(pieces_df.select("sequence_id", "offset", *pieces_df.columns[:5]))
    assert Counter(row[2:] for row in actual) == Counter(
        reference_pieces(records, tokenizer, capacity)
    )
    token_counts = Counter()
    for sequence_id, offset, _, _, _, length, _ in actual:
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert max(token_counts.values()) <= capacity
    return token_counts


def test_query_has_high_packing_efficiency(spark, small_dir, tokenizer):
    docs = queries.read_corpus_table(spark, small_dir, "documents")
    records = rows(docs.select("doc_id", "text"))
    token_counts = validate_and_count_tokens(
        queries.best_fit_packing(spark, small_dir), records, tokenizer, 1024
    )
    assert token_counts.total() >= 0.985 * 1024 * len(token_counts)


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_handles_edge_case_rows(spark, vocabulary):
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    boundary_texts = [" a" * num_tokens for num_tokens in (62, 63, 64, 127)]
    texts = [
        generate_prose(40_000, 1),
        "x  <|endoftext|> y",
        *boundary_texts,
        *["hot"] * 300,
    ]
    records = with_edge_case_rows(texts)
    pieces_df = pack_documents(
        with_conflicting_columns(documents(spark, records)), path, capacity=64
    )
    validate_and_count_tokens(pieces_df, records, Tokenizer.from_file(path), 64)


def test_sequences_decode_to_original_documents(spark, tokenizer):
    texts = [generate_prose(3 + seed % 20, seed) for seed in range(60)]
    packed_df = pack_documents(documents(spark, list(enumerate(texts))), capacity=128)
    decoded = {}
    for _, ids, doc_ids, lengths in rows(assemble_sequences(packed_df)):
        for doc_id, doc_tokens in zip(
            doc_ids, np.split(ids, np.cumsum(lengths)), strict=False
        ):
            decoded[doc_id] = tokenizer.decode(doc_tokens[:-1].tolist())
    assert decoded == dict(enumerate(texts))


def test_handles_empty_input(spark):
    assert pack_documents(documents(spark, [])).isEmpty()


@settings(max_examples=60, deadline=None)
@given(st.data(), st.sampled_from([1, 2, 7, 64, 2049]))
def test_patterns_cover_histogram_exactly(data, capacity):
    length_strategy = st.integers(1, capacity)
    count_strategy = st.integers(1, 10**10)
    counts = data.draw(st.dictionaries(length_strategy, count_strategy, max_size=9))
    histogram = np.array([counts.get(length, 0) for length in range(capacity + 1)])
    packed_counts = Counter()
    for lengths, repeats in plan_patterns(histogram, capacity):
        assert sum(lengths) <= capacity
        assert repeats > 0
        for length in lengths:
            packed_counts[length] += repeats
    assert packed_counts == counts


def test_pattern_fit_outperforms_greedy_packing():
    histogram = np.bincount([40] * 1000 + [30] * 2000, minlength=101)
    assert count_sequences(plan_patterns(histogram, 100)) == 1000
    assert count_sequences(pack_best_fit(histogram, 100, [])) > 1150


def test_pattern_fit_packs_nearly_all_of_large_corpus():
    lengths = (
        np.random.default_rng(0).lognormal(6.4, 0.9, 1_000_000).astype(int) % 1023 + 1
    )
    histogram = np.bincount(lengths, minlength=1025)
    patterns, residual = PatternFit.of(histogram, 1024).rounded(0.5)
    assert residual.sum() <= 0.02 * histogram.sum()
    assert (
        count_sequences(pack_best_fit(residual, 1024, patterns))
        <= 1.001 * lengths.sum() / 1024
    )
