import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import rows
from tests.llm.corpora import (
    documents,
    generate_prose,
    with_conflicting_columns,
    with_edge_case_rows,
)
from touchline.llm import queries, tokenizing
from touchline.llm.token_counts import (
    PrefixCounter,
    count_tokens,
    longest_prefix_within,
    tokens_in_prefix,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\xa0\u0085\u2003\u3000'é😀語1-.,<|",
    *[
        "  ",
        "\n\n",
        "'re",
        "'ll",
        "'s",
        "'v",
        "the",
        "ing",
        "aaaa",
        "<|endoftext|>",
        "endoftext|>",
    ],
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=14
).map("".join)


def reference_token_count(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False))


def reference_prefix_counts(tokenizer, text):
    return [
        reference_token_count(tokenizer, text[:end]) for end in range(len(text) + 1)
    ]


@pytest.fixture(scope="module")
def counter(tokenizer):
    return PrefixCounter(tokenizer)


@settings(max_examples=600, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=3))
def test_prefix_counts_match_encoding_each_prefix_separately(tokenizer, counter, texts):
    cache = tokenizing.WordCache(lambda words: map(counter.steps, words))
    for text, deltas in zip(
        texts, cache.apply(pa.array(texts)).to_pylist(), strict=True
    ):
        assert [
            0,
            *np.frombuffer(deltas, np.int16).cumsum(),
        ] == reference_prefix_counts(tokenizer, text)


def test_word_cache_resets_when_full(monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 0)
    cache = tokenizing.WordCache(
        lambda words: (word.upper().encode() for word in words)
    )
    texts = pa.array(["skipped", "a b a b", "", "b  c"])[1:]
    for _ in range(2):
        assert cache.apply(texts).to_pylist() == [b"A B A B", b"", b"B  C"]


def test_query_matches_the_tokenizer(spark, small_dir, tokenizer):
    docs_df = queries.read_corpus_table(spark, small_dir, "documents")
    text_by_id = dict(rows(docs_df.select("doc_id", "text")))
    actual = rows(queries.token_counts(spark, small_dir))
    assert [row[0] for row in actual] == list(text_by_id)
    for doc_id, *counts, prefix_length in actual:
        text = text_by_id[doc_id]
        total_tokens = reference_token_count(tokenizer, text_by_id[doc_id])
        assert counts == [len(text.encode()), total_tokens, total_tokens > 512]
        assert reference_token_count(tokenizer, text[:prefix_length]) <= 512
        assert (
            prefix_length == len(text)
            or reference_token_count(tokenizer, text[: prefix_length + 1]) > 512
        )


def test_edge_case_rows(spark, tokenizer):
    records = with_edge_case_rows(
        [generate_prose(100_000, 1), "ab" * 50_000, " " * 20_000, "a<|endoftext|>"]
    )
    counts_df = count_tokens(with_conflicting_columns(documents(spark, records)))
    expected = Counter(
        (doc_id, reference_token_count(tokenizer, text)) for doc_id, text in records
    )
    assert Counter(rows(counts_df.select("doc_id", "n_tokens"))) == expected


def test_stored_prefix_table_supports_lookups(spark, tokenizer):
    text = "They're unbelievably  fond of 😀"
    expected = reference_prefix_counts(tokenizer, text)
    prefix_tokens_col = F.col("prefix_tokens")
    counts_df = count_tokens(
        documents(spark, [(1, text)]), budgets=[0, 3], with_table=True
    )
    actual_df = counts_df.select(
        prefix_tokens_col,
        "chars_within",
        longest_prefix_within(prefix_tokens_col, F.lit(3)),
        *(
            tokens_in_prefix(prefix_tokens_col, F.lit(num_chars))
            for num_chars in (6, 999)
        ),
    )
    prefix_length = len("They're unbelievably")
    assert rows(actual_df) == [
        (expected, [0, prefix_length], prefix_length, expected[6], expected[-1])
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), path)


def test_empty_input(spark):
    assert count_tokens(documents(spark, [])).isEmpty()
