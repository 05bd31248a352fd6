from collections import Counter

import pytest

import corpus_pipeline
from tests.comparing import rows
from tests.llm.corpora import documents, generate_prose, with_conflicting_columns

# Fake credential for testing.
SECRET = "9f86d081884c7d659a2feaa0c55ad015"


def run_pipeline(spark, data_dir, records):
    docs = with_conflicting_columns(documents(spark, records))
    docs.write.parquet(str(data_dir / "documents.parquet"))
    return corpus_pipeline.run(spark, str(data_dir))


def test_applies_all_stages(spark, tmp_path, tokenizer):
    clean = [(i, generate_prose(100, i), "ab"[i % 2]) for i in range(29)]
    with_secret = (None, f"{generate_prose(99, 'leak')} token={SECRET}", "b")
    duplicates = [clean[1], (50, clean[3][1].lower(), "a")]
    # Synthetic low-quality documents.
    low_quality = [
        (60, " | ".join(generate_prose(100, "junk").split()), "b"),
        (61, None, None),
        (62, "", "c"),
    ]
    pieces_df = run_pipeline(
        spark, tmp_path, [*clean, with_secret, *duplicates, *low_quality]
    )

    packed_counts = Counter(
        (doc_id, tokenizer.decode(ids[:-1]))
        for doc_id, ids in rows(pieces_df.select("doc_id", "ids"))
    )
    # Each source has 15 remaining documents of 100 words; the source weights are 1 and 2.
    source_a = {record[:2] for record in clean[::2]}
    source_b = {record[:2] for record in clean[1::2]} | {
        (None, with_secret[1].replace(SECRET, "[SECRET]"))
    }
    assert source_b <= set(packed_counts) <= source_a | source_b
    assert [
        sum(packed_counts[doc] for doc in source) for source in (source_a, source_b)
    ] == [10, 20]


@pytest.mark.parametrize("records", [[], [(None, None, None)]])
def test_handles_empty_or_null_input(spark, tmp_path, records):
    assert run_pipeline(spark, tmp_path, records).isEmpty()
