from collections import Counter

import numpy as np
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
from touchline.llm.quality import BAD, GOOD, LabelModel, filter_quality, score_quality

BASE_SIGNAL_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_indices = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_indices),
        len(words) < 50 or 100 * len(repeated_indices) > 50 * len(words),
    )


def make_corrupted_text(seed):
    # Synthetic low-quality text: prose with symbols after or between all its words.
    return ("### " if seed % 2 else " | ").join(generate_prose(150, seed).split())


def test_base_signals_match_brute_force(spark):
    half_repeated = " ".join(
        [generate_prose(25, 1), generate_prose(50, 2), generate_prose(25, 1)]
    )
    texts = [
        generate_prose(49, 3),
        generate_prose(50, 4),
        half_repeated,
        "x x x x",
        "a\n\n \n \na\na \n#<a>\r\n#<a>",
    ]
    records = with_edge_case_rows(
        [*texts, generate_prose(60_000, 5) + " spam" * 40_000]
    )
    scored_df = score_quality(with_conflicting_columns(documents(spark, records)))
    expected = Counter(
        (doc_id, *reference_base_signals(text)) for doc_id, text in records
    )
    assert Counter(rows(scored_df.select("doc_id", *BASE_SIGNAL_COLUMNS))) == expected
    assert scored_df.filter("base_failed AND kept").isEmpty()


def test_filter_tolerates_one_bad_vote_but_not_several(spark):
    without_full_stops = generate_prose(150, "plain").replace(".", "")
    clean = list(
        enumerate(
            [without_full_stops, *(generate_prose(150, seed) for seed in range(60))]
        )
    )
    corrupted = [(100 + seed, make_corrupted_text(seed)) for seed in range(12)]
    docs_df = with_conflicting_columns(
        documents(spark, [*clean, *corrupted, clean[1], (200, None)])
    )
    assert BAD in score_quality(docs_df).filter("doc_id = 0").first().votes
    assert rows(filter_quality(docs_df)) == rows(docs_df.filter("doc_id < 100"))


@pytest.mark.parametrize("clean", [True, False])
def test_single_class_corpus_gets_a_single_label(spark, clean):
    texts = [
        generate_prose(60 + 9 * seed, seed) if clean else make_corrupted_text(seed)
        for seed in range(40)
    ]
    predictions_df = score_quality(documents(spark, list(enumerate(texts)))).select(
        "kept"
    )
    assert set(rows(predictions_df)) == {(clean,)}


def test_accuracies_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.7, 0.99, 0.8])
    accuracy_on_bad = np.array([0.9, 0.6, 0.7, 0.3, 0.85])
    is_good = rng.random((200_000, 1)) < 0.7
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, GOOD, BAD) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.01)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)


def test_predictions_agree_with_held_out_labels(spark, small_dir):
    labels_df = queries.read_corpus_table(spark, small_dir, "labels").withColumnRenamed(
        "quality", "y"
    )
    scored_df = (
        queries.quality_rules(spark, small_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = Counter(rows(scored_df.select("y", "kept")))
    assert confusion_matrix[1, True] >= 99 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] >= max(10, 19 * confusion_matrix[0, True])


def test_empty_input(spark):
    assert score_quality(documents(spark, [])).isEmpty()
