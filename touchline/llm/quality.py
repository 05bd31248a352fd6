"""Quality filtering by weak supervision.

Each rule is a labelling function that checks one text signal and votes good, votes bad or abstains.
No ground-truth labels are needed: expectation-maximisation estimates each rule's accuracy from
agreement between rules across the corpus. Documents are then scored by their posterior probability
of being good, so a single bad vote from an unreliable rule does not drop a document.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.columns import WORD_PATTERN, count_matches, let, null_to_empty
from touchline.llm.rows import row_struct
from touchline.sources.folders import checkpoint_to_shared_folder

GOOD, ABSTAIN, BAD = 1, 0, -1

# Hard filters: a document that fails either one is dropped regardless of the votes.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Label model priors, and their weight as a pseudo-count of documents.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ACCURACY_ON_GOOD = 0.98
PRIOR_ACCURACY_ON_BAD = 0.4
PRIOR_DOCUMENTS = 10
MAX_ITERATIONS = 500
TOLERANCE = 1e-9

SYMBOL_PATTERN = r"[#*$%&|<>]"
NON_LETTER_PATTERN = r"[^\s\p{L}\p{M}]"
# Letters, optionally joined by hyphens or apostrophes and surrounded by ordinary punctuation.
PLAIN_WORD_PATTERN = (
    r"""^["'(\p{Pi}¿¡]?\p{L}[\p{L}\p{M}'’-]*+[.,;:!?]?(?:["')\p{Pf}][.,;:]?)?$"""
)
SENTENCE_END_PATTERN = r"""[.!?…。"')\p{Pf}]\s*+$"""


@dataclass(frozen=True)
class Rule:
    """A rule that votes good if its signal is within ``good`` and bad if outside ``tolerable``.

    The signal is the ``count`` column, divided by the ``per`` column if given. The rule abstains
    when the signal falls between the two ranges or the divisor is zero.
    """

    count: str
    per: str | None
    good: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        """Return this rule's vote for a row produced by ``compute_text_signals``."""
        signal = F.try_divide(self.count, self.per or F.lit(1))
        return (
            F.when(signal.between(*self.good), GOOD)
            .when(~signal.between(*self.tolerable), BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("n_words", None, good=(100, math.inf), tolerable=(25, math.inf)),
    Rule("word_chars", "n_words", good=(4, 7), tolerable=(3, 10)),
    Rule("n_symbols", "n_words", good=(0, 0.02), tolerable=(0, 0.1)),
    Rule("n_dup_lines", "n_lines", good=(0, 0.1), tolerable=(0, 0.4)),
    Rule("n_repeat_words", "n_words", good=(0, 0.1), tolerable=(0, 0.35)),
    Rule("n_stutters", "n_words", good=(0, 0.05), tolerable=(0, 0.2)),
    Rule("n_non_letters", "word_chars", good=(0, 0.1), tolerable=(0, 0.25)),
    Rule("n_capitals", "word_chars", good=(0, 0.1), tolerable=(0, 0.4)),
    Rule("n_odd_words", "n_words", good=(0, 0.1), tolerable=(0, 0.25)),
    Rule("n_letterless_words", "n_words", good=(0, 0.05), tolerable=(0, 0.2)),
    Rule("n_ended_lines", "n_lines", good=(0.95, 1), tolerable=(0.3, 1)),
)


@dataclass(frozen=True)
class LabelModel:
    """A model of the fraction of good documents and each rule's per-class accuracy.

    Votes are assumed conditionally independent given the true label. Abstentions carry no evidence.
    """

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> Self:
        """Fit the model by expectation-maximisation on vote patterns and their document counts."""
        model = cls._maximise(patterns, 0 * counts, 0 * counts)
        posteriors = model._expect(patterns)
        for _ in range(MAX_ITERATIONS):
            model = cls._maximise(
                patterns, counts * posteriors, counts * (1 - posteriors)
            )
            previous = posteriors
            posteriors = model._expect(patterns)
            if np.abs(posteriors - previous).max(initial=0) < TOLERANCE:
                break
        return model

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        prior, good_llr, bad_llr = self._log_odds()
        evidence = (
            F.when(votes[i] == GOOD, good).when(votes[i] == BAD, bad).otherwise(0.0)
            for i, (good, bad) in enumerate(
                zip(good_llr.tolist(), bad_llr.tolist(), strict=True)
            )
        )
        return 1 / (1 + F.exp(-sum(evidence, F.lit(prior))))

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        return (
            math.log(self.good_share / (1 - self.good_share)),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def _expect(self, patterns: np.ndarray) -> np.ndarray:
        prior, good_llr, bad_llr = self._log_odds()
        return 1 / (
            1
            + np.exp(
                -prior - (patterns == GOOD) @ good_llr - (patterns == BAD) @ bad_llr
            )
        )

    @classmethod
    def _maximise(
        cls, patterns: np.ndarray, n_good: np.ndarray, n_bad: np.ndarray
    ) -> Self:
        def smoothed_rate(
            successes: np.ndarray, trials: np.ndarray, prior: float
        ) -> np.ndarray:
            return (successes + PRIOR_DOCUMENTS * prior) / (trials + PRIOR_DOCUMENTS)

        voted = patterns != ABSTAIN
        sensitivity = smoothed_rate(
            n_good @ (patterns == GOOD), n_good @ voted, PRIOR_ACCURACY_ON_GOOD
        )
        specificity = smoothed_rate(
            n_bad @ (patterns == BAD), n_bad @ voted, PRIOR_ACCURACY_ON_BAD
        )
        # Constrain each rule to be no worse than chance, which prevents label switching.
        specificity = np.maximum(specificity, 1 - sensitivity)
        return cls(
            smoothed_rate(n_good.sum(), (n_good + n_bad).sum(), PRIOR_GOOD_SHARE),
            sensitivity,
            specificity,
        )


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, text signals, quality score and filter decision for each input row.

    ``votes`` holds one vote per rule and ``quality`` is the posterior. ``kept`` is true if that is
    at least ``threshold``, unless the text is too short or repetitive (``base_failed``).

    Null text has no words and fails the hard filters. Null ids and duplicate rows are scored
    normally. Extra columns are ignored, and empty input returns an empty result.
    """
    return _with_quality_scores(
        compute_text_signals(docs, F.col("doc_id")), rules, threshold
    )


def filter_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that pass ``score_quality``, with all columns. Text is not shuffled."""
    return (
        _with_quality_scores(compute_text_signals(docs, row_struct()), rules, threshold)
        .filter("kept")
        .select("row.*")
    )


def fit_label_model(signals: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate rule accuracies from the full output of ``compute_text_signals``.

    Only vote pattern counts are collected to the driver: at most 3 ** len(rules) rows.
    """
    pattern_counts = sorted(signals.groupBy(_rule_votes(rules)).count().collect())
    patterns = np.array([votes for votes, _ in pattern_counts]).reshape(-1, len(rules))
    return LabelModel.fit(
        patterns, np.array([count for _, count in pattern_counts], float)
    )


def compute_text_signals(docs: DataFrame, passthrough: Column) -> DataFrame:
    """Return the ``passthrough`` column and the full-text counts that the rules vote on.

    Blank lines are ignored. ``n_repeat_words`` counts words covered by a trigram that occurs more
    than once in the text, and ``n_stutters`` counts words equal to the preceding word.
    """
    text, words, lines, irregular_words = map(
        F.col, ("text", "words", "lines", "odd_words")
    )
    signals = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_matches(text, SYMBOL_PATTERN),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_ended_lines": F.size(
            F.filter(lines, lambda line: line.rlike(SENTENCE_END_PATTERN))
        ),
        "n_stutters": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_non_letters": count_matches(text, NON_LETTER_PATTERN),
        "n_capitals": count_matches(text, r"\p{Lu}"),
        "n_odd_words": F.size(irregular_words),
        "n_letterless_words": F.size(
            F.filter(irregular_words, lambda word: ~word.rlike(r"\p{L}"))
        ),
    }
    return (
        docs.select(
            F.struct(passthrough).alias("carried"), null_to_empty("text").alias("text")
        )
        .withColumn("words", F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0))
        .withColumn(
            "lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
        )
        .withColumn(
            "odd_words", F.filter(words, lambda word: ~word.rlike(PLAIN_WORD_PATTERN))
        )
        .select(
            "carried.*",
            *(count.cast("long").alias(name) for name, count in signals.items())
        )
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams. Sorting makes duplicates adjacent, costing O(n log n)."""

    def build_trigram(last_word: Column, start: Column) -> Column:
        trigram = F.concat_ws(" ", words[start], words[start + 1], last_word)
        return F.struct(trigram.alias("wording"), start.alias("start"))

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            previous = F.get(trigrams, i - 1)
            following = F.get(trigrams, i + 1)
            return (trigram.wording == previous.wording) | (
                trigram.wording == following.wording
            )

        duplicates = F.filter(trigrams, is_duplicate)
        positions = F.transform(
            duplicates, lambda trigram: F.sequence(trigram.start, trigram.start + 2)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    return let(
        F.sort_array(F.transform(F.slice(words, 3, F.size(words)), build_trigram)),
        count_covered_words,
    )


def _rule_votes(rules: Sequence[Rule]) -> Column:
    return F.array(*(rule.vote() for rule in rules)).alias("votes")


def _with_quality_scores(
    signals: DataFrame, rules: Sequence[Rule], threshold: float
) -> DataFrame:
    signals = checkpoint_to_shared_folder(signals)
    model = fit_label_model(signals, rules)
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (
        signals.select("*", _rule_votes(rules))
        .withColumn("quality", model.posterior(F.col("votes")))
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive)
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
    )
