"""Compute exact token counts for every prefix of a text using dynamic programming.

Dropping the last token of a byte-pair encoding gives the encoding of the remaining text. A prefix
therefore has one more token than the shorter prefix preceding its last token, and that token is
the only vocabulary entry ending there that can follow the shorter prefix's last token. A single
pass builds a table that answers any truncation or token budget query without re-encoding.
"""

import re
from array import array
from collections.abc import Sequence
from functools import lru_cache
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchline.llm.columns import null_to_empty
from touchline.llm.text_batches import map_texts, append_columns
from touchline.llm.tokenizing import TokenizerFile, WordCache, make_latin_encoder
from touchline.operators.batches import Batches

PAIR_CACHE_SIZE = 1 << 18
LONGEST_SHARED_PREFIX = 32


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    budgets: Sequence[int] = (),
    with_table: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``chars_within`` for each row of ``docs``.

    For each of ``budgets``, ``chars_within`` holds the length in code points of the longest prefix
    with at most that many tokens. ``with_table`` adds ``prefix_tokens``, which can be stored for
    later queries: entry k is the token count of the first k code points.

    The tokenizer must be a byte-level BPE. No special tokens are added, and any already in the text
    count as one token each. Null text is treated as empty, rows with null or duplicate ids are
    counted independently, extra columns are ignored, and empty input gives empty output.
    """
    tokenizer_file = TokenizerFile.read(tokenizer_path)
    if not tokenizer_file.is_byte_level_bpe:
        raise ValueError(
            f"Prefix counts need a plain byte-level BPE tokenizer: {tokenizer_path}"
        )
    if any(budget < 0 for budget in budgets):
        raise ValueError(f"A budget cannot be negative: {budgets}")

    def count_batch_tokens(batches: Batches) -> Batches:
        counter = PrefixCounter(tokenizer_file.load())
        cache = WordCache(lambda words: map(counter.steps, words))
        for batch in batches:
            tables = [
                _decode_prefix_counts(deltas)
                for deltas in cache.apply(batch["text"]).to_pylist()
            ]
            prefix_lengths = [
                [_last_index_within_budget(table, budget) for budget in budgets]
                for table in tables
            ]
            extra_columns = (
                {"prefix_tokens": pa.array(tables, pa.list_(pa.int32()))}
                if with_table
                else {}
            )
            yield append_columns(
                batch.drop_columns("text"),
                n_bytes=pc.binary_length(batch["text"]).cast(pa.int64()),
                n_tokens=np.array([table[-1] for table in tables], np.int64),
                chars_within=pa.array(prefix_lengths, pa.list_(pa.int64())),
                **extra_columns,
            )

    added_ddl = "n_bytes bigint, n_tokens bigint, chars_within array<bigint>"
    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    return map_texts(
        texts,
        count_batch_tokens,
        f"{added_ddl}, prefix_tokens array<int>" if with_table else added_ddl,
    )


def tokens_in_prefix(table: Column, num_chars: Column) -> Column:
    """Look up the token count of the first ``num_chars`` code points, capped at the text length."""
    return F.get(table, F.least(num_chars, F.size(table) - 1).cast("int"))


def longest_prefix_within(table: Column, budget: Column) -> Column:
    """Look up the length in code points of the longest prefix with at most ``budget`` tokens.

    Counts can decrease as a word is completed, so a shorter prefix may still exceed the budget.
    """
    return F.array_max(
        F.transform(table, lambda tokens, chars: F.when(tokens <= budget, chars))
    )


class PrefixCounter:
    """Computes prefix token counts for a byte-level BPE tokenizer using dynamic programming."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        self._vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        self._can_follow = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)
        special_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        longest_first = map(re.escape, sorted(special_tokens, key=len, reverse=True))
        self._special = re.compile("|".join(longest_first) or "(?!)")
        self._spell = make_latin_encoder(tokenizer)
        # The previous pre-token, with the last token and token count of each of its prefixes.
        self._symbols = ""
        self._last_tokens = [""]
        self._counts = [0]

    def steps(self, text: str) -> bytes:
        """Return the token count delta at each code point, packed as 16-bit integers."""
        if symbols := self._spell(text):
            counts = self._count_by_code_point(symbols, text)
        else:
            counts, start = [0], 0
            for match in self._special.finditer(text):
                # A special token counts as ordinary text until its last character.
                self._extend(counts, text[start : match.end() - 1])
                counts.append(counts[match.start()] + 1)
                start = match.end()
            self._extend(counts, text[start:])
        return array("h", map(sub, counts[1:], counts)).tobytes()

    def _extend(self, counts: list[int], text: str) -> None:
        """Append the token count after each code point of a text without special tokens."""
        offset, prev_start = len(counts) - 1, 0
        base_count = prev_base_count = counts[-1]
        for symbols, (start, stop) in self._split(text):
            pretoken_counts = self._count_by_code_point(symbols, text[start:stop])
            counts += [base_count + count for count in pretoken_counts[1:]]
            # Truncating near the start of a pre-token can change the split: a partial "'re" is
            # not a contraction, and trailing whitespace merges with the preceding whitespace.
            if text[start] == "'" or (start and text[start - 1 : start + 1].isspace()):
                for end in range(start + 1, min(start + 2, stop) + 1):
                    tail = self._split(text[prev_start:end])
                    tail_count = sum(
                        self._count_by_byte(pretoken)[-1] for pretoken, _ in tail
                    )
                    counts[offset + end] = prev_base_count + tail_count
            prev_start, prev_base_count, base_count = (
                start,
                base_count,
                base_count + pretoken_counts[-1],
            )

    def _count_by_code_point(self, symbols: str, pretoken: str) -> list[int]:
        by_byte = self._count_by_byte(symbols)
        if pretoken.isascii():
            return by_byte
        return [
            by_byte[end]
            for end in accumulate(map(len, map(str.encode, pretoken)), initial=0)
        ]

    def _count_by_byte(self, symbols: str) -> list[int]:
        """Count tokens per prefix of a pre-token, reusing any prefix shared with the last one."""
        vocabulary = self._vocabulary
        can_follow = self._can_follow
        shared_len = min(len(symbols), len(self._symbols), LONGEST_SHARED_PREFIX)
        while not symbols.startswith(self._symbols[:shared_len]):
            shared_len -= 1
        last_tokens = self._last_tokens[: shared_len + 1]
        counts = self._counts[: shared_len + 1]
        for end in range(shared_len + 1, len(symbols) + 1):
            for start in range(end - 1, -1, -1):
                token = symbols[start:end]
                if token in vocabulary and can_follow(last_tokens[start], token):
                    break
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        self._symbols, self._last_tokens, self._counts = symbols, last_tokens, counts
        return counts

    def _stay_apart(self, first: str, second: str) -> bool:
        """Check whether encoding the concatenation of two tokens yields the same tokens."""
        tokens = [token.value for token in self._merge(first + second)]
        return tokens == ([first, second] if first else [second])


def _decode_prefix_counts(deltas: bytes) -> np.ndarray:
    return np.frombuffer(bytes(2) + deltas, np.int16).cumsum(dtype=np.int32)


def _last_index_within_budget(table: np.ndarray, budget: int) -> int:
    return np.flatnonzero(table <= budget)[-1].item()
