"""Tokenizer loading, and a cache that processes each distinct word in a batch only once."""

import json
import os
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import batched
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
WORD_BATCH_SIZE = 8192
MEMO_BYTES = 96 << 20
# Python's overhead per dictionary entry, excluding the contents of its key and value.
CACHE_ENTRY_BYTES = 150

LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
LATIN_CODE_POINTS = range(ord("ɏ") + 1)
# An added token of this form cannot occur inside a Latin word or be split by ``WordCache``.
BRACKETED_NAME = re.compile(r"<[^\s.,]+>")


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a ``tokenizers`` file, serialized with tasks so executors need no copy."""

    content: str
    is_byte_level_bpe: bool

    @classmethod
    def read(cls, path: str | None = None) -> Self:
        """Read ``path``, defaulting to the 50k byte-level vocabulary in ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        content = Path(path).read_text(encoding="utf-8")
        return cls(content, _is_byte_level_bpe(json.loads(content)))

    def load(self) -> Tokenizer:
        """Load the tokenizer with truncation, padding and (by default) parallelism disabled."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def make_latin_encoder(tokenizer: Tokenizer) -> Callable[[str], str | None]:
    """Build a function that maps a Latin-script word to its byte symbols, and other text to None.

    Such a word is always a single pre-token, so the expensive pre-tokenizer call can be skipped.
    """
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    symbols = [pre_tokenize(chr(code_point))[0][0] for code_point in LATIN_CODE_POINTS]
    return lambda word: LATIN_WORD.fullmatch(word) and word.translate(symbols)


class WordCache:
    """Applies a word-to-bytes function to whole texts, keeping results in a size-bounded cache.

    A word ends where a space or line feed follows a visible character, or where a full stop or
    comma follows a letter. Byte-level BPE never merges across these boundaries, so a text's tokens
    are exactly those of its words. Cache misses are passed to the function in sorted order.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable[bytes]]) -> None:
        self._compute = compute
        self._known: dict[str, bytes] = {}
        self._bytes = 0

    def apply(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """Return the concatenated per-word results for each text."""
        words, word_offsets = _split_words(texts.cast(pa.large_string()))
        encoded = words.dictionary_encode()
        results = self._look_up(encoded.dictionary.to_pylist())
        offsets, data = _to_buffers(
            pa.array(results, pa.large_binary()).take(encoded.indices)
        )
        return _from_buffers(pa.large_binary(), offsets[word_offsets], data)

    def _look_up(self, words: list[str]) -> list[bytes]:
        if self._bytes > MEMO_BYTES:
            self._known, self._bytes = {}, 0
        cache = self._known
        for batch in batched(
            sorted(word for word in words if word not in cache), WORD_BATCH_SIZE
        ):
            results = list(self._compute(list(batch)))
            cache.update(zip(batch, results, strict=True))
            self._bytes += (
                CACHE_ENTRY_BYTES * len(batch)
                + sum(map(len, batch))
                + sum(map(len, results))
            )
        return [cache[word] for word in words]


def _is_byte_level_bpe(config: dict) -> bool:
    """Check that the tokenizer uses only standard byte-level pre-tokenization and BPE merges."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    added_tokens = config["added_tokens"]
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(BRACKETED_NAME.fullmatch(token["content"]) for token in added_tokens)
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    )


def _split_words(texts: pa.LargeStringArray) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words and each text's offset into it, plus the final end offset."""
    offsets, data = _to_buffers(texts)
    # Printable ASCII and two-byte characters from U+00C0 up are known to be visible. Missing
    # a boundary after any other character is harmless.
    ends_visible = (data > 0x20) & (data < 0x7F)
    ends_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        ends_visible[:-1] & is_whitespace[1:] | is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _from_buffers(pa.large_string(), boundaries, data), np.searchsorted(
        boundaries, offsets
    )


def _to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _from_buffers(kind: pa.DataType, offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)
