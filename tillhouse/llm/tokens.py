"""Byte-level BPE tokenization using a tiktoken-format rank file."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from pathlib import Path

import tiktoken

# GPT-2's pre-tokenization pattern, applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CACHED_WORDS, _LONGEST_CACHED_WORD = 600_000, 64
_MAX_MERGE_RUN_LENGTH = 50_000


def read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    """Read the local file ``path``, defaulting to ``default_name`` in the ``TOKENIZER_DIR`` directory."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the path of a tokenizer, or set TOKENIZER_DIR to the folder with {default_name}."
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


class Tokenizer:
    """BPE document tokenizer. Special tokens are encoded as plain text; the end-of-text id is the highest rank + 1.

    Tokens never cross the boundary before a word's leading space, so token counts are computed per word and cached.
    Words longer than 50,000 characters are encoded in chunks of that length because BPE merging is quadratic.
    """

    def __init__(self, rank_file: bytes) -> None:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file.splitlines())
        }
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._length_after_space = _WordCache(
            lambda word: len(self._encode(" " + word))
        )
        self.end_of_text = max(ranks.values()) + 1

    def encode(self, text: str) -> list[int]:
        """Return the token ids of ``text``, followed by the end-of-text id."""
        first, *rest = words = _split_before_words(text)
        if max(map(len, words)) < _MAX_MERGE_RUN_LENGTH:
            return [*self._encoding.encode_ordinary(text), self.end_of_text]
        return [
            *self._encode(first),
            *(token for word in rest for token in self._encode(" " + word)),
            self.end_of_text,
        ]

    def count(self, text: str) -> int:
        """Return the number of tokens in ``encode(text)``."""
        words = iter(_split_before_words(text))
        return (
            len(self._encode(next(words)))
            + sum(map(self._length_after_space.__getitem__, words))
            + 1
        )

    def _encode(self, word: str) -> list[int]:
        if len(word) <= _MAX_MERGE_RUN_LENGTH:
            return self._encoding.encode_ordinary(word)
        chunks = (
            word[start : start + _MAX_MERGE_RUN_LENGTH]
            for start in range(0, len(word), _MAX_MERGE_RUN_LENGTH)
        )
        return [token for chunk in chunks for token in self._encode(chunk)]


class _WordCache(dict):
    """Bounded cache of ``compute`` results for short words. A cache hit is a plain dict lookup."""

    def __init__(self, compute: Callable[[str], int]) -> None:
        self._compute = compute

    def __missing__(self, word: str) -> int:
        value = self._compute(word)
        if len(self) >= _CACHED_WORDS:
            self.clear()
        if len(word) <= _LONGEST_CACHED_WORD:
            self[word] = value
        return value


def _split_before_words(text: str) -> list[str]:
    """Split ``text`` on spaces followed by non-whitespace. For most texts, a plain split on spaces is equivalent."""
    return (
        re.split(r" (?=\S)", text) if re.search(r" (?!\S)", text) else text.split(" ")
    )
