"""Word splitting and hashing utilities.

Words are delimited by ASCII whitespace. On executors, text is handled as UTF-8 bytes, where ``split`` uses exactly
those delimiters and ``lower`` only affects A-Z.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)

# The multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


def split_words(text: Column) -> Column:
    """Split a string column into an array of words. Null produces an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def split_normalized_words(text: bytes) -> list[bytes]:
    """Lowercase A-Z and split ``text`` into words on ASCII whitespace and punctuation."""
    return text.translate(_NORMALIZATION_TABLE).split()


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def combine(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Hash each ordered pair of unsigned 64-bit values."""
    mixed = left * _GOLDEN
    mixed += right
    mixed ^= mixed >> 32
    mixed *= _SCRAMBLE
    mixed ^= mixed >> 29
    return mixed


def reduce_windows(
    values: np.ndarray,
    window_size: int,
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window to one value by merging overlapping halves in log2(window_size) passes."""
    if len(values) < window_size:
        return values[:0]
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = merge(values[:-step], values[step:])
        current_size += step
    return values


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of word ``hashes``. The result is empty for fewer than ``window_size`` words."""
    # Salt with the window size; otherwise "a b c" would collide with "a b b c".
    return reduce_windows(hashes + window_size, window_size, combine)


def find_true_runs(mask: np.ndarray) -> list[list[int]]:
    """Return the ``[start, end)`` range of each maximal run of true values."""
    padded = np.concatenate(([False], mask, [False]))
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2).tolist()
