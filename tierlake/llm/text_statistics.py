"""Text quality statistics for detecting menus, all-caps text, symbol noise and repetition in space-delimited languages."""

from __future__ import annotations

import string
from collections import Counter
from operator import eq

import pyarrow as pa
from pyspark.sql import Column

from tierlake.llm.arrays import batched_udf, to_utf8_bytes

_PUNCTUATION = ".,;:?'\"()-"
_CHARACTER_CLASSES = {
    "upper_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "punctuation_share": _PUNCTUATION,
    "symbol_share": "".join(
        symbol for symbol in string.punctuation if symbol not in _PUNCTUATION
    ),
}
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 20


def text_statistics(text: Column) -> Column:
    """Return statistics for the full text as a struct of doubles. All fields are zero for empty or null text."""
    return batched_udf(
        _compute_batch_statistics,
        ", ".join(f"{name} double" for name in _compute_statistics(b"")),
    )(text)


def _compute_batch_statistics(texts: pa.Array) -> pa.Array:
    return pa.array([_compute_statistics(text) for text in to_utf8_bytes(texts)])


def _compute_statistics(text: bytes) -> dict[str, float]:
    words = text.lower().split()
    lines = [line for line in text.splitlines() if line.strip()]
    word_counts = Counter(words)
    length_counts = Counter(map(len, words))
    n_bytes = max(len(text), 1)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    n_trigrams = max(len(words) - 2, 0)
    n_short_words = sum(
        n
        for word, n in word_counts.items()
        if len(word) <= _SHORT_WORD_BYTES and word.isalpha()
    )
    return {
        "n_words": float(len(words)),
        "words_per_line": len(words) / n_lines,
        "mean_word_bytes": sum(length * n for length, n in length_counts.items())
        / n_words,
        "short_word_share": n_short_words / n_words,
        "long_word_share": sum(
            n for length, n in length_counts.items() if length >= _LONG_WORD_BYTES
        )
        / n_words,
        "repeated_word_share": (len(words) - len(word_counts)) / n_words,
        "top_word_share": (max(word_counts.values(), default=1) - 1) / n_words,
        "stutter_share": sum(map(eq, words, words[1:])) / n_words,
        "repeated_trigram_share": (
            n_trigrams - len(set(zip(words, words[1:], words[2:])))
        )
        / n_words,
        "repeated_line_share": (len(lines) - len(set(lines))) / n_lines,
        **{
            name: _count_bytes(text, chars) / n_bytes
            for name, chars in _CHARACTER_CLASSES.items()
        },
    }


def _count_bytes(text: bytes, chars: str) -> int:
    return len(text) - len(text.translate(None, chars.encode()))
