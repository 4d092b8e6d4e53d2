"""Character n-gram extraction and language models backed by sorted hash arrays."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tierlake.llm.arrays import counts_to_offsets, run_start_mask, to_utf8_bytes

_SPACE = ord(" ")
_NGRAMS_PER_BLOCK = 1 << 21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class EncodedTexts:
    """Texts encoded as a flat array of code points, normalized to lowercase words each followed by one space.

    Each text is left-padded with ``order - 1`` spaces as context for its first letter. Padding is never predicted.
    """

    points: np.ndarray
    origins: np.ndarray
    order: int

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> EncodedTexts:
        decoded = (text.decode(errors="replace") for text in to_utf8_bytes(texts))
        padded = [
            f"{' ' * (order - 1)}{text if any(map(str.isalpha, text)) else ''} "
            for text in decoded
        ]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        alphabet = np.flatnonzero(np.bincount(code_points))
        normalization_table = np.zeros(alphabet[-1] + 1, np.uint32)
        normalization_table[alphabet] = [
            _normalize_character(chr(code_point)) for code_point in alphabet
        ]
        code_points = normalization_table[code_points]

        is_letter = code_points != _SPACE
        keep = is_letter | np.roll(is_letter, 1)
        offsets = counts_to_offsets([len(text) for text in padded])[:-1]
        keep[offsets[:, None] + np.arange(order - 1)] = True
        return cls(
            code_points[keep],
            counts_to_offsets(np.add.reduceat(keep, offsets, dtype=np.int32)),
            order,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of predicted symbols per text, or 0 for a text with no letters."""
        return np.diff(self.origins) - (self.order - 1)

    def grams(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each block's start offset, distinct n-grams (one per row) and n-gram row index for each position."""
        if len(self.points) < self.order:
            return
        windows = sliding_window_view(self.points, self.order)
        for start in range(0, len(windows), _NGRAMS_PER_BLOCK):
            block = windows[start : start + _NGRAMS_PER_BLOCK]
            encoded = pa.array(hash_ngrams(block)).dictionary_encode()
            ngram_ids = encoded.indices.to_numpy().astype(np.intp)
            unique_positions = np.empty(len(encoded.dictionary), np.intp)
            unique_positions[ngram_ids] = np.arange(len(ngram_ids))
            yield start, block[unique_positions], ngram_ids


@dataclass(frozen=True)
class HashArray:
    """A hash-to-value lookup table that uses binary search over sorted hashes."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def summing(cls, hashes: np.ndarray, values: np.ndarray) -> HashArray:
        unique_hashes, inverse_indices = np.unique(hashes, return_inverse=True)
        return cls(unique_hashes, np.bincount(inverse_indices, values))

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value for each hash, or 0 if it is not found."""
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], 0.0)


@dataclass(frozen=True)
class CharacterModel:
    """An interpolated character n-gram model.

    ``spent`` holds each context's total discounted probability. The remaining probability mass is the backoff
    weight applied to the next lower-order distribution.
    """

    discounted: HashArray
    spent: HashArray

    @classmethod
    def of(cls, ngrams: Sequence[str], probabilities: np.ndarray) -> CharacterModel:
        """Build a model from n-grams of all orders and their discounted conditional probabilities."""
        ngrams = np.array(ngrams, str)
        orders = np.strings.str_len(ngrams)
        tables = [
            ngrams[orders == n].astype(f"U{n}").view(np.uint32).reshape(-1, n)
            for n in np.unique(orders)
        ]
        probabilities = probabilities[np.argsort(orders, kind="stable")]
        return cls(
            HashArray.summing(
                np.concatenate([hash_ngrams(table) for table in tables]), probabilities
            ),
            HashArray.summing(
                np.concatenate([hash_ngrams(table[:, :-1]) for table in tables]),
                probabilities,
            ),
        )

    def probabilities(self, ngrams: np.ndarray, alphabet_size: int) -> np.ndarray:
        """Return the conditional probability of each n-gram's last symbol given its context."""
        probability = np.full(len(ngrams), 1 / alphabet_size)
        for order in range(1, ngrams.shape[1] + 1):
            backoff_weight = 1 - self.spent.get(hash_ngrams(ngrams[:, -order:-1]))
            probability = (
                self.discounted.get(hash_ngrams(ngrams[:, -order:]))
                + backoff_weight * probability
            )
        return probability


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(ngrams), np.uint64)
    for symbols in ngrams.T:
        hashes *= _HASH_MULTIPLIER
        hashes += symbols
    return hashes


def count_ngrams(texts: EncodedTexts) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the distinct n-grams and their counts for each block."""
    for _, ngrams, ngram_ids in texts.grams():
        mask = _non_padding_mask(ngrams)
        yield pa.array(
            ngrams[mask].view(f"U{texts.order}").ravel(), pa.string()
        ), np.bincount(ngram_ids)[mask]


def cross_entropies(
    texts: EncodedTexts, models: Sequence[CharacterModel], alphabet_size: int
) -> np.ndarray:
    """Return cross-entropy in bits per symbol, with one row per text and one column per model."""
    bits = np.zeros((len(texts.counts), len(models)))
    text_ids = np.repeat(np.arange(len(bits), dtype=np.int32), np.diff(texts.origins))
    for start, ngrams, ngram_ids in texts.grams():
        text_starts = np.flatnonzero(
            run_start_mask(text_ids[start : start + len(ngram_ids)])
        )
        for model_index, model in enumerate(models):
            surprisal = -np.log2(
                model.probabilities(ngrams, alphabet_size)
            ) * _non_padding_mask(ngrams)
            bits[text_ids[start + text_starts], model_index] += np.add.reduceat(
                surprisal[ngram_ids], text_starts
            )
    return bits / np.maximum(texts.counts, 1)[:, None]


def _normalize_character(character: str) -> int:
    """Return the lowercase code point for a letter, or the space code point otherwise.

    Combining marks count as letters, since many scripts use them for vowels.
    """
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def _non_padding_mask(ngrams: np.ndarray) -> np.ndarray:
    """Return a mask that excludes n-grams ending in padding, the only ones that end in two spaces."""
    return (ngrams[:, -2:] != _SPACE).any(axis=1)
