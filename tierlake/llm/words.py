"""Vectorized word tokenization and shingle hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Container
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from tierlake.llm.arrays import lengths, counts_to_offsets, concat_ranges, to_utf8_bytes

_SPACE = ord(" ")
# Use the same seed as Spark's xxhash64 so that hashes match those computed in SQL.
_SEED = 42
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# XXH64 primes and the input length at which it switches to processing stripes.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
_STRIPE_BYTES = 32


def _build_translation_table(separators: Container[int]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    return bytes(_SPACE if byte in separators else byte for byte in range(256)).lower()


WHITESPACE_TRANSLATION = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TRANSLATION = _build_translation_table(
    [byte for byte in range(128) if not chr(byte).isalnum()]
)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    Text ``t`` contains words ``bounds[t]:bounds[t + 1]``. Word ``w`` and its trailing space are stored in
    ``joined[offsets[w]:offsets[w + 1]]``; the word's byte range in its source text is ``begins[w]:ends[w]``.
    """

    joined: bytes
    offsets: np.ndarray
    bounds: np.ndarray
    begins: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, translation_table: bytes = WHITESPACE_TRANSLATION
    ) -> Words:
        data = np.frombuffer(
            b" ".join([*to_utf8_bytes(texts), b""]).translate(translation_table),
            np.uint8,
        )
        word_mask = data != _SPACE
        begins, ends = (
            np.flatnonzero(np.diff(word_mask, prepend=False)).reshape(-1, 2).T
        )
        text_offsets = counts_to_offsets(lengths(texts) + 1)
        bounds = np.searchsorted(begins, text_offsets)
        base_offsets = np.repeat(text_offsets[:-1], np.diff(bounds))
        word_mask[ends] = True
        return cls(
            data[word_mask].tobytes(),
            counts_to_offsets(ends - begins + 1),
            bounds,
            begins - base_offsets,
            ends - base_offsets,
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """``begins`` and ``ends`` with the text index in the upper 32 bits, so both are sorted across the batch."""
        text_prefixes = np.repeat(np.arange(len(self.counts)) << 32, self.counts)
        return text_prefixes | self.begins, text_prefixes | self.ends

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.joined)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.begins), buffers)

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the XXH64 hash of the space-joined words in each word index range ``[start, stop)``."""
        joined = self.joined
        digest = xxhash.xxh64_intdigest
        spans = zip(self.offsets[starts].data, (self.offsets[stops] - 1).data)
        return np.fromiter(
            (digest(joined[begin:end], _SEED) for begin, end in spans),
            np.uint64,
            len(starts),
        )

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes of all ``size``-word shingles and per-text offsets. A shorter non-empty text is one shingle."""
        counts = np.maximum(self.counts - size + 1, self.counts > 0)
        starts = concat_ranges(self.bounds[:-1], counts)
        return self.hashes(
            starts, np.minimum(starts + size, np.repeat(self.bounds[1:], counts))
        ), counts_to_offsets(counts)

    def rolling_shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`shingles`, but with a much faster polynomial rolling hash. Texts under ``size`` words yield none."""
        counts = (self.counts - size + 1).clip(0)
        return _rolling_hashes(self._word_hashes(slice(None)), size)[
            concat_ranges(self.bounds[:-1], counts)
        ], counts_to_offsets(counts)

    def rolling_shingles_at(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Return the :meth:`rolling_shingles` hashes starting at the given word indices, hashing only the words needed."""
        word_mask = np.zeros(len(self.begins), bool)
        for offset in range(size):
            word_mask[offset:][starts] = True
        word_indices = np.flatnonzero(word_mask)
        return _rolling_hashes(self._word_hashes(word_indices), size)[
            np.searchsorted(word_indices, starts)
        ]

    def _word_hashes(self, word_indices: np.ndarray | slice) -> np.ndarray:
        """Return the unseeded XXH64 hash of each word plus its trailing space. Short words are batched by length."""
        starts = self.offsets[:-1][word_indices]
        stops = self.offsets[1:][word_indices]
        sizes = np.minimum(stops - starts, _STRIPE_BYTES).astype(np.uint8)
        split_points = np.bincount(sizes, minlength=_STRIPE_BYTES).cumsum()[
            :_STRIPE_BYTES
        ]
        *short_buckets, long_bucket = np.split(
            np.argsort(sizes, kind="stable"), split_points
        )
        hashes = np.empty(len(sizes), np.uint64)
        for size, bucket in enumerate(short_buckets):
            if len(bucket):
                hashes[bucket] = _xxh64_short(self.joined, starts[bucket], size)
        spans = zip(starts[long_bucket].data, stops[long_bucket].data)
        hashes[long_bucket] = np.fromiter(
            (xxhash.xxh64_intdigest(self.joined[begin:end]) for begin, end in spans),
            np.uint64,
        )
        return hashes


def _rolling_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    hashes = word_hashes[: max(0, len(word_hashes) - size + 1)].copy()
    for offset in range(1, size):
        hashes *= _MULTIPLIER
        hashes += word_hashes[offset : offset + len(hashes)]
    return hashes


def _xxh64_short(data: bytes, starts: np.ndarray, size: int) -> np.ndarray:
    """Return the unseeded XXH64 hash of ``size`` bytes at each start offset. ``size`` must be less than one stripe."""

    def read_uint(offset: int, width: int) -> np.ndarray:
        return np.ndarray(
            len(data) - offset - width + 1, f"<u{width}", data, offset, (1,)
        )[starts].astype(np.uint64)

    def rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
        return values << bits | values >> 64 - bits

    hashes = np.full(len(starts), _P5 + size, np.uint64)
    for offset in range(0, size - 7, 8):
        hashes = (
            rotate_left(hashes ^ rotate_left(read_uint(offset, 8) * _P2, 31) * _P1, 27)
            * _P1
            + _P4
        )
    if size & 4:
        hashes = rotate_left(hashes ^ read_uint(size & ~7, 4) * _P1, 23) * _P2 + _P3
    for offset in range(size & ~3, size):
        hashes = rotate_left(hashes ^ read_uint(offset, 1) * _P5, 11) * _P1
    hashes = (hashes ^ hashes >> 33) * _P2
    hashes = (hashes ^ hashes >> 29) * _P3
    return hashes ^ hashes >> 32
