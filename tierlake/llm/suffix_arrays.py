"""Build a suffix array over one shard of training texts and search it for benchmark suffixes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierlake.llm.arrays import run_start_mask
from tierlake.llm.words import Words

# Sentinel that ends each text and replaces out-of-vocabulary words. It never matches any token, including itself.
STOP_TOKEN = 0


@dataclass(frozen=True)
class Tokens:
    """Texts concatenated into one sequence of token ids. Text ``t`` starts at offset ``origins[t]``."""

    values: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, words: Words, vocabulary: pa.Array) -> Tokens:
        token_ids = (
            pc.index_in(words.to_arrow(), vocabulary).fill_null(-1).to_numpy() + 1
        )
        return cls(
            np.insert(token_ids, words.bounds[1:], STOP_TOKEN),
            words.bounds + np.arange(len(words.bounds)),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.origins) - 1

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's text index and its word offset within that text."""
        text_idx = np.searchsorted(self.origins, positions, "right") - 1
        return text_idx, positions - self.origins[text_idx]


def suffix_array(tokens: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions of all non-stop tokens, sorted by at least the first ``depth`` tokens of their suffixes.

    Each prefix-doubling pass sorts only the suffixes that are still tied. Every stop token has a unique rank, so
    comparisons never extend past one.
    """
    size = len(tokens)
    rank = np.where(
        tokens == STOP_TOKEN, np.arange(size), tokens.astype(np.int64) + size
    )
    suffixes = np.flatnonzero(tokens)
    tied, prefix_len = np.arange(len(suffixes)), 1
    while len(tied) and prefix_len <= depth:
        positions = suffixes[tied]
        keys = rank[positions] << 32 | rank[positions + prefix_len]
        order = np.argsort(keys)
        suffixes[tied] = positions = positions[order]
        is_group_start = run_start_mask(keys[order])
        rank[positions] = size + np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_len = prefix_len * 2
    return suffixes


def search(tokens: np.ndarray, suffixes: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Run a vectorized binary search for every suffix of ``queries``, matching one more token at each step.

    Returns four rows: ``start``, ``length``, ``low`` and ``high``. The suffixes in ``suffixes[low:high]`` share a
    prefix of exactly ``length`` tokens (at least one) with the query suffix at ``start``.
    """
    starts = np.flatnonzero(queries)
    low = np.zeros_like(starts)
    high = np.full_like(starts, len(suffixes))
    matches, depth = [np.empty((4, 0), np.int64)], 0
    while len(starts):
        targets = queries[starts + depth]
        inner_low = _lower_bounds(tokens[depth:], suffixes, low, high, targets)
        inner_high = _lower_bounds(
            tokens[depth:], suffixes, inner_low, high, targets + (targets != STOP_TOKEN)
        )
        if depth:
            for first, stop in ((low, inner_low), (inner_high, high)):
                matches.append(
                    np.stack([starts, np.full_like(starts, depth), first, stop])[
                        :, first < stop
                    ]
                )
        has_match = inner_low < inner_high
        starts = starts[has_match]
        low = inner_low[has_match]
        high = inner_high[has_match]
        depth = depth + 1
    return np.hstack(matches)


def _lower_bounds(
    tokens: np.ndarray,
    suffixes: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Return the index of the first suffix in each range whose token is greater than or equal to the target."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) // 2
        below = tokens[suffixes[middle]] < targets[active]
        low[active[below]] = middle[below] + 1
        high[active[~below]] = middle[~below]
        active = active[low[active] < high[active]]
    return low
