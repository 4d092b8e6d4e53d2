"""Near-duplicate span lookup using the rarest shingles. Unlike with MinHash, a third text cannot mask a match.

A shingle's window is the set of spans that contain it, and its ``minhash`` is the shingle's own hash. Shingles that
first occur in the same document, such as those from one template, have the same ``home``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tierlake.llm.arrays import (
    split_into_blocks,
    group_into_lists,
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
    splitmix64,
    stable_argsort,
    to_struct_array,
)
from tierlake.llm.compact_windows import (
    PassageSettings,
    flatten_struct_lists,
    ngram_starts_in_spans,
    group_windows_by_text,
)
from tierlake.llm.words import Words

SHINGLE_FIELDS = "place", "reach", "state"
SHARED_SHINGLES_SCHEMA = "shared array<struct<minhash long, place int, reach int>>, known array<struct<place int, n long, home long>>"
PROBES_TYPE = "array<struct<minhash long, function int, first int, last int, end int, n long, home long>>"

# Shingle states. Outside settled passages: REPETITIVE if a repeated shingle is nearby, otherwise UNSETTLED.
# Inside a settled passage: BORDERING if an unsettled shingle is nearby, otherwise SETTLED.
REPETITIVE, UNSETTLED, BORDERING, SETTLED = range(4)

_MAX_CELLS_PER_BATCH = 1 << 18


def shingle_windows(
    texts: pa.Array, regions: pa.Array, settled: pa.Array, settings: PassageSettings
) -> pa.Array:
    """Return the windows of all shingles in the regions, each with its hash, text offset (``place``) and ``state``.

    Nearby identical shingles share a window, whose ``reach`` is the distance from the first occurrence to the last.
    """
    words, width = Words.of(texts), settings.width
    in_region, in_settled = np.zeros((2, len(words.begins)), bool)
    in_region[ngram_starts_in_spans(words, regions, settings.shingle_words)] = True
    in_settled[ngram_starts_in_spans(words, settled, settings.shingle_words)] = True
    word_idx = np.flatnonzero(in_region)
    text_idx = words.spans[0][word_idx] >> 32
    hashes = words.rolling_shingles_at(word_idx, settings.shingle_words)
    keys = _shingle_keys(text_idx, hashes)
    indices = np.arange(len(word_idx))
    order = stable_argsort(keys)
    is_run_start = run_start_mask(keys[order])
    is_run_start[1:] |= np.diff(word_idx[order]) > width

    def any_nearby(mask: np.ndarray) -> np.ndarray:
        return (
            _range_sums(
                mask, (indices - width).clip(0), (indices + width).clip(0, len(indices))
            )
            > 0
        )

    unsettled = ~in_settled[word_idx]
    is_repeat = np.zeros(len(word_idx), bool)
    is_repeat[order[~is_run_start]] = True
    state_cases = [
        unsettled & any_nearby(is_repeat),
        unsettled,
        any_nearby(unsettled),
    ], [REPETITIVE, UNSETTLED, BORDERING]
    state = np.select(*state_cases, SETTLED)
    reach = np.zeros_like(word_idx)
    run_first = order[is_run_start]
    state[run_first] = np.minimum.reduceat(state[order], np.flatnonzero(is_run_start))
    reach[run_first] = word_idx[order[np.roll(is_run_start, -1)]] - word_idx[run_first]
    fields = {
        "minhash": hashes.view(np.int64),
        "place": word_idx - words.bounds[text_idx],
        "reach": reach,
        "state": state,
    }
    return group_into_lists(
        text_idx[~is_repeat],
        len(texts),
        to_struct_array(**{name: fields[name][~is_repeat] for name in fields}),
    )


def shared_shingles(
    windows: np.ndarray, text: np.ndarray, n_texts: int, settings: PassageSettings
) -> dict:
    """Return each text's windows that may occur in a later text (``shared``) or occur in an earlier one (``known``).

    ``known`` is only populated for texts that may have an undetected source.
    """
    positions = text << 32 | windows["place"]
    order = np.argsort(positions)
    order = order[run_start_mask(positions[order])]
    windows, text, positions = windows.take(order), text[order], positions[order]
    is_known = (windows["key"] != windows["earliest"]["key"]).any(axis=1)
    may_recur = ~is_known | (windows["n"] > 2)
    shared = to_struct_array(
        **{name: windows[name][may_recur] for name in ("minhash", "place", "reach")}
    )
    is_candidate = is_known & (windows["state"] != SETTLED)
    is_known &= np.isin(
        text,
        _find_texts_to_probe(
            positions[is_candidate], windows["state"][is_candidate], settings
        ),
    )
    origin_hashes = splitmix64(
        windows["earliest"]["key"][is_known].sum(axis=1), 0
    ).view(np.int64)
    known = to_struct_array(
        place=windows["place"][is_known], n=windows["n"][is_known], home=origin_hashes
    )
    return {
        "shared": group_into_lists(text[may_recur], n_texts, shared),
        "known": group_into_lists(text[is_known], n_texts, known),
    }


def _find_texts_to_probe(
    positions: np.ndarray, states: np.ndarray, settings: PassageSettings
) -> np.ndarray:
    """Return the texts that may need a lookup, given the ascending positions and the states of their known shingles.

    A span without repeats qualifies only if most of its shingles are known and at least one of those is unsettled.
    """
    min_known = max(
        1, settings.width - int(_max_missing_shingles(settings.width, settings))
    )
    first = np.arange(len(positions) - min_known + 1)
    last = first + min_known - 1
    within_width = positions[last] - positions[first] < settings.width
    dense_starts = first[
        within_width & (_range_sums(states <= UNSETTLED, first, last + 1) > 0)
    ]
    return np.append(positions[dense_starts], positions[states == REPETITIVE]) >> 32


def probing_windows(
    texts: pa.Array,
    regions: pa.Array,
    settled: pa.Array,
    known: pa.Array,
    settings: PassageSettings,
) -> pa.Array:
    """Return the shingle windows to probe for the spans in the regions, with their ``n`` and ``home``.

    ``known`` lists the shingles that also occur in an earlier text, with their count ``n``. A source that matches a
    span, in a passage extending beyond the settled ones, must contain a shingle from each of these four sets:

    - any subset of the span's shingles larger than a near duplicate can miss, so the rarest are used (prefix filter);
    - the span's shingles outside all settled passages;
    - the span that ends at its first shingle, since a passage starts with a shared shingle;
    - likewise, the span that starts at its last shingle.

    Only the set with the fewest occurrences is therefore probed. Near boilerplate, one set usually has no occurrences.
    """
    shingles = Shingles(texts, settings)
    width = settings.width
    counts, origin_hashes = shingles.looked_up(known, "n", "home")
    unsettled = ~shingles.begin_within(settled, settings.shingle_words)
    starts = np.flatnonzero(shingles.begin_within(regions, settings.min_words))
    n_new = _range_sums((counts == 0) & (shingles.previous < 0), starts, starts + width)
    starts = starts[
        (n_new <= _max_missing_shingles(width, settings))
        & (_range_sums(counts * unsettled, starts, starts + width) > 0)
    ]

    selected = np.zeros(len(counts), bool)
    for block in split_into_blocks(np.full(len(starts), width), _MAX_CELLS_PER_BATCH):
        spans = starts[block, None] + np.arange(width)
        text_idx = shingles.text[starts[block, None]]
        distinct = shingles.previous[spans] < spans[:, :1]
        rank = np.lexsort((shingles.hashes[spans], counts[spans], ~distinct)).argsort()
        rarest = rank <= _max_missing_shingles(
            distinct.sum(axis=1, keepdims=True), settings
        )
        before = spans - width + 1
        after = spans + width - 1
        positions = np.stack([spans, spans, before, after]).clip(0, len(counts) - 1)
        set_masks = np.stack(
            [
                rarest,
                unsettled[spans],
                before >= shingles.bounds[text_idx],
                after < shingles.bounds[text_idx + 1],
            ]
        )
        cheapest = (counts[positions] * set_masks).sum(axis=2).argmin(
            axis=0
        ), np.arange(len(spans))
        selected[positions[cheapest][set_masks[cheapest]]] = True
    return shingles.windows(
        np.flatnonzero(selected & (counts > 0)), n=counts, home=origin_hashes
    )


class Shingles:
    """Shingles for a batch of texts, indexed consecutively across the batch.

    ``previous`` holds the index of each shingle's previous occurrence in the same text, or -1 if there is none.
    """

    def __init__(self, texts: pa.Array, settings: PassageSettings):
        self.words = Words.of(texts)
        self.settings = settings
        self.hashes, self.bounds = self.words.rolling_shingles(settings.shingle_words)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.first_word = concat_ranges(self.words.bounds[:-1], np.diff(self.bounds))
        self.keys = _shingle_keys(self.text, self.hashes)
        order = stable_argsort(self.keys)
        self.previous = np.empty_like(order)
        self.previous[order] = np.where(
            run_start_mask(self.keys[order]), -1, np.roll(order, 1)
        )

    def begin_within(self, spans: pa.Array, n_words: int) -> np.ndarray:
        """Return a mask of the shingles that start a run of ``n_words`` words within one of their text's spans."""
        in_span = np.zeros(len(self.words.begins), bool)
        in_span[ngram_starts_in_spans(self.words, spans, n_words)] = True
        return in_span[self.first_word]

    def looked_up(self, known: pa.Array, *field_names: str) -> list[np.ndarray]:
        """Look up the given fields for each shingle in its text's ``known`` list, defaulting to 0.

        An entry matches if its ``place`` points to any occurrence of the same shingle.
        """
        text_idx, (offsets, *fields) = flatten_struct_lists(
            known, "place", *field_names
        )
        keys = self.keys[self.bounds[text_idx] + offsets]
        order = np.argsort(keys)
        entry_idx = np.searchsorted(keys[order], self.keys)
        matched = np.append(keys[order], np.uint64(0))[entry_idx] == self.keys
        return [np.append(field[order], 0)[entry_idx] * matched for field in fields]

    def runs(
        self, positions: np.ndarray, **shingle_fields: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, dict]:
        """Return the first position, last position and per-field minimum for each run of nearby identical shingles."""
        positions = positions[stable_argsort(self.keys[positions])]
        is_run_start = run_start_mask(self.keys[positions])
        is_run_start[1:] |= np.diff(positions) > self.settings.width
        starts = np.flatnonzero(is_run_start)
        order = np.argsort(positions[is_run_start])
        min_values = {
            name: np.minimum.reduceat(values[positions], starts)[order]
            for name, values in shingle_fields.items()
        }
        return (
            positions[is_run_start][order],
            positions[np.roll(is_run_start, -1)][order],
            min_values,
        )

    def windows(self, positions: np.ndarray, **shingle_fields: np.ndarray) -> pa.Array:
        """Build one window per run of nearby identical shingles, to limit matches between repetitive texts."""
        run_first, run_last, min_values = self.runs(positions, **shingle_fields)
        width = self.settings.width
        text_idx = self.text[run_first]
        first = self.first_word[
            np.maximum(run_first - width + 1, self.bounds[text_idx])
        ]
        last = self.first_word[np.minimum(run_last, self.bounds[text_idx + 1] - width)]
        hashes = self.hashes[run_first].view(np.int64)
        return group_windows_by_text(
            self.words,
            text_idx,
            hashes,
            np.zeros_like(text_idx),
            first,
            last,
            self.settings,
            **min_values,
        )


def _shingle_keys(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return splitmix64(text, 0) ^ hashes.view(np.uint64)


def _max_missing_shingles(
    n_distinct: np.ndarray | int, settings: PassageSettings
) -> np.ndarray:
    """Return how many of ``n_distinct`` shingles a near duplicate can miss. The epsilon offsets rounding error."""
    return np.floor(n_distinct * (1 - settings.min_similarity) + 1e-9)


def _range_sums(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    prefix_sums = counts_to_offsets(values)
    return prefix_sums[stops] - prefix_sums[starts]
