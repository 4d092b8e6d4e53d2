"""Compact window generation (Peng, Wang and Deng, 2023), interval join and candidate verification.

A token is a word shingle, and a sequence is a run of consecutive tokens of the minimum passage length. For a given hash
function, the Cartesian tree of a text has the token with the smallest hash at the root, and the tokens to its left and
right as subtrees. All sequences that lie in a node's subtree and contain its token have that token as their min-hash,
and form the node's compact window. A text of ``n`` tokens has about ``2 n / width`` nodes wide enough for a sequence.

Windows use byte offsets into the text: their sequences start from ``first`` to ``last``, and the last ends at ``end``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tierlake.llm.arrays import (
    split_into_blocks,
    lengths,
    group_into_lists,
    range_argmax_middle,
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
    splitmix64,
    to_struct_array,
)
from tierlake.llm.occurrences import dense_rank_keys, decode_keys
from tierlake.llm.words import Words

WINDOW_FIELDS = "first", "last", "end", "function"
REGIONS_TYPE = "array<struct<begin int, end int, source_begin int, source_end int>>"
PASSAGES_TYPE = "array<struct<begin int, end int, source_begin int, source_end int, similarity double>>"

_LOW_32_MASK = np.uint64(2**32 - 1)
# Ties between equal tokens are broken by position times this constant, which keeps trees shallow on repetitive text.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)
_TOKENS_PER_BLOCK = 1 << 17


@dataclass(frozen=True)
class PassageSettings:
    """Passages have at least ``min_words`` words and match if their shingle sets reach ``min_similarity`` (Jaccard).

    Two sequences are a candidate pair if ``min_agreeing`` of their ``n_hashes`` min-hashes are equal. The defaults give
    97% recall for pairs exactly at the threshold, and a longer passage contains many such pairs.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    n_hashes: int = 4
    min_agreeing: int = 2

    def __post_init__(self):
        if (
            self.min_words <= self.shingle_words
            or not 1 <= self.min_agreeing <= self.n_hashes
        ):
            raise ValueError(
                "a passage must be longer than a shingle, and 1 to all hashes must agree"
            )

    @property
    def width(self) -> int:
        """Number of tokens in a sequence."""
        return self.min_words - self.shingle_words + 1


def find_large_subtrees(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return rows ``text_idx``, ``left``, ``centre`` and ``right`` for nodes spanning at least ``width`` tokens.

    The trees of all texts are built together, top-down and one level at a time. Positions are relative to the text,
    and ``right`` is exclusive.
    """
    sizes = np.diff(offsets)
    positions = np.arange(len(hashes), dtype=np.uint32) - np.repeat(
        offsets[:-1].astype(np.uint32), sizes
    )
    sort_keys = np.append(hashes, np.uint64(0)).astype("<u8", copy=False)
    sort_keys.view("<u4")[:-2:2] = positions * _HASH_MULTIPLIER
    text_idx = np.arange(len(sizes))
    left = np.zeros_like(sizes)
    right = sizes
    levels = [np.empty((4, 0), np.int64)]
    while (is_large := right - left >= width).any():
        text_idx = text_idx[is_large]
        left = left[is_large]
        right = right[is_large]
        min_keys = np.minimum.reduceat(
            sort_keys, _interleave(left + offsets[text_idx], right + offsets[text_idx])
        )[::2]
        centre = (min_keys * _HASH_MULTIPLIER_INVERSE & _LOW_32_MASK).view(np.int64)
        levels.append(np.stack([text_idx, left, centre, right]))
        text_idx = np.repeat(text_idx, 2)
        left = _interleave(left, centre + 1)
        right = _interleave(centre, right)
    return np.hstack(levels)


def compact_windows(texts: pa.Array, settings: PassageSettings) -> pa.Array:
    """Compute the compact windows of each text for all hash functions."""
    words = Words.of(texts)
    tokens, offsets = words.rolling_shingles(settings.shingle_words)
    windows = []
    for function in range(settings.n_hashes):
        hashes = splitmix64(tokens, function)
        text_idx, left, centre, right = find_large_subtrees(
            hashes, offsets, settings.width
        )
        first = np.maximum(left, centre - settings.width + 1)
        last = np.minimum(centre, right - settings.width)
        minhash = hashes[offsets[text_idx] + centre].view(np.int64)
        windows.append(
            np.stack([text_idx, minhash, np.full_like(text_idx, function), first, last])
        )
    text_idx, minhash, function, first, last = np.hstack(windows)
    word_offset = words.bounds[text_idx]
    return group_windows_by_text(
        words,
        text_idx,
        minhash,
        function,
        word_offset + first,
        word_offset + last,
        settings,
    )


def verbatim_windows(
    texts: pa.Array, regions: pa.Array, settled: pa.Array, settings: PassageSettings
) -> pa.Array:
    """Build one window per sequence that lies in a region but in no ``settled`` span, hashing the whole sequence."""
    words = Words.of(texts)
    word_to_text = np.repeat(np.arange(len(texts)), words.counts)
    is_selected = np.zeros(len(word_to_text), bool)
    is_selected[ngram_starts_in_spans(words, regions, settings.min_words)] = True
    is_selected[ngram_starts_in_spans(words, settled, settings.min_words)] = False
    starts = np.flatnonzero(is_selected)
    hashes = words.hashes(starts, starts + settings.min_words).view(np.int64)
    return group_windows_by_text(
        words,
        word_to_text[starts],
        hashes,
        np.zeros_like(starts),
        starts,
        starts,
        settings,
    )


def ngram_starts_in_spans(words: Words, spans: pa.Array, n_words: int) -> np.ndarray:
    """Return the start index of every n-gram of ``n_words`` words contained in one of its text's spans."""
    text_idx, (begin, end) = flatten_struct_lists(spans, "begin", "end")
    start = np.searchsorted(words.spans[0], text_idx << 32 | begin)
    stop = np.searchsorted(words.spans[1], text_idx << 32 | end, "right") - n_words + 1
    return concat_ranges(start, (stop - start).clip(0))


def matched_regions(
    windows: np.ndarray, text: np.ndarray, n_texts: int, settings: PassageSettings
) -> dict[str, pa.Array]:
    """Match each window to the ``earliest`` window with the same min-hash and return the resulting regions per text.

    ``candidates`` are the regions where enough hashes agree with another text, their ``source``. A match is multi-way
    if a third window shares its min-hash. ``regions`` cover the sequences in a multi-way match, and ``hidden`` those
    whose exact duplicates may be missed: duplicates are matched to their first occurrence unless it is the earliest
    for too few hash functions, in which case each duplicate's window is a multi-way match for all the other functions.
    """
    earliest = windows["earliest"]
    is_cross_doc = (windows["key"] != earliest["key"]).any(axis=1)
    repeats = np.flatnonzero(is_cross_doc | (windows["first"] != earliest["first"]))
    start_key = text[repeats] << 32 | windows["first"][repeats]
    stop_key = (
        windows["last"][repeats].astype(np.int64) << 32 | windows["function"][repeats]
    )
    order = np.lexsort((stop_key, start_key))
    repeats = repeats[
        order[run_start_mask(start_key[order]) | run_start_mask(stop_key[order])]
    ]

    def group_matches(
        indices: np.ndarray,
        group_ids: np.ndarray,
        n_groups: int,
        **overrides: np.ndarray,
    ) -> pa.Array:
        fields = {name: windows[name][indices] for name in WINDOW_FIELDS}
        fields |= {
            f"source_{name}": earliest[name][indices]
            for name in ("first", "last", "end")
        }
        return group_into_lists(
            group_ids, n_groups, to_struct_array(**fields | overrides)
        )

    multiway = repeats[windows["n"][repeats] > 2]
    from_any_source = group_matches(
        multiway,
        text[multiway],
        n_texts,
        source_first=np.zeros(len(multiway), np.int32),
    )
    regions = find_candidate_regions(from_any_source, settings.n_hashes, 1)
    hidden = find_candidate_regions(
        from_any_source,
        settings.n_hashes,
        settings.n_hashes - settings.min_agreeing + 1,
    )

    cross_doc = repeats[is_cross_doc[repeats]]
    _, first_idx, pair_idx, counts = np.unique_all(
        text[cross_doc] << 32 | dense_rank_keys(earliest["key"][cross_doc])
    )
    has_min_matches = counts[pair_idx] >= settings.min_agreeing
    by_pair = group_matches(
        cross_doc[has_min_matches], pair_idx[has_min_matches], len(counts)
    )
    names = "begin", "end", "source_begin", "source_end"
    pair_idx, spans = flatten_struct_lists(
        find_candidate_regions(by_pair, settings.n_hashes, settings.min_agreeing),
        *names,
    )
    window_idx = cross_doc[first_idx[pair_idx]]
    candidates = to_struct_array(
        source=decode_keys(earliest["key"][window_idx]), **dict(zip(names, spans))
    )
    return {
        "candidates": group_into_lists(text[window_idx], n_texts, candidates),
        "regions": regions,
        "hidden": hidden,
    }


def find_candidate_regions(
    matches: pa.Array, n_hashes: int, min_agreeing: int
) -> pa.Array:
    """Use an interval join to find regions where sequences of a text and its source agree on enough hash functions.

    Each row lists windows of one text sorted by ``first``, each paired with the source window of the same min-hash.
    A match is a rectangle of sequence pairs, and at least ``min_agreeing`` rectangles must overlap. Rectangles of the
    same hash function are disjoint, so a sweep over the text only needs to track the latest one per function.
    """
    names = (
        "function",
        "first",
        "last",
        "end",
        "source_first",
        "source_last",
        "source_end",
    )
    row, (function, first, last, end, source_first, source_last, source_end) = (
        flatten_struct_lists(matches, *names)
    )
    match_idx = np.arange(len(row))
    latest = np.maximum.accumulate(
        np.where(function[:, None] == np.arange(n_hashes), match_idx[:, None], -1)
    )
    is_active = (
        (latest >= 0) & (row[latest] == row[:, None]) & (last[latest] >= first[:, None])
    )

    # If source intervals overlap, they all contain the start of one of them.
    starts = source_first[latest]
    stops = np.where(is_active, source_last[latest], -1)
    contains_start = (starts[:, None, :] <= starts[:, :, None]) & (
        starts[:, :, None] <= stops[:, None, :]
    )
    event, start_idx = np.nonzero(contains_start.sum(axis=2) >= min_agreeing)
    row = row[event]
    begin = first[event]
    latest = latest[event]
    agreeing = contains_start[event, start_idx]
    end = np.sort(end[latest] * agreeing)[:, -min_agreeing]
    source_end = source_end[latest].max(axis=1, where=agreeing, initial=0)
    source_begin = source_first[latest].min(
        axis=1, where=agreeing, initial=np.iinfo(np.int32).max
    )

    is_start = run_start_mask(row)
    is_start[1:] |= (
        (begin[1:] > end[:-1])
        | (source_begin[1:] > source_end[:-1])
        | (source_end[1:] < source_begin[:-1])
    )
    region_starts = np.flatnonzero(is_start)
    regions = to_struct_array(
        begin=begin[region_starts],
        end=np.maximum.reduceat(end, region_starts),
        source_begin=np.minimum.reduceat(source_begin, region_starts),
        source_end=np.maximum.reduceat(source_end, region_starts),
    )
    return group_into_lists(row[region_starts], len(matches), regions)


def verified_passages(
    excerpts: pa.Array, sources: pa.Array, settings: PassageSettings
) -> pa.Array:
    """Return the passages of each excerpt that are similar to a passage of its source, as byte offsets into both."""
    sides = [Words.of(texts) for texts in (excerpts, sources)]
    (tokens, offsets), (source_tokens, source_offsets) = (
        words.rolling_shingles(settings.shingle_words) for words in sides
    )
    bounds = np.column_stack([offsets, source_offsets + len(tokens)])
    row, first, last, similarity = map(
        np.concatenate,
        zip(
            *_find_similar_passages(np.append(tokens, source_tokens), bounds, settings)
        ),
    )
    spans = {}
    for side, (prefix, words) in enumerate(zip(("", "source_"), sides)):
        shift = words.bounds[row] - bounds[row, side]
        spans[f"{prefix}begin"] = words.begins[first[:, side] + shift].astype(np.int32)
        spans[f"{prefix}end"] = words.ends[
            last[:, side] + shift + settings.shingle_words - 1
        ].astype(np.int32)
    return group_into_lists(
        row, len(excerpts), to_struct_array(**spans, similarity=similarity)
    )


def _find_similar_passages(
    tokens: np.ndarray, bounds: np.ndarray, settings: PassageSettings
) -> Iterator[tuple]:
    """Yield the rows, first and last token indices on both sides, and exact similarities of matching passage pairs.

    Both sides are trimmed to their first and last shared tokens. Pairs below the threshold are split at the widest gap
    between shared tokens (the middle one on ties) and retried. An exact match has no gaps, so it is never split.
    """
    pending = [
        (
            np.arange(len(bounds) - 1),
            bounds[:-1],
            np.diff(bounds, axis=0),
            np.ones(len(tokens), bool),
        )
    ]
    while pending:
        row, starts, counts, is_shared = pending.pop()
        indices = concat_ranges(starts.ravel(), counts.ravel())
        side = np.repeat(np.arange(counts.size), counts.ravel())
        distinct, token_ids = np.unique_inverse(
            tokens[indices] ^ splitmix64(np.arange(len(row)), 0)[side >> 1]
        )
        token_to_pair, slots = np.empty(len(distinct), np.intp), 2 * token_ids + (
            side & 1
        )
        token_to_pair[token_ids] = side >> 1

        is_shared &= _indices_to_mask(slots[is_shared], 2 * len(distinct))[slots ^ 1]
        shared = np.flatnonzero(is_shared)
        shared_offsets = np.searchsorted(shared, counts_to_offsets(counts.ravel()))
        low = shared_offsets[:-1].reshape(-1, 2)
        high = shared_offsets[1:].reshape(-1, 2) - 1
        pairs = np.flatnonzero((low < high).all(axis=1))
        pairs = pairs[
            (shared[high[pairs]] - shared[low[pairs]] + 1 >= settings.width).all(axis=1)
        ]
        first = shared[low[pairs]]
        last = shared[high[pairs]]

        present = _indices_to_mask(
            slots[concat_ranges(first.ravel(), (last - first + 1).ravel())],
            2 * len(distinct),
        )
        intersection, union = present[::2] & present[1::2], present[::2] | present[1::2]
        similarity = np.divide(
            *(
                np.bincount(token_to_pair[mask], minlength=len(row))[pairs]
                for mask in (intersection, union)
            )
        )
        is_similar = similarity >= settings.min_similarity
        yield row[pairs[is_similar]], indices[first[is_similar]], indices[
            last[is_similar]
        ], similarity[is_similar]

        to_split = pairs[~is_similar]
        parent, first, last = _split_at_gap(
            shared, low[to_split], high[to_split], settings.width
        )
        counts = last - first + 1
        for block in split_into_blocks(counts.sum(axis=1), _TOKENS_PER_BLOCK):
            selected = concat_ranges(first[block].ravel(), counts[block].ravel())
            pending.append(
                (
                    row[to_split[parent[block]]],
                    indices[first[block]],
                    counts[block],
                    is_shared[selected],
                )
            )


def _split_at_gap(
    shared: np.ndarray, low: np.ndarray, high: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Split pairs on the side with the wider gap; return the pair, first and last token of each long enough half."""
    gaps, pair = np.diff(shared), np.arange(len(low))
    widest = range_argmax_middle(gaps, low.ravel(), high.ravel()).reshape(-1, 2)
    side = gaps[widest].argmax(axis=1)
    first, last = (np.repeat(shared[bound], 2, axis=0) for bound in (low, high))
    last[2 * pair, side], first[2 * pair + 1, side] = (
        shared[widest[pair, side]],
        shared[widest[pair, side] + 1],
    )
    valid_halves = np.flatnonzero((last - first + 1 >= width).all(axis=1))
    return valid_halves // 2, first[valid_halves], last[valid_halves]


def _indices_to_mask(indices: np.ndarray, size: int) -> np.ndarray:
    mask = np.zeros(size, bool)
    mask[indices] = True
    return mask


def group_windows_by_text(
    words: Words,
    text: np.ndarray,
    minhash: np.ndarray,
    function: np.ndarray,
    first_word: np.ndarray,
    last_word: np.ndarray,
    settings: PassageSettings,
    **extra_fields: np.ndarray,
) -> pa.Array:
    end = words.ends[last_word + settings.min_words - 1]
    fields = {
        "function": function,
        "first": words.begins[first_word],
        "last": words.begins[last_word],
        "end": end,
    }
    windows = to_struct_array(
        minhash=minhash,
        **{name: values.astype(np.int32) for name, values in fields.items()},
        **extra_fields,
    )
    return group_into_lists(text, len(words.counts), windows)


def flatten_struct_lists(
    lists: pa.Array, *names: str
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten lists of structs, returning each struct's row index and the requested fields."""
    elements = lists.flatten()
    return np.repeat(np.arange(len(lists)), lengths(lists)), [
        elements.field(name).to_numpy() for name in names
    ]


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.column_stack([even, odd]).ravel()
