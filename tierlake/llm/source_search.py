"""Compare a tile of unresolved excerpts against a tile of candidate sources.

When a text has many variants, most pairs share shingles but contribute no new passage. These pairs are pruned inside
the task using an upper bound on their similarity, so a task emits only passages and never candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierlake.llm.arrays import (
    SLICE_BYTES,
    split_into_blocks,
    lengths,
    group_into_lists,
    range_argmax_middle,
    counts_to_offsets,
    concat_ranges,
    run_start_mask,
    stable_argsort,
    to_struct_array,
    to_utf8_bytes,
)
from tierlake.llm.compact_windows import (
    PassageSettings,
    find_candidate_regions,
    flatten_struct_lists,
    ngram_starts_in_spans,
    verified_passages,
)
from tierlake.llm.occurrences import encode_keys, dense_rank_keys
from tierlake.llm.rare_shingles import PROBES_TYPE, Shingles
from tierlake.llm.words import Words

AREAS = f"array<struct<begin int, end int, probes {PROBES_TYPE}>>"
SURROUNDINGS = (
    "struct<text binary, regions array<struct<begin int, end int>>, n_bytes long>"
)

_MATCHES_AT_ONCE = 1 << 17
_RUNS_AT_ONCE = 1 << 19
_ROUNDING = 1e-3
# Roughly this many masked bytes use as much memory in a tile as one byte of text.
_BLANKS_PER_BYTE = 6


def probed_areas(probes: pa.Array) -> pa.Array:
    """Merge each text's probe windows into disjoint areas, each with its probes. No passage can span two areas."""
    text_idx, (first, end) = flatten_struct_lists(probes, "first", "end")
    is_area_start = np.ones(len(text_idx), bool)
    is_area_start[1:] = (text_idx << 32 | first)[1:] > np.maximum.accumulate(
        text_idx << 32 | end
    )[:-1]
    area_starts = np.flatnonzero(is_area_start)
    area_probes = group_into_lists(
        is_area_start.cumsum() - 1, len(area_starts), probes.flatten()
    )
    areas = to_struct_array(
        begin=first[area_starts],
        end=np.maximum.reduceat(end, area_starts),
        probes=area_probes,
    )
    return group_into_lists(text_idx[area_starts], len(probes), areas)


def surroundings(
    texts: pa.Array, regions: pa.Array, held: pa.Array, settings: PassageSettings
) -> pa.Array:
    """Return each source's ``text`` masked with spaces outside the windows of the ``held`` shingles.

    Masking preserves byte offsets. The ``regions`` are narrowed to those shingles, and ``n_bytes`` estimates the
    text's memory cost in a tile.
    """
    words, sizes = Words.of(texts), lengths(texts)
    text_idx, (position, extent) = flatten_struct_lists(held, "place", "reach")
    low = words.bounds[text_idx] + position
    starts, stops = _merge_ranges(low, low + extent + 1)
    selected = concat_ranges(starts, stops - starts)
    in_region = np.zeros(len(words.begins), bool)
    in_region[ngram_starts_in_spans(words, regions, settings.shingle_words)] = True
    selected = selected[in_region[selected]]
    text_ids = np.searchsorted(words.bounds, selected, "right") - 1
    is_start = run_start_mask(text_ids) | run_start_mask(
        selected - np.arange(len(selected))
    )
    begin = words.begins[selected[is_start]]
    end = words.ends[selected[np.roll(is_start, -1)] + settings.shingle_words - 1]
    narrowed = group_into_lists(
        text_ids[is_start],
        len(texts),
        to_struct_array(begin=begin.astype(np.int32), end=end.astype(np.int32)),
    )

    first = np.maximum(low - settings.width + 1, words.bounds[text_idx])
    last = np.minimum(low + extent + settings.min_words, words.bounds[text_idx + 1]) - 1
    starts, stops = _merge_ranges(
        text_idx << 32 | words.begins[first], text_idx << 32 | words.ends[last]
    )
    text_bytes = to_utf8_bytes(texts)
    masked = [bytearray(b" " * size) for size in sizes.tolist()]
    for row, begin, end in np.column_stack(
        [starts >> 32, starts & (2**32 - 1), stops & (2**32 - 1)]
    ).tolist():
        masked[row][begin:end] = text_bytes[row][begin:end]
    n_unmasked = np.bincount(starts >> 32, stops - starts, len(texts)).astype(np.int64)
    n_bytes = n_unmasked + (sizes - n_unmasked) // _BLANKS_PER_BYTE
    return to_struct_array(
        text=pa.array(masked, pa.binary()), regions=narrowed, n_bytes=n_bytes
    )


def find_additional_passages(
    areas: pa.Table,
    sources: pa.Table,
    n_sources: int,
    n_buckets: int,
    settings: PassageSettings,
) -> pa.Table:
    """Return passages in the areas that no resolved passage contains, each with its earliest sampled source."""
    areas, sources = (
        {name: side[name].combine_chunks() for name in side.column_names}
        for side in (areas, sources)
    )
    earliest = {}
    if len(areas["key"]) and len(sources["source"]):
        tile = _Tile(areas, sources, n_sources, n_buckets, settings)
        for area, begin, end, *source_match in tile.passages():
            earliest[area, begin, end] = min(
                source_match, earliest.get((area, begin, end), source_match)
            )
    *int_columns, similarity = (
        np.array([(*span, *earliest[span]) for span in sorted(earliest)], float)
        .reshape(-1, 8)
        .T
    )
    area, begin, end, _, source_begin, source_end, source = (
        values.astype(np.int32) for values in int_columns
    )
    keys = {"key": areas["key"].take(area), "source": sources["source"].take(source)}
    spans = {
        "begin": begin,
        "end": end,
        "source_begin": source_begin,
        "source_end": source_end,
    }
    return pa.table({**keys, **spans, "similarity": similarity})


class _Tile:
    """A set of areas and an inverted index of their sources' shingles.

    ``holders`` stores the postings: the source windows of probed shingles. An (area, source) pair is packed into an
    int64, with the area index in the high 32 bits and the source index in the low 32 bits.
    """

    def __init__(
        self,
        areas: dict,
        sources: dict,
        n_sources: int,
        n_buckets: int,
        settings: PassageSettings,
    ):
        self.n_sources = n_sources
        self.n_buckets = n_buckets
        self.settings = settings
        self.own_ranks, self.ranks = _rank_document_keys(
            areas["key"], sources["source"]
        )
        self.texts = to_utf8_bytes(sources["text"])
        self.lots = sources["lot"].to_numpy()
        self.excerpts = to_utf8_bytes(areas["excerpt"])
        self.origins = areas["begin"].to_pylist()
        self.buckets = areas["bucket"].to_pylist()
        resolved = (spans or [] for spans in areas["settled"].to_pylist())
        self.settled = [
            {(span["begin"], span["end"]) for span in spans} for spans in resolved
        ]

        self.own = Shingles(areas["excerpt"], settings)
        self.others = Shingles(sources["text"], settings)
        self.n_novel = np.cumsum(self.own.previous < 0), np.cumsum(
            self.others.previous < 0
        )
        offsets = np.array(self.origins)[self.own.text]
        self.spans = [
            bounds + offsets for bounds in _shingle_byte_spans(self.own)
        ], _shingle_byte_spans(self.others)
        self.runs, self.latest_starts = (
            _CommonRunFinder(self.own, self.others),
            self._latest_starts(),
        )

        elements = areas["probes"].flatten()
        self.probe_bounds = counts_to_offsets(lengths(areas["probes"]))
        self.probes = {
            field.name: elements.field(field.name).to_numpy() for field in elements.type
        }
        positions = np.flatnonzero(
            self.others.begin_within(sources["regions"], settings.shingle_words)
        )
        is_probed = pc.is_in(
            self.others.hashes[positions].view(np.int64), elements.field("minhash")
        )
        names = "minhash", "first", "last", "end"
        source, fields = flatten_struct_lists(
            self.others.windows(positions[is_probed.to_numpy(False)]), *names
        )
        order = stable_argsort(fields[0])
        self.holders = {
            name: values[order]
            for name, values in zip(("source", *names), (source, *fields))
        }
        self.probe_ranks, self.holder_ranks = _window_ranks(self.probes), _window_ranks(
            self.holders
        )

    def passages(self) -> Iterator[tuple]:
        """Yield ``(area, begin, end, source_rank, source_begin, source_end, source, similarity)`` per new passage."""
        for matches, runs in self._possible_pairs():
            regions = self._regions(*matches)
            for area, begin, end, *source_match in self._verified(
                regions[self._promising(regions, *runs)]
            ):
                if not any(
                    first <= begin and end <= last for first, last in self.settled[area]
                ):
                    yield area, begin, end, *source_match

    def _latest_starts(self) -> np.ndarray:
        """Return the latest valid start of a passage ending at each shingle.

        A start is valid if the passage meets the minimum length and is not contained in a resolved passage.
        """
        begins, ends = self.spans[0]
        latest = np.arange(len(begins)) - self.settings.width + 1
        for area, spans in enumerate(self.settled):
            for begin, end in spans:
                prefix = latest[
                    self.own.bounds[area] : ends.searchsorted(area << 32 | end, "right")
                ]
                np.minimum(
                    prefix, begins.searchsorted(area << 32 | begin) - 1, out=prefix
                )
        return latest

    def _possible_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the matches and common runs of pairs that may contain a new passage, in batches of areas.

        If an area has too many runs, its runs are omitted and none of its pairs are pruned.
        """
        empty_runs = np.empty((4, 0), np.int64)
        matches, runs, n_pending = [], [empty_runs], 0
        for area in range(len(self.excerpts)):
            probe, posting = self._matches(area)
            source = self.holders["source"][posting]
            shingles = slice(*self.own.bounds[area : area + 2])
            is_candidate = np.bincount(source, minlength=len(self.texts)) > 0
            if len(probe) and self.runs.count(shingles) <= _RUNS_AT_ONCE:
                area_pos, other, size = self.runs.of(shingles, is_candidate)
                is_candidate = self._possible_sources(area_pos, other, size)
                run_source = self.others.text[other]
                runs.append(
                    np.stack([area << 32 | run_source, area_pos, other, size])[
                        :, is_candidate[run_source]
                    ]
                )
                n_pending += runs[-1].shape[1]
            if is_candidate.any():
                matches.append(
                    np.stack([area << 32 | source, probe, posting])[
                        :, is_candidate[source]
                    ]
                )
                n_pending += matches[-1].shape[1]
            if n_pending >= _MATCHES_AT_ONCE:
                yield np.hstack(matches), np.hstack(runs)
                matches, runs, n_pending = [], [empty_runs], 0
        if matches:
            yield np.hstack(matches), np.hstack(runs)

    def _matches(self, area: int) -> tuple[np.ndarray, np.ndarray]:
        """Join an area's probes to the postings of earlier, sampled sources.

        A pair that occurs in several buckets is processed only in the first.
        """
        area_probes = slice(*self.probe_bounds[area : area + 2])
        probe, posting = _find_equal_pairs(
            self.probes["minhash"][area_probes], self.holders["minhash"]
        )
        source = self.holders["source"][posting]
        frequency = self.probes["n"][area_probes][probe]
        eligible = (self.ranks[source] < self.own_ranks[area]) & (
            self.lots[source] * frequency < self.n_sources
        )
        first_bucket = np.full(len(self.texts), self.n_buckets)
        np.minimum.at(
            first_bucket,
            source[eligible],
            (self.probes["home"][area_probes] % self.n_buckets)[probe[eligible]],
        )
        in_bucket = eligible & (first_bucket[source] == self.buckets[area])
        return area_probes.start + probe[in_bucket], posting[in_bucket]

    def _possible_sources(
        self, area_pos: np.ndarray, other: np.ndarray, size: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the sources whose common runs with an area could form a new passage.

        If a source's runs overlap or are out of order on either side, only the area side is counted.
        """
        source, (is_candidate, out_of_order) = self.others.text[other], np.zeros(
            (2, len(self.texts)), bool
        )
        out_of_order[_find_out_of_order_owners(source, area_pos, other, size)] = True
        unordered_runs = out_of_order[source]
        if unordered_runs.any():
            starts, stops = _merge_ranges(
                *(
                    (source << 32 | bound)[unordered_runs]
                    for bound in (area_pos, area_pos + size)
                )
            )
            first = starts & (2**32 - 1)
            count = stops - starts
            is_candidate[
                self._outweighing(
                    starts >> 32, first, count, self._between(count, first)
                )
            ] = True
            source, area_pos, other, size = (
                values[~unordered_runs] for values in (source, area_pos, other, size)
            )
        if len(source):
            is_candidate[
                self._outweighing(
                    source, area_pos, size, self._between(size, area_pos, other)
                )
            ] = True
        return is_candidate

    def _between(self, size: np.ndarray, *sides: np.ndarray) -> np.ndarray:
        """Count the shingles in each gap between consecutive runs.

        Only a shingle's first occurrence in its text is counted, so similarity is never underestimated.
        """
        return sum(
            n[first[1:] - 1] - n[(first + size - 1)[:-1]]
            for n, first in zip(self.n_novel, sides)
        )

    def _outweighing(
        self,
        source: np.ndarray,
        area_pos: np.ndarray,
        size: np.ndarray,
        gaps: np.ndarray,
    ) -> np.ndarray:
        """Return sources with consecutive runs that span a new passage and meet the threshold despite their gaps.

        Including all of a passage's first and last runs never lowers its score, so only whole runs need checking.
        """
        threshold = self.settings.min_similarity
        # The penalty at a source boundary is large enough that the running minimum is always in the current source.
        penalties = np.where(
            source[1:] == source[:-1],
            gaps * threshold,
            (area_pos + size).max() - area_pos.min(),
        )
        gains = size * (1 - threshold)
        prefix_score = np.append(0, np.cumsum(gains[:-1] - penalties))
        start = (
            np.searchsorted(
                (source << 32) + area_pos,
                (source << 32) + self.latest_starts[area_pos + size - 1],
                "right",
            )
            - 1
        )
        meets_threshold = (
            prefix_score + gains - np.minimum.accumulate(prefix_score)[start]
            >= -_ROUNDING
        )
        return source[meets_threshold & (start >= 0) & (source[start] == source)]

    def _regions(
        self, pair: np.ndarray, probe: np.ndarray, posting: np.ndarray
    ) -> np.ndarray:
        """Return one ``(area, source, begin, end, source_begin, source_end)`` row per matched region."""
        order = np.argsort(self.probe_ranks[probe] << 32 | self.holder_ranks[posting])
        (pairs, pair_idx), probe, posting = (
            np.unique_inverse(pair[order]),
            probe[order],
            posting[order],
        )
        fields = {
            name: self.probes[name][probe]
            for name in ("first", "last", "end", "function")
        }
        fields |= {
            f"source_{name}": self.holders[name][posting]
            for name in ("first", "last", "end")
        }
        regions = find_candidate_regions(
            group_into_lists(pair_idx, len(pairs), to_struct_array(**fields)), 1, 1
        )
        pair_idx, spans = flatten_struct_lists(
            regions, "begin", "end", "source_begin", "source_end"
        )
        return np.column_stack(
            [pairs[pair_idx] >> 32, pairs[pair_idx] & (2**32 - 1), *spans]
        )

    def _promising(
        self,
        regions: np.ndarray,
        pair: np.ndarray,
        area_pos: np.ndarray,
        other: np.ndarray,
        size: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the regions where verification may find a new passage, given each pair's runs."""
        area, source, *spans = regions.T
        limits = [
            (
                np.searchsorted(begins, text_idx << 32 | begin),
                np.searchsorted(ends, text_idx << 32 | end, "right"),
            )
            for (begins, ends), text_idx, begin, end in zip(
                self.spans, (area, source), spans[::2], spans[1::2]
            )
        ]
        starts, stops = (
            np.searchsorted(pair, area << 32 | source, side)
            for side in ("left", "right")
        )
        is_candidate = starts == stops
        counts = stops - starts
        for block in split_into_blocks(counts, _MATCHES_AT_ONCE):
            row, run = np.repeat(
                np.arange(block.start, block.stop), counts[block]
            ), concat_ranges(starts[block], counts[block])
            sides = list(zip(limits, (area_pos[run], other[run])))
            skipped = np.maximum(*(low[row] - first for (low, _), first in sides)).clip(
                0
            )
            remaining = (
                np.minimum(*(high[row] - first for (_, high), first in sides)).clip(
                    max=size[run]
                )
                - skipped
            )
            clipped_runs = np.stack(
                [row, area_pos[run] + skipped, other[run] + skipped, remaining]
            )[:, remaining > 0]
            is_candidate[_find_out_of_order_owners(*clipped_runs)] = True
            is_candidate[
                self._with_alike_part(*clipped_runs[:, ~is_candidate[clipped_runs[0]]])
            ] = True
        return is_candidate

    def _with_alike_part(
        self, row: np.ndarray, area_pos: np.ndarray, other: np.ndarray, size: np.ndarray
    ) -> np.ndarray:
        """Split all regions as verification would, and return those with a segment that may be a new passage.

        Each region's runs must be ordered and non-overlapping on both sides.
        """
        area_last = area_pos + size - 1
        other_last = other + size - 1
        is_start = run_start_mask(row)
        # When gaps are equally wide, split at those in the area before those in the source.
        gaps = np.maximum(
            2 * (area_pos[1:] - area_last[:-1]) - 1,
            2 * (other[1:] - other_last[:-1]) - 2,
        )
        n_within = counts_to_offsets(size)
        n_between = counts_to_offsets(self._between(size, area_pos, other))
        first = np.flatnonzero(is_start)
        last = np.flatnonzero(np.roll(is_start, -1))
        is_similar = np.zeros(len(row), bool)
        while len(first):
            eligible = area_pos[first] <= self.latest_starts[area_last[last]]
            eligible &= other_last[last] - other[first] >= self.settings.width - 1
            n_shared = n_within[last + 1] - n_within[first]
            meets_threshold = (
                n_shared / (n_shared + n_between[last] - n_between[first])
                >= self.settings.min_similarity
            )
            is_similar[first[eligible & meets_threshold]] = True
            first = first[eligible & ~meets_threshold]
            last = last[eligible & ~meets_threshold]
            split_idx = range_argmax_middle(gaps, first, last)
            first = np.append(first, split_idx + 1)
            last = np.append(split_idx, last)
        return row[is_similar]

    def _verified(self, regions: np.ndarray) -> Iterator[tuple]:
        for block in split_into_blocks(
            (regions[:, 3::2] - regions[:, 2::2]).sum(axis=1), SLICE_BYTES
        ):
            rows, offsets = regions[block].tolist(), self.origins
            excerpts = [
                self.excerpts[n][begin - offsets[n] : end - offsets[n]]
                for n, _, begin, end, _, _ in rows
            ]
            source_excerpts = [
                self.texts[source][begin:end] for _, source, _, _, begin, end in rows
            ]
            verified = verified_passages(
                pa.array(excerpts), pa.array(source_excerpts), self.settings
            )
            row, fields = flatten_struct_lists(
                verified, "begin", "end", "source_begin", "source_end", "similarity"
            )
            for row_idx, begin, end, first, last, similarity in zip(
                *(values.tolist() for values in (row, *fields))
            ):
                area, source, offset, _, source_offset, _ = rows[row_idx]
                yield area, offset + begin, offset + end, self.ranks[
                    source
                ], source_offset + first, source_offset + last, source, similarity


class _CommonRunFinder:
    """Find maximal runs of shingles shared by an area and its sources, visiting only the run boundaries.

    A run starts at two equal shingles whose predecessors differ, and ends at two whose successors differ.
    """

    def __init__(self, area_shingles: Shingles, source_shingles: Shingles):
        shingle_ids = np.split(
            np.unique_inverse(
                np.append(area_shingles.hashes, source_shingles.hashes)
            ).inverse_indices,
            [len(area_shingles.hashes)],
        )
        self.sources = source_shingles.text
        self.edges = []
        common = np.flatnonzero(np.isin(shingle_ids[1], shingle_ids[0], kind="table"))
        for step in (1, -1):
            area_keys, source_keys = (
                ids << 32 | self._neighbours(side, ids + 2, step, sentinel)
                for sentinel, (side, ids) in enumerate(
                    zip((area_shingles, source_shingles), shingle_ids)
                )
            )
            order, (distinct, inverse) = common[
                np.argsort(source_keys[common])
            ], np.unique_inverse(area_keys)
            limits = np.stack(
                [
                    distinct >> 32 << 32,
                    distinct,
                    distinct + 1,
                    (distinct >> 32) + 1 << 32,
                ]
            )
            bounds = np.searchsorted(source_keys[order], limits).T[inverse]
            self.edges.append((order, bounds[:, ::2], bounds[:, 1::2] - bounds[:, ::2]))

    def count(self, shingles: slice) -> int:
        _, _, counts = self.edges[0]
        return counts[shingles].sum()

    def of(
        self, shingles: slice, source_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the area start, source start and length of each run with a selected source, in source order."""
        positions = np.arange(2 * shingles.start, 2 * shingles.stop) // 2
        endpoints = []
        for order, starts, counts in self.edges:
            area_pos = np.repeat(positions, counts[shingles].ravel())
            other = order[
                concat_ranges(starts[shingles].ravel(), counts[shingles].ravel())
            ]
            endpoints.append(
                np.sort(
                    (other - area_pos << 32 | area_pos)[
                        source_mask[self.sources[other]]
                    ]
                )
            )
        area_pos = endpoints[0] & (2**32 - 1)
        other = (endpoints[0] >> 32) + area_pos
        order = np.argsort(other)
        return area_pos[order], other[order], (endpoints[1] - endpoints[0] + 1)[order]

    @staticmethod
    def _neighbours(
        side: Shingles, shingle_ids: np.ndarray, step: int, sentinel: int
    ) -> np.ndarray:
        neighbours = np.roll(shingle_ids, step)
        neighbours[np.roll(run_start_mask(side.text), min(step, 0))] = sentinel
        return neighbours


def _merge_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent ranges."""
    starts, stops, is_start = (
        np.sort(starts),
        np.sort(stops),
        np.ones(len(starts), bool),
    )
    is_start[1:] = starts[1:] > stops[:-1]
    return starts[is_start], stops[np.roll(is_start, -1)]


def _shingle_byte_spans(shingles: Shingles) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's begin and end byte offsets, with its text index in the high 32 bits."""
    last_word = shingles.first_word + shingles.settings.shingle_words - 1
    text_prefix = shingles.text << 32
    return (
        text_prefix | shingles.words.begins[shingles.first_word],
        text_prefix | shingles.words.ends[last_word],
    )


def _find_out_of_order_owners(
    owner: np.ndarray, area_pos: np.ndarray, other: np.ndarray, size: np.ndarray
) -> np.ndarray:
    """Return the owner (source or region) of each run that starts, on either side, before the previous run ends."""
    return owner[1:][
        (owner[1:] == owner[:-1])
        & (np.minimum(np.diff(area_pos), np.diff(other)) < size[:-1])
    ]


def _window_ranks(windows: dict) -> np.ndarray:
    return np.unique_inverse(
        windows["first"].astype(np.int64) << 32 | windows["last"]
    ).inverse_indices


def _find_equal_pairs(
    values: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all pairs of equal elements in the two arrays."""
    starts = np.searchsorted(sorted_values, values)
    counts = np.searchsorted(sorted_values, values, "right") - starts
    return np.repeat(np.arange(len(values)), counts), concat_ranges(starts, counts)


def _rank_document_keys(keys: pa.Array, other_keys: pa.Array) -> list[np.ndarray]:
    """Return dense ranks for two arrays of document keys, comparable across both arrays."""
    return np.split(
        dense_rank_keys(np.vstack([encode_keys(keys), encode_keys(other_keys)])),
        [len(keys)],
    )
