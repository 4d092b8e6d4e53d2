"""Near-duplicate document detection using SimHash and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The index maps each
(position, byte value) to a posting list of fingerprints. Pairs are counted across those lists, and pairs with at
least ``8 - d`` matching bytes are verified by exact Hamming distance.

A single corpus-wide index would have only 2,048 posting lists, so it is sharded on subsets of the fingerprint
bytes. The subsets are chosen so that every near-duplicate pair appears together in at least one shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm.arrays import split_into_blocks, lengths, concat_ranges, batched_udf
from tierlake.llm.components import (
    STAR_EDGES_SCHEMA,
    connected_components,
    contract_to_stars,
)
from tierlake.llm.documents import document_key, filter_retained_documents
from tierlake.llm.words import Words
from tierlake.sources.workspace import ScratchDir, scratch

_FINGERPRINT_BYTES = 8
_MAX_PAIRS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash settings. Shards with more than ``max_shard`` fingerprints are split, which does not affect results."""

    shingle_words: int = 3
    max_distance: int = 2
    max_shard: int = 2048

    def __post_init__(self):
        if not 0 <= self.max_distance < _FINGERPRINT_BYTES:
            raise ValueError(
                "the distance must be 0 to 7 bits, or close fingerprints need share no byte"
            )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash whose bits are those set in over half of the shingles' XXH64 hashes, counting repeats.

    Text is tokenized on ASCII whitespace and A-Z is lowercased. Text with fewer than ``shingle_words`` words forms a
    single shingle. Null text or text with no words has a fingerprint of zero.
    """
    return batched_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text)


def near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicate rows.

    ``component_id`` is the smallest id in the connected component of near-duplicate fingerprints. Empty and null texts
    are matched like any other. Null ids are skipped, so it is null only if every id in the component is null.
    """
    return _assign_components(docs, settings).select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def remove_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, even if ids are duplicated or null."""
    duplicates = _assign_components(docs, settings).where("contested")
    keep_flags = duplicates.select(
        "key", (F.col("key") == F.col("leader")).alias("kept")
    ).distinct()
    return filter_retained_documents(
        docs, ScratchDir(docs.sparkSession, "near-duplicates").store(keep_flags)
    )


def fingerprint_components(
    fingerprints: DataFrame, scratch_dir: ScratchDir, settings: SimHashSettings
) -> DataFrame:
    """Return a connected component ``label`` for each distinct ``fingerprint`` that has a near duplicate."""
    shards = _build_shards(fingerprints.select("fingerprint"), scratch_dir, settings)
    edges = shards.mapInArrow(
        lambda batches: _find_spanning_edges(batches, settings.max_distance),
        STAR_EDGES_SCHEMA,
    )
    return connected_components(edges, scratch_dir).toDF("fingerprint", "label")


def _assign_components(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each row's key and fingerprint, its component's smallest key, and whether the component has other rows."""
    result_dir = ScratchDir(docs.sparkSession, "simhash")
    fingerprint_col = fingerprint(F.col("text"), settings.shingle_words).alias(
        "fingerprint"
    )
    hashed_docs = result_dir.store(docs.select(document_key(), fingerprint_col))
    with scratch(docs.sparkSession, "simhash") as scratch_dir:
        groups = scratch_dir.store(
            hashed_docs.groupBy("fingerprint").agg(
                F.min("key").alias("leader"), F.count("*").alias("n")
            )
        )
        labelled = groups.join(
            fingerprint_components(groups, scratch_dir, settings), "fingerprint", "left"
        )
        duplicates = labelled.where("n > 1 OR label IS NOT NULL").withColumn(
            "label", F.coalesce("label", "fingerprint")
        )
        members = scratch_dir.store(duplicates)
        leaders = scratch_dir.store(
            members.groupBy("label").agg(F.min("leader").alias("leader"))
        )
        leader_lookup = result_dir.store(
            members.select("fingerprint", "label").join(leaders, "label").drop("label")
        )
    columns = {
        "contested": F.col("leader").isNotNull(),
        "leader": F.coalesce("leader", "key"),
    }
    return hashed_docs.join(leader_lookup, "fingerprint", "left").withColumns(columns)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes, bounds = Words.of(texts).shingles(shingle_words)
    counts = np.diff(bounds)
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, counts)
    byte_to_bits = np.arange(256)[:, None] >> np.arange(8) & 1
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ byte_to_bits
        for byte in _to_byte_matrix(hashes).T
    ]
    majority = 2 * np.hstack(bit_counts) > counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view(np.int64).ravel()
    )


def _build_shards(
    fingerprints: DataFrame, scratch_dir: ScratchDir, settings: SimHashSettings
) -> DataFrame:
    """Return one row per shard, with its ``members`` and the ``mask`` of the bytes they share.

    With the bytes divided into ``d + 2`` groups, a near-duplicate pair matches on at least two whole groups. An
    oversized shard is split on each of ``d + 1`` additional bytes, at least one of which must also match. Splitting
    stops when ``d + 1`` unmasked bytes remain, which bounds the shard size regardless of corpus size.
    """
    distance = settings.max_distance
    max_fixed = _FINGERPRINT_BYTES - distance - 1
    groups = [
        group.tolist()
        for group in np.array_split(
            range(_FINGERPRINT_BYTES), min(_FINGERPRINT_BYTES, distance + 2)
        )
    ]
    layouts = {
        frozenset([*chain(*selected)][:max_fixed])
        for selected in combinations(groups, len(groups) - distance)
    }

    def assign_shards(df: DataFrame, masks: Column) -> DataFrame:
        entries = df.select("fingerprint", F.explode(masks).alias("mask"))
        return entries.withColumn(
            "common", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )

    entries = assign_shards(fingerprints, F.array(*map(_byte_mask, layouts)))
    while splits := {
        fixed: _refine_shard_positions(fixed, distance)
        for fixed in layouts
        if len(fixed) < max_fixed
    }:
        child_masks = F.create_map(
            *chain(
                *(
                    (_byte_mask(fixed), F.array(*map(_byte_mask, children)))
                    for fixed, children in splits.items()
                )
            )
        )
        oversized = (
            entries.groupBy("mask", "common")
            .count()
            .where(F.col("count") > settings.max_shard)
        )
        splittable = oversized.select(
            "mask", "common", F.try_element_at(child_masks, "mask").alias("finer")
        ).dropna()
        shards_to_split, n_to_split = scratch_dir.store_measured(
            splittable, F.count("*")
        )
        if not n_to_split:
            break
        entries = assign_shards(
            entries.join(shards_to_split, ["mask", "common"], "left"),
            F.coalesce("finer", F.array("mask")),
        )
        layouts = set(chain(*splits.values()))
    shards = entries.groupBy("mask", "common").agg(
        F.collect_set("fingerprint").alias("members")
    )
    return shards.where(F.size("members") > 1).select("mask", "members")


def _refine_shard_positions(
    fixed: frozenset[int], distance: int
) -> list[frozenset[int]]:
    return [
        fixed | {position}
        for position in range(_FINGERPRINT_BYTES)
        if position not in fixed
    ][: distance + 1]


def _byte_mask(fixed: frozenset[int]) -> Column:
    mask_bytes = bytes(
        255 * (position in fixed) for position in range(_FINGERPRINT_BYTES)
    )
    return F.lit(int.from_bytes(mask_bytes, "little", signed=True)).cast("long")


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges verified by Hamming distance, reduced to a minimal set that preserves connectivity."""
    for batch in batches:
        for block in split_into_blocks(
            lengths(batch["members"]), _MAX_PAIRS_PER_BATCH // _FINGERPRINT_BYTES
        ):
            for left, right in _generate_candidate_pairs(
                batch[block], _FINGERPRINT_BYTES - max_distance
            ):
                within_distance = (
                    np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
                )
                yield contract_to_stars(left[within_distance], right[within_distance])


def _generate_candidate_pairs(
    shards: pa.RecordBatch, min_shared_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of same-shard fingerprint pairs that match in at least ``min_shared_bytes`` positions."""
    fingerprints = shards["members"].flatten().to_numpy()
    shard_idx = np.repeat(np.arange(len(shards)), lengths(shards["members"]))
    fixed = _to_byte_matrix(shards["mask"].to_numpy())[shard_idx] != 0
    n_fixed = fixed.sum(axis=1)

    member_idx, byte_idx = np.nonzero(~fixed)
    posting_keys = (
        shard_idx[member_idx] * _FINGERPRINT_BYTES + byte_idx
    ) * 256 + _to_byte_matrix(fingerprints)[member_idx, byte_idx]
    order = np.argsort(posting_keys, kind="stable")
    postings = member_idx[order]
    next_offset = np.argsort(order) + 1
    n_remaining = (
        np.searchsorted(posting_keys[order], posting_keys, "right") - next_offset
    )

    for block in split_into_blocks(
        np.bincount(member_idx, n_remaining), _MAX_PAIRS_PER_BATCH
    ):
        probes = slice(*np.searchsorted(member_idx, [block.start, block.stop]))
        candidate_idx = postings[
            concat_ranges(next_offset[probes], n_remaining[probes])
        ]
        pair_keys = (
            np.repeat(member_idx[probes], n_remaining[probes]) * len(fingerprints)
            + candidate_idx
        )
        pairs, match_counts = np.unique(pair_keys, return_counts=True)
        left, right = np.divmod(pairs, len(fingerprints))
        is_candidate = n_fixed[left] + match_counts >= min_shared_bytes
        yield fingerprints[left[is_candidate]], fingerprints[right[is_candidate]]
