"""Annotating each occurrence of a hash with that hash's corpus-wide count and first occurrence.

A corpus has nearly as many hash occurrences as words, so they are shuffled in binary bundles instead of one row each.
Records are sent from blocks of whole documents to shards by hash, and duplicates are returned to their source block.
Each block is pre-aggregated so that only the first occurrence of a hash goes to that hash's shard, along with its
count. This prevents frequent hashes from skewing the shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tierlake.llm.arrays import (
    SLICE_BYTES,
    split_into_blocks,
    lengths,
    concat_ranges,
    run_start_mask,
)
from tierlake.sources.workspace import ScratchDir, scratch

_BUNDLE_SCHEMA = "target long, sender long, records binary"
_RECORDS_PER_BLOCK = 1 << 18
# Keep bundles small, because Spark reads thousands of stored rows per batch regardless of their size.
_BUNDLE_BYTES = 1 << 15


def summarize_repeated_hashes(
    docs: DataFrame,
    extract_fn: Callable[..., pa.Array],
    fields: tuple[str, ...],
    summarize_fn: Callable[[np.ndarray, np.ndarray, int], dict[str, pa.Array]],
    return_schema: str,
    n_shards: int,
    scratch_dir: ScratchDir,
) -> DataFrame:
    """Materialize one row per ``key`` that has a repeated hash, with the columns computed by ``summarize_fn``.

    ``extract_fn`` maps the columns after ``key`` to a list of occurrences per row. An occurrence has a ``minhash``
    and the integer ``fields``, the first of which orders it within its document.

    ``summarize_fn`` receives the records of repeated hashes for a block of documents, each record's document index,
    and the number of documents. A record also has its ``key``, the count ``n`` of its hash, and the key and fields of
    the ``earliest`` occurrence. Rows with duplicate keys all count towards ``n``, and their records may be passed
    once or multiple times.
    """
    key_type = dict(docs.dtypes)["key"]
    layout = _RecordLayout(
        1 if key_type == "bigint" else len(docs.schema["key"].dataType), fields
    )

    def route_to_shards(batches):
        for block_index, records in enumerate(layout.listed(batches, extract_fn)):
            block_id = TaskContext.get().partitionId() << 32 | block_index
            yield from _serialize_bundles(
                *_preaggregate_block(records, n_shards), block_id
            ).to_batches()

    def aggregate_shard(shard_key, bundles):
        results, indices = layout.answered(_deserialize_bundles(bundles, layout.sent))
        senders = np.repeat(
            bundles["sender"].to_numpy(),
            lengths(bundles["records"]) // layout.sent.itemsize,
        )
        return _serialize_bundles(results, senders[indices], shard_key[0].as_py())

    def summarize_block(bundles):
        pa.default_memory_pool().release_unused()
        records = _propagate_results(_deserialize_bundles(bundles, layout.returned))
        doc_indices = dense_rank_keys(records["key"])
        keys = np.empty((doc_indices.max() + 1, layout.key_size), np.int64)
        keys[doc_indices] = records["key"]
        return pa.table(
            {"key": decode_keys(keys), **summarize_fn(records, doc_indices, len(keys))}
        )

    # Sort so that a retried task produces the same blocks.
    shard_inputs = docs.sortWithinPartitions("key").mapInArrow(
        route_to_shards, _BUNDLE_SCHEMA
    )
    with scratch(docs.sparkSession, "occurrences", compact=True) as staging_dir:
        shard_results = staging_dir.store(
            shard_inputs.groupBy("target").applyInArrow(aggregate_shard, _BUNDLE_SCHEMA)
        )
        summaries = shard_results.groupBy("target").applyInArrow(
            summarize_block, f"key {key_type}, {return_schema}"
        )
        return scratch_dir.store(
            summaries if key_type == "bigint" else summaries.dropDuplicates(["key"])
        )


def encode_keys(keys: pa.Array) -> np.ndarray:
    """Encode each integer or struct document key as a row of int64 values, preserving sort order."""
    fields = keys.flatten() if pa.types.is_struct(keys.type) else [keys]
    return np.column_stack([field.cast(pa.int64()).fill_null(0) for field in fields])


def decode_keys(encoded_keys: np.ndarray) -> pa.Array:
    """Decode the output of :func:`encode_keys` back into document keys."""
    if encoded_keys.shape[1] == 1:
        return pa.array(encoded_keys[:, 0])
    null_id_flag, doc_id, text_hash = encoded_keys.T
    fields = (
        pa.array(null_id_flag == 1),
        pa.array(doc_id, mask=null_id_flag == 1),
        pa.array(text_hash),
    )
    return pa.StructArray.from_arrays(fields, ["unnamed", "doc_id", "text_hash"])


def dense_rank_keys(encoded_keys: np.ndarray) -> np.ndarray:
    """Return the 0-based dense rank of each key."""
    if encoded_keys.shape[1] == 1:
        return np.unique_inverse(encoded_keys[:, 0]).inverse_indices
    return np.unique(encoded_keys, axis=0, return_inverse=True)[1].ravel()


@dataclass(frozen=True)
class _RecordLayout:
    """Record dtypes for both shuffles. ``n`` is 0 if the record is already counted by an earlier one in its block."""

    key_size: int
    fields: tuple[str, ...]

    @property
    def where(self) -> list[tuple]:
        return [
            ("key", np.int64, (self.key_size,)),
            *((name, np.int32) for name in self.fields),
        ]

    @property
    def sent(self) -> np.dtype:
        return np.dtype(
            [("minhash", np.int64), ("n", np.int64), *self.where], align=True
        )

    @property
    def returned(self) -> np.dtype:
        return np.dtype(
            [
                ("minhash", np.int64),
                ("n", np.int64),
                *self.where,
                ("earliest", self.where),
            ],
            align=True,
        )

    def listed(
        self, batches: Iterator[pa.RecordBatch], extract_fn: Callable[..., pa.Array]
    ) -> Iterator[np.ndarray]:
        """Yield blocks of occurrence records, never splitting an input row across blocks."""
        buffered = []
        for batch in batches:
            pa.default_memory_pool().release_unused()
            keys, *columns = batch.columns
            for row_slice in split_into_blocks(sum(map(lengths, columns)), SLICE_BYTES):
                occurrence_lists = extract_fn(
                    *(column[row_slice] for column in columns)
                )
                occurrences = occurrence_lists.flatten()
                records = np.zeros(len(occurrences), self.sent)
                records["key"] = np.repeat(
                    encode_keys(keys[row_slice]), lengths(occurrence_lists), axis=0
                )
                for name in ("minhash", *self.fields):
                    records[name] = occurrences.field(name).to_numpy()
                buffered.append(records.view(np.uint8))
                if sum(map(len, buffered)) >= _RECORDS_PER_BLOCK * self.sent.itemsize:
                    yield np.concatenate(buffered).view(self.sent)
                    buffered = []
        if sum(map(len, buffered)):
            yield np.concatenate(buffered).view(self.sent)

    def answered(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's duplicate records, annotated with total count and first occurrence, and their indices."""
        group_ids, first_indices = _find_first_occurrences(records)
        partial_counts = records["n"]
        total_counts = np.bincount(group_ids, partial_counts).astype(np.int64)[
            group_ids
        ] * (partial_counts > 0)
        duplicate_indices = np.flatnonzero(total_counts != 1)
        duplicates = records.take(duplicate_indices)
        first_records = records.take(first_indices[group_ids[duplicate_indices]])
        results = np.zeros(len(duplicate_indices), self.returned)
        results["minhash"], results["n"] = (
            duplicates["minhash"],
            total_counts[duplicate_indices],
        )
        for name in ("key", *self.fields):
            results[name], results["earliest"][name] = (
                duplicates[name],
                first_records[name],
            )
        return results, duplicate_indices


def _find_first_occurrences(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group records by hash and return each record's group id and the index of each group's earliest record."""
    order = np.argsort(records["minhash"])
    is_group_start = run_start_mask(records["minhash"][order])
    group_starts = np.flatnonzero(is_group_start)
    sorted_group_ids = is_group_start.cumsum() - 1
    is_candidate = np.ones(len(order), bool)
    position_field = records.dtype.names[records.dtype.names.index("key") + 1]
    for column in (*records["key"].T, records[position_field]):
        values = np.where(is_candidate, column[order], np.iinfo(column.dtype).max)
        is_candidate &= (
            values == np.minimum.reduceat(values, group_starts)[sorted_group_ids]
        )
    group_ids = np.empty_like(sorted_group_ids)
    group_ids[order] = sorted_group_ids
    return (
        group_ids,
        order[is_candidate][run_start_mask(sorted_group_ids[is_candidate])],
    )


def _preaggregate_block(
    records: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Store each hash's count on its first occurrence in the block, and return the records and their shard ids.

    The remaining records have no count and are distributed evenly across shards.
    """
    group_ids, first_indices = _find_first_occurrences(records)
    records["n"][first_indices] = np.bincount(group_ids)
    shard_ids = records["minhash"] % n_shards
    duplicate_indices = np.flatnonzero(records["n"] == 0)
    shard_ids[duplicate_indices[np.argsort(group_ids[duplicate_indices])]] = (
        np.linspace(0, n_shards, len(duplicate_indices), endpoint=False)
    )
    return records, shard_ids


def _propagate_results(records: np.ndarray) -> np.ndarray:
    """Copy ``n`` and ``earliest`` from each hash's first occurrence in the block to its duplicates."""
    first_indices = np.flatnonzero(records["n"])
    duplicate_indices = np.flatnonzero(records["n"] == 0)
    first_indices = first_indices[np.argsort(records["minhash"][first_indices])]
    results = records.take(
        first_indices[
            np.searchsorted(
                records["minhash"][first_indices], records["minhash"][duplicate_indices]
            )
        ]
    )
    records["n"][duplicate_indices], records["earliest"][duplicate_indices] = (
        results["n"],
        results["earliest"],
    )
    return records


def _serialize_bundles(
    records: np.ndarray, targets: np.ndarray, sender: int
) -> pa.Table:
    """Serialize records into binary bundles by target, transposed into byte planes for better compression."""
    unique_targets, target_indices = np.unique_inverse(targets)
    order = np.sort(target_indices << 32 | np.arange(len(target_indices))) & (2**32 - 1)
    record_bytes = (
        records.view(np.uint8).reshape(-1, records.itemsize).take(order, axis=0)
    )
    offsets_in_target = concat_ranges(
        np.zeros_like(unique_targets), np.bincount(target_indices)
    )
    starts = np.flatnonzero(
        offsets_in_target % (_BUNDLE_BYTES // records.itemsize) == 0
    )
    bundles = [
        record_bytes[start:stop].T.tobytes()
        for start, stop in pairwise([*starts.tolist(), len(order)])
    ]
    senders = np.full(len(starts), sender, np.int64)
    return pa.table(
        {
            "target": targets[order[starts]],
            "sender": senders,
            "records": pa.array(bundles, pa.binary()),
        }
    )


def _deserialize_bundles(bundles: pa.Table, dtype: np.dtype) -> np.ndarray:
    byte_planes = [
        np.frombuffer(bundle, np.uint8).reshape(dtype.itemsize, -1)
        for bundle in bundles["records"].to_pylist()
    ]
    record_bytes = np.empty(
        (sum(bundle.shape[1] for bundle in byte_planes), dtype.itemsize), np.uint8
    )
    return (
        np.concatenate([bundle.T for bundle in byte_planes], out=record_bytes)
        .view(dtype)
        .ravel()
    )
