"""Exact deduplication by merging sorted runs of digests up binomial trees.

Each batch of documents becomes a sorted run with one entry per distinct digest, holding the preferred id and the row
count. At each level, ``fan_in`` sibling nodes exchange their runs and each merges one slice of their digest range. Each
slice therefore has its own tree, merges are the same size at the root as at a leaf, and a text with a billion copies
takes only one entry per run.

Texts are duplicates if they are identical after lowercasing A-Z; null is treated as empty. Entries are merged only if
both SHA-256 and length match, and the texts in each resulting group are then compared byte by byte.
"""

from __future__ import annotations

import hashlib
import string
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.arrays import run_start_mask, batched_udf, to_utf8_bytes
from tierlake.llm.documents import document_key, bloom_join, filter_retained_documents
from tierlake.sources.workspace import ScratchDir

_SHA_BYTES, _LENGTH_BYTES = 32, 4
_DIGEST_BYTES = _SHA_BYTES + _LENGTH_BYTES
_ENTRY = np.dtype(
    [("digest", f"S{_DIGEST_BYTES}"), ("rank", "i8"), ("n_rows", "i8"), ("named", "?")]
)
_RUNS = "node long, slice long, run binary"


@dataclass(frozen=True)
class MergeSettings:
    """``run_rows`` is the approximate number of entries per merge. Neither it nor ``fan_in`` affects results."""

    keep_largest: bool = False
    fan_in: int = 8
    run_rows: int = 250_000

    def __post_init__(self):
        if self.fan_in < 2:
            raise ValueError("a merge takes at least two runs")


def find_duplicate_groups(
    docs: DataFrame, settings: MergeSettings = MergeSettings()
) -> DataFrame:
    """Return ``doc_id``, the group's ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Keeps the smallest id, or the largest with ``keep_largest``; a null id is kept only if the group has no other id.
    Identical rows all count towards the group size, and exactly one row per group is kept.
    """
    rows, members = _group_by_digest(docs, settings)
    return rows.join(members.drop("digest"), "key", "left").selectExpr(
        "key.doc_id",
        "coalesce(keep_id, key.doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(kept AND serial = first, true) AS kept",
        f"lower(hex(substring(digest, 1, {_SHA_BYTES}))) AS text_sha256",
    )


def remove_duplicates(
    docs: DataFrame, settings: MergeSettings = MergeSettings()
) -> DataFrame:
    """Deduplicate by text, keeping the row selected by :func:`find_duplicate_groups`."""
    _, members = _group_by_digest(docs, settings)
    return filter_retained_documents(docs, members.select("key", "kept"))


def _group_by_digest(
    docs: DataFrame, settings: MergeSettings
) -> tuple[DataFrame, DataFrame]:
    """Return every row's digest, and the verified members of each duplicate group with their ``kept`` flag."""
    scratch = ScratchDir(docs.sparkSession, "exact-duplicates")
    digest = batched_udf(_digests, "binary")("text")
    row_id = F.monotonically_increasing_id()
    hashed = docs.select(document_key(), digest.alias("digest"), row_id.alias("serial"))
    rows, n_rows = scratch.store_measured(hashed, F.count("*"))
    groups = scratch.store(_tree_merge(rows, n_rows, settings))

    # Grouping by digest as well would send a hot digest to one task and stop Spark from splitting the skewed join.
    group_aggs = [F.max(name).alias(name) for name in groups.columns]
    members = scratch.store(
        rows.join(groups, "digest")
        .groupBy("key")
        .agg(F.min("serial").alias("first"), *group_aggs)
    )
    _check_hash_collisions(docs, members)
    # The same id can appear with several case variants of a text; keep only one of them.
    candidates = members.where("key.doc_id <=> keep_id")
    kept_keys = (
        candidates.groupBy("digest")
        .agg(F.min("key").alias("key"))
        .select("key", F.lit(True).alias("kept"))
    )
    return rows, scratch.store(
        members.join(kept_keys, "key", "left").fillna({"kept": False})
    )


def _tree_merge(rows: DataFrame, n_rows: int, settings: MergeSettings) -> DataFrame:
    """Return ``digest``, ``keep_id`` and ``group_size`` for each digest shared by multiple rows."""
    fan_in = settings.fan_in
    n_merges = max(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        n_rows / settings.run_rows,
    )
    height = next(levels for levels in count(1) if fan_in**levels >= n_merges)

    def build_leaf_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run = _merge_sorted_runs([_batch_to_entries(batch)])
            yield _partition_run(
                run, zlib.crc32(run.tobytes()) % fan_in ** (height - 1), fan_in
            )

    def merge_level(runs: DataFrame, n_slices: int) -> DataFrame:
        def merge(siblings: pa.Table) -> pa.Table:
            return pa.table(
                _partition_run(
                    _merge_sorted_runs(_deserialize_runs(siblings)),
                    siblings["node"][0].as_py() // fan_in,
                    n_slices,
                )
            )

        return runs.groupBy("node", "slice").applyInArrow(merge, _RUNS)

    # Bitwise NOT reverses the id order, so merges can always keep the smallest rank.
    rank_fn = F.bitwise_not if settings.keep_largest else F.col
    runs = rows.select("digest", rank_fn("key.doc_id").alias("rank")).mapInArrow(
        build_leaf_runs, _RUNS
    )
    for level in range(2, height + 1):
        runs = merge_level(runs, fan_in**level)
    roots = runs.groupBy("slice").applyInArrow(
        _find_duplicate_digests, "digest binary, rank long, group_size long"
    )
    return roots.select("digest", rank_fn("rank").alias("keep_id"), "group_size")


def _check_hash_collisions(docs: DataFrame, members: DataFrame) -> None:
    """Refuse to go on if any group holds different texts. Only texts that have a copy are shuffled."""
    texts = bloom_join(
        docs.select(document_key(), "text"), members.select("key", "digest")
    )
    lowercased = F.translate(
        F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    distinct_counts = (
        texts.select("digest", lowercased).distinct().groupBy("digest").count()
    )
    if collision := distinct_counts.where("count > 1").first():
        raise RuntimeError(f"different texts have the digest {collision.digest.hex()}")


def _digests(texts: pa.Array) -> pa.Array:
    lowercased = map(bytes.lower, to_utf8_bytes(texts))
    return pa.array(
        [
            hashlib.sha256(text).digest() + len(text).to_bytes(_LENGTH_BYTES)
            for text in lowercased
        ]
    )


def _batch_to_entries(batch: pa.RecordBatch) -> np.ndarray:
    entries = np.empty(len(batch), _ENTRY)
    entries["digest"] = batch["digest"].to_pylist()
    entries["rank"] = batch["rank"].fill_null(np.iinfo(np.int64).max)
    entries["n_rows"] = 1
    entries["named"] = batch["rank"].is_valid()
    return entries


def _deserialize_runs(siblings: pa.Table) -> Iterator[np.ndarray]:
    return (np.frombuffer(run, _ENTRY) for run in siblings["run"].to_pylist())


def _merge_sorted_runs(runs: Iterable[np.ndarray]) -> np.ndarray:
    """Merge runs into a single run with one entry per digest. NumPy's stable sort detects and merges sorted runs."""
    entries = np.concatenate(list(runs))
    entries = entries[np.argsort(entries["digest"], kind="stable")]
    group_starts = np.flatnonzero(run_start_mask(entries["digest"]))
    merged = entries[group_starts]
    for field, reducer in (
        ("rank", np.minimum),
        ("n_rows", np.add),
        ("named", np.logical_or),
    ):
        merged[field] = reducer.reduceat(entries[field], group_starts)
    return merged


def _partition_run(run: np.ndarray, parent: int, n_slices: int) -> pa.RecordBatch:
    """Range-partition a run by digest into serialized slices for its parent node."""
    prefixes = run["digest"].astype("S4").view(">u4").astype(np.int64)
    slice_ids = prefixes * n_slices >> 32
    starts = np.flatnonzero(run_start_mask(slice_ids))
    chunks = [chunk.tobytes() for chunk in np.split(run, starts[1:])]
    return pa.record_batch(
        {
            "node": np.full(len(starts), parent),
            "slice": slice_ids[starts],
            "run": chunks,
        }
    )


def _find_duplicate_digests(siblings: pa.Table) -> pa.Table:
    run = _merge_sorted_runs(_deserialize_runs(siblings))
    run = run[run["n_rows"] > 1]
    digests = pa.array(run["digest"].view(f"V{_DIGEST_BYTES}").tolist(), pa.binary())
    return pa.table(
        {
            "digest": digests,
            "rank": pa.array(run["rank"], mask=~run["named"]),
            "group_size": run["n_rows"],
        }
    )
