"""NumPy and Arrow helpers for the work inside one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20


def split_into_blocks(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut items into consecutive blocks that exceed the budget by at most their last item."""
    block = (np.cumsum(weights) - weights) // budget
    for start, stop in pairwise(
        [*np.flatnonzero(run_start_mask(block)).tolist(), len(weights)]
    ):
        yield slice(start, stop)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True at the first element of each run of equal values."""
    heads = np.ones(len(values), bool)
    heads[1:] = values[1:] != values[:-1]
    return heads


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """A stable argsort. For hashes, NumPy's two vectorized sorts are faster than its one stable sort."""
    order = np.argsort(values)
    return np.sort(run_start_mask(values[order]).cumsum() << 32 | order) & (2**32 - 1)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of some consecutive groups begins, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``count`` consecutive numbers from each start, end to end."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def range_argmax_middle(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """The index of the middle one of the greatest values in each range."""
    indexes = concat_ranges(starts, stops - starts)
    owner = np.repeat(np.arange(len(starts)), stops - starts)
    greatest = (
        values[indexes]
        == np.maximum.reduceat(values[indexes], counts_to_offsets(stops - starts)[:-1])[
            owner
        ]
    )
    counts = np.bincount(owner[greatest])
    return indexes[greatest][counts_to_offsets(counts)[:-1] + counts // 2]


def splitmix64(values: np.ndarray, seed: int) -> np.ndarray:
    """A one-to-one mix of 64-bit numbers (SplitMix64) that orders them differently for every seed."""
    mixed = values.view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def lengths(values: pa.Array) -> np.ndarray:
    """The elements of each list or the bytes of each text; null has none."""
    measure = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return measure(values).fill_null(0).to_numpy().astype(np.int64)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """The bytes of each text; null is empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def group_into_lists(
    owners: np.ndarray, n_owners: int, elements: pa.Array
) -> pa.ListArray:
    """One list for each owner, with its elements in their given order."""
    offsets = counts_to_offsets(np.bincount(owners, minlength=n_owners))
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), elements.take(np.argsort(owners, kind="stable"))
    )


def batched_udf(
    kernel: Callable[..., pa.Array], returns: str, budget: int = SLICE_BYTES
) -> Callable[..., Column]:
    """A column function that hands a kernel whole rows, about ``budget`` bytes or list elements at a time.

    Kernels need many times their input in working memory, which would otherwise follow the session's batch size.
    """

    def in_slices(*columns: pa.Array) -> pa.Array:
        # A worker outlives its task, and Arrow's allocator would go on holding all that earlier kernels needed.
        pa.default_memory_pool().release_unused()
        parts = split_into_blocks(sum(map(lengths, columns)), budget)
        return pa.concat_arrays(
            [kernel(*(column[part] for column in columns)) for part in parts]
        )

    return F.arrow_udf(in_slices, returns)
