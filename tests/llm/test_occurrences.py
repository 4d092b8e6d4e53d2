import random
from collections import defaultdict

import numpy as np
import pyarrow as pa

from tierlake.llm.arrays import group_into_lists, to_struct_array
from tierlake.llm.occurrences import summarize_repeated_hashes
from tierlake.sources.workspace import ScratchDir


def test_repeated_hashes_get_count_and_first_occurrence_using_compact_balanced_shards(
    spark, work, monkeypatch
):
    rng = random.Random(0)
    by_hash = defaultdict(list)
    captured_sizes = []
    original_store = ScratchDir.store
    rows = [
        (
            key,
            [
                (rng.choice([7, rng.randrange(9000)]), position)
                for position in range(100)
            ],
        )
        for key in range(200, 0, -1)
    ]
    for key, occurrences in rows:
        for minhash, position in occurrences:
            by_hash[minhash].append((key, position))

    def summarize(records, doc_indices, n_documents):
        earliest = records["earliest"]
        matches = to_struct_array(
            at=records["at"],
            n=records["n"],
            source=earliest["key"][:, 0],
            source_at=earliest["at"],
        )
        return {"found": group_into_lists(doc_indices, n_documents, matches)}

    def store_and_capture_sizes(scratch_dir, df):
        stored_df = original_store(scratch_dir, df)
        if "sender" in stored_df.columns:
            captured_sizes.append(
                np.array(stored_df.selectExpr("sender", "length(records)").collect())
            )
        return stored_df

    monkeypatch.setattr(ScratchDir, "store", store_and_capture_sizes)
    docs = spark.createDataFrame(
        rows, "key long, listed array<struct<minhash long, at int>>"
    ).repartition(5)
    output_schema = "found array<struct<at int, n long, source long, source_at int>>"
    summary_df = summarize_repeated_hashes(
        docs, lambda x: x, ("at",), summarize, output_schema, 8, work
    )
    expected = [
        (*occurrence, len(group), *min(group))
        for group in by_hash.values()
        if len(group) > 1
        for occurrence in group
    ]
    assert sorted(
        map(tuple, summary_df.selectExpr("key", "inline(found)").collect())
    ) == sorted(expected)
    (batch_sizes,) = captured_sizes
    bytes_per_shard = np.bincount(*batch_sizes.T)
    assert (
        len(batch_sizes) < len(expected) / 100
        and bytes_per_shard.max() < 1.5 * bytes_per_shard.min()
    )
