import random

import numpy as np
import pytest
import xxhash

from tests.building import table
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    assert_preserves_other_columns,
    corpus,
    replace_words,
    edge_case_rows,
    generate_text,
)
from tierlake.llm.components import connected_components
from tierlake.llm.simhash import (
    SimHashSettings,
    fingerprint_components,
    near_duplicate_groups,
    remove_near_duplicates,
)
from tierlake.sources.workspace import ScratchDir

NEAR_DUPLICATES = [
    (n, replace_words(generate_text(n % 20, 400), n, 2 * n)) for n in range(120)
]
ROWS = [*NEAR_DUPLICATES, (500, "Two words"), (501, "two\tWORDS "), *edge_case_rows()]


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    """Label each fingerprint with the lowest index in its connected component."""
    values = np.array(fingerprints, np.uint64)
    labels = np.arange(len(fingerprints))
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(fingerprints)).min(axis=1), labels
    ):
        labels = new_labels
    return labels.tolist()


def group_by_label(pairs):
    pairs = list(pairs)
    return {
        frozenset(item for item, item_label in pairs if item_label == label)
        for label in {label for _, label in pairs}
    }


@pytest.fixture(scope="module")
def expected():
    fingerprints = [reference_fingerprint(text) for _, text in ROWS]
    labels = reference_components(fingerprints, 2)
    ids_by_label = {
        label: [
            row[0]
            for row, row_label in zip(ROWS, labels)
            if row_label == label and row[0] is not None
        ]
        for label in labels
    }
    return [
        (row[0], value, min(ids_by_label[label], default=None), label)
        for row, value, label in zip(ROWS, fingerprints, labels)
    ]


def test_groups_match_brute_force(spark, expected):
    actual = near_duplicate_groups(corpus(spark, ROWS)).collect()
    unsigned_rows = [
        (doc_id, value % 2**64, component) for doc_id, value, component in actual
    ]
    assert_rows_equal(unsigned_rows, [row[:3] for row in expected])
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})


def test_deduplication_keeps_one_row_per_group(spark, expected):
    deduplicated_df = remove_near_duplicates(corpus(spark, ROWS))
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        {row[3]: row[2:3] for row in expected}.values(),
    )
    assert_preserves_other_columns(deduplicated_df)


@pytest.mark.parametrize("distance, max_shard", [(1, 4), (2, 4), (2, 10_000), (4, 4)])
def test_components_match_brute_force_regardless_of_shard_size(
    spark, work, distance, max_shard
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(300)]
    skewed_centres = centres * 3 + centres[:1] * 500
    fingerprints = list(
        {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
            for centre in skewed_centres
        }
    )
    signed_df = table(
        spark,
        "fingerprint long",
        [[(value + 2**63) % 2**64 - 2**63] for value in fingerprints],
    )
    actual = fingerprint_components(
        signed_df, work, SimHashSettings(3, distance, max_shard)
    ).collect()
    expected_groups = {
        group
        for group in group_by_label(
            zip(fingerprints, reference_components(fingerprints, distance))
        )
        if len(group) > 1
    }
    assert (
        group_by_label((value % 2**64, label) for value, label in actual)
        == expected_groups
    )


def test_connects_chain_and_star_graphs_across_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    edges = [(n, n + 1) for n in range(600)] + [(-1, -n) for n in range(2, 300)]
    labels = connected_components(
        table(session, "node long, root long", edges), ScratchDir(session, "test"), 1
    )
    assert group_by_label(labels.collect()) == {
        frozenset(range(601)),
        frozenset(range(-299, 0)),
    }


def test_handles_empty_input(spark):
    assert remove_near_duplicates(corpus(spark, [])).count() == 0
