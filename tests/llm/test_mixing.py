import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.building import table
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    assert_no_python_udfs,
    assert_preserves_other_columns,
    corpus,
    edge_case_rows,
)
from tierlake.llm.mixing import MixSettings, allocate, assign_cyclic_weights, mix

COLUMNS = "doc_id long, text string, source string"
SOURCES = ["hot", "hot", "hot", "B", "a", "é", "\U0001f600", "￿", None]
ROWS = [
    *[
        (
            n,
            "w " * int(random.Random(n).lognormvariate(3, 1)),
            random.Random(-n).choice(SOURCES),
        )
        for n in range(2000)
    ],
    *[(*row, "odd") for row in edge_case_rows()],
    (5000, None, "only blanks"),
]


def reference_targets(sizes, volume):
    """Allocate target sizes by weight, repeatedly capping sources over their limit and redistributing the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)
    }, {}
    while weights:
        share = (volume * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 2.0 * sizes[source]
            for source, weight in weights.items()
            if share * weight > 2 * sizes[source]
        }
        targets |= capped or {
            source: share * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def brute_force(docs, volume):
    rows = docs.select(
        "doc_id", "source", "text", F.xxhash64(F.lit(0), "doc_id", "text")
    ).collect()
    units = [
        (doc_id, source, len((text or "").encode().split()), row_hash)
        for doc_id, source, text, row_hash in rows
    ]
    sizes = {
        source: sum(unit[2] for unit in units if unit[1] == source)
        for source in {unit[1] for unit in units}
    }
    for source, target in reference_targets(sizes, volume).items():
        unit_counts = Counter(unit for unit in units if unit[1] == source)
        full_epochs, remainder = divmod(target, sizes[source] or 1)
        weighted_size = sum(unit[2] ** 1.5 for unit in unit_counts.elements()) or 1

        def pareto_rank(unit, remainder=remainder, weighted_size=weighted_size):
            inclusion_prob = remainder * unit[2] ** 0.5 / weighted_size
            uniform = unit[3] % 2**64 / 2**64
            return (
                uniform / (1 - uniform) * max(1 - inclusion_prob, 0) / inclusion_prob
                if inclusion_prob
                else math.inf
            )

        for unit in sorted(unit_counts, key=pareto_rank):
            size = unit[2] * unit_counts[unit]
            is_sampled, remainder = 0 < size <= 2 * remainder, remainder - size
            yield from [
                (*unit[:3], sizes[source], target, int(full_epochs) + is_sampled)
            ] * unit_counts[unit]


@pytest.mark.parametrize("volume", [0.4, 1.5, 3.0])
def test_sample_matches_full_sort_by_pareto_rank(spark, volume):
    docs = corpus(spark, ROWS, COLUMNS)
    allocation_df = allocate(
        docs, MixSettings(assign_cyclic_weights(docs, (5, 2, 1)), volume)
    )
    assert_rows_equal(allocation_df, brute_force(docs, volume))
    excess_error_df = allocation_df.groupBy("source").agg(
        F.expr("abs(sum(copies * size) - max(target)) - max(size) / 2")
    )
    assert max(row[1] for row in excess_error_df.collect()) <= 0
    assert_no_python_udfs(allocation_df)


def test_document_sample_has_exact_size_and_is_weighted_by_preference(spark):
    docs = corpus(spark, [(n, "x", "s") for n in range(6000)], COLUMNS)
    preference = F.when(F.col("doc_id") == 0, 100).otherwise(F.col("doc_id") % 3 + 1)
    settings = MixSettings(
        table(spark, "source string, weight int", [("s", 1)]),
        0.4,
        size=F.lit(1),
        preference=preference,
    )
    sampled_ids = [row.doc_id for row in mix(docs, settings).collect()]
    assert len(sampled_ids) == 2400 and 0 in sampled_ids
    assert [
        sum(n % 3 == level for n in sampled_ids) for level in range(3)
    ] == pytest.approx([400, 800, 1200], abs=70)


def test_mix_replicates_rows_as_allocated_regardless_of_partitioning(spark):
    docs = corpus(spark, ROWS, COLUMNS)
    settings = MixSettings(
        table(
            spark,
            "source string, weight double",
            [("hot", 3.0), (None, 1.0), ("a", 0.0)],
        ),
        0.3,
    )
    mixed_df = mix(docs.repartition(5), settings)
    assert_rows_equal(
        mixed_df.select("doc_id", "source", "copy"),
        [
            (row.doc_id, row.source, n + 1)
            for row in allocate(docs, settings).collect()
            for n in range(row.copies)
        ],
    )
    assert_rows_equal(
        mixed_df.groupBy("source").agg(F.max("copy")), [("hot", 2), (None, 2)]
    )
    assert_preserves_other_columns(mixed_df, "copy")


def test_handles_empty_input(spark):
    docs = corpus(spark, [], COLUMNS)
    assert mix(docs, MixSettings(assign_cyclic_weights(docs, [1]))).count() == 0
