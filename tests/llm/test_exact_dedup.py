import hashlib
from collections import defaultdict

import pyarrow as pa
import pytest

from tests.comparing import assert_rows_equal
from tests.llm.corpora import assert_preserves_other_columns, corpus, edge_case_rows
from tierlake.llm import exact_dedup
from tierlake.llm.exact_dedup import (
    MergeSettings,
    find_duplicate_groups,
    remove_duplicates,
)

ROWS = [
    *[(n, "Hot text" if n % 3 == 0 else f"text {n % 1000}") for n in range(3000)],
    (-1, "one id, two spellings"),
    (-1, "One id, two spellings"),
    (-2, "É"),
    (-3, "é"),
    *edge_case_rows(),
]


def brute_force(rows, select_id):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[(text or "").encode().lower()].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        for index, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), index == ids.index(
                keep_id
            ), hashlib.sha256(text).hexdigest()


@pytest.mark.parametrize(
    "settings",
    [MergeSettings(fan_in=2, run_rows=100), MergeSettings(keep_largest=True, fan_in=3)],
)
def test_duplicate_groups_match_brute_force_across_merge_tree_shapes(spark, settings):
    expected = brute_force(ROWS, max if settings.keep_largest else min)
    assert_rows_equal(find_duplicate_groups(corpus(spark, ROWS), settings), expected)


def test_keeps_one_row_per_distinct_text(spark):
    deduplicated_df = remove_duplicates(corpus(spark, ROWS))
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [row[:1] for row in brute_force(ROWS, min) if row[3]],
    )
    assert_preserves_other_columns(deduplicated_df)


def test_raises_on_digest_collision(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_digests", lambda texts: pa.array([bytes(36)] * len(texts))
    )
    with pytest.raises(RuntimeError, match="different texts"):
        find_duplicate_groups(corpus(spark, [(1, "one"), (2, "two")]))


def test_handles_empty_input(spark):
    assert find_duplicate_groups(corpus(spark, [])).count() == 0
