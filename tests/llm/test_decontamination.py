import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.building import get_physical_plan, table
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    assert_preserves_other_columns,
    corpus,
    edge_case_rows,
    generate_text,
)
from tierlake.llm.decontamination import (
    SearchSettings,
    contamination,
    longest_matches,
    remove_contaminated,
)
from tierlake.llm.suffix_arrays import suffix_array

LONG_ITEM = generate_text("item", 30)
BENCHMARK_ITEMS = [
    (1, LONG_ITEM),
    (1, LONG_ITEM),
    (2, "Short one?"),
    (3, None),
    (4, "?!"),
    (None, generate_text("unnamed", 12)),
]


def reference_tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_maximal_matches(doc_words, item_words):
    """Yield (document position, item position, length) for each common word run that cannot be extended either way."""
    for doc_pos in range(len(doc_words)):
        for item_pos in (
            item_pos
            for item_pos, word in enumerate(item_words)
            if word == doc_words[doc_pos]
        ):
            if not (
                doc_pos
                and item_pos
                and doc_words[doc_pos - 1] == item_words[item_pos - 1]
            ):
                is_equal = [
                    a == b
                    for a, b in zip(
                        doc_words[doc_pos : doc_pos + len(item_words)],
                        item_words[item_pos:],
                    )
                ]
                yield doc_pos, item_pos, [*is_equal, False].index(False)


def brute_force(rows, items, min_words):
    for doc_id, text in rows:
        words = reference_tokenize(text)
        matches = {
            (doc_pos, length, None if item_id is None else str(item_id), item_pos)
            for item_id, item in items
            for doc_pos, item_pos, length in find_maximal_matches(
                words, reference_tokenize(item)
            )
            if length >= min(min_words, len(reference_tokenize(item)))
        }
        matched_positions = {
            pos
            for doc_pos, length, *_ in matches
            for pos in range(doc_pos, doc_pos + length)
        }
        yield doc_id, len(words), len(matched_positions), sorted(matches, key=repr)


def benchmark(spark, items):
    return table(spark, "item_id long, text string", items)


def collect_matches(df):
    return [
        (*row[:3], sorted(map(tuple, row.matches), key=repr)) for row in df.collect()
    ]


def generate_small_vocab_texts(seed, n_texts, max_words):
    rng = random.Random(seed)
    return [
        (n, " ".join(rng.choices(["a", "B", "c,"], k=rng.randint(0, max_words))))
        for n in range(n_texts)
    ]


@given(st.lists(st.integers(0, 3), max_size=60))
def test_suffixes_are_sorted_up_to_sentinel(values):
    tokens = [*values, 0]
    suffixes = suffix_array(np.array(tokens), len(tokens)).tolist()
    prefixes = [tokens[start : tokens.index(0, start)] for start in suffixes]
    assert (
        prefixes == sorted(prefixes)
        and sorted(suffixes) == np.flatnonzero(tokens).tolist()
    )


@pytest.mark.parametrize(
    "settings", [SearchSettings(5), SearchSettings(5, shard_bytes=100, block_bytes=120)]
)
def test_contamination_matches_brute_force_across_shard_and_block_sizes(
    spark, settings
):
    rows = generate_small_vocab_texts(1, 80, 50)
    items = generate_small_vocab_texts(2, 12, 20)
    matches_df = contamination(corpus(spark, rows), benchmark(spark, items), settings)
    assert_rows_equal(collect_matches(matches_df), brute_force(rows, items, 5))


def test_detects_and_removes_contaminated_documents_among_edge_cases(spark):
    words = LONG_ITEM.split()
    contaminated_rows = [
        (1, f"x {'; '.join(words[3:13]).replace('a', 'A')} y"),
        (2, "a SHORT... one"),
        (None, BENCHMARK_ITEMS[-1][1]),
    ]
    clean_rows = [
        (3, " ".join(words[:9])),
        (4, " ".join(words[9:18])),
        (5, "short"),
        *edge_case_rows(),
    ]
    docs = corpus(spark, contaminated_rows + clean_rows)
    items = benchmark(spark, BENCHMARK_ITEMS)
    assert_rows_equal(
        collect_matches(contamination(docs, items)),
        brute_force(contaminated_rows + clean_rows, BENCHMARK_ITEMS, 10),
    )
    decontaminated_df = remove_contaminated(docs, items)
    assert_rows_equal(decontaminated_df.select("doc_id", "text"), clean_rows)
    assert_preserves_other_columns(decontaminated_df)


def test_finds_longest_match_per_item_across_shards(spark):
    rows = generate_small_vocab_texts(3, 40, 40)
    items = [*generate_small_vocab_texts(4, 10, 25), (99, "unseen")]
    expected = []
    for item_id, item in items:
        words = reference_tokenize(item)
        matches = [
            (-n, doc_id, doc_pos, item_pos)
            for doc_id, text in rows
            for doc_pos, item_pos, n in find_maximal_matches(
                reference_tokenize(text), words
            )
        ]
        for neg_length, doc_id, doc_pos, item_pos in sorted(matches)[:1]:
            expected.append((str(item_id), -neg_length, item_pos, doc_id, doc_pos))
    settings = SearchSettings(shard_bytes=300, block_bytes=200)
    assert_rows_equal(
        longest_matches(corpus(spark, rows), benchmark(spark, items), settings),
        expected,
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        contamination(corpus(spark, []), benchmark(spark, BENCHMARK_ITEMS)).count() == 0
    )
    assert remove_contaminated(
        corpus(spark, edge_case_rows()), benchmark(spark, [])
    ).count() == len(edge_case_rows())
    assert (
        longest_matches(corpus(spark, edge_case_rows()), benchmark(spark, [])).count()
        == 0
    )


def test_searches_corpus_once_without_shuffle(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    plan = get_physical_plan(
        remove_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS))
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
