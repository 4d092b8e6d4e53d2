import random
from collections import Counter
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    assert_preserves_other_columns,
    corpus,
    replace_words,
    edge_case_rows,
    generate_text,
)
from tierlake.llm import source_search, substring_dedup
from tierlake.llm.compact_windows import (
    PassageSettings,
    verified_passages,
    find_large_subtrees,
)
from tierlake.llm.rare_shingles import Shingles
from tierlake.llm.substring_dedup import remove_repeated_passages, repeated_passages
from tierlake.llm.words import Words
from tierlake.sources.workspace import SHUFFLE_CLEANUP_SETTING, ScratchDir


def make_doc_with_passage(doc_id, passage):
    rng = random.Random(doc_id)
    prefix, suffix = (
        generate_text(seed, rng.randint(1, 90)) for seed in (doc_id, -doc_id)
    )
    return doc_id, f"{prefix} {doc_id} {passage} {doc_id} {suffix}"


def word_ngrams(text, n_words):
    words = text.lower().split()
    return {
        tuple(words[start : start + n_words])
        for start in range(len(words) - n_words + 1)
    }


HOT = generate_text("hot", 50)
HIDDEN = generate_text("hidden", 50).split()
EXACT_DUPLICATES = [make_doc_with_passage(n, HOT) for n in range(100, 300)]
ORIGINALS = [
    make_doc_with_passage(n, generate_text(("near", n), 120)) for n in range(1000, 1100)
]
# The edits leave no exact 50-word match with the original; Jaccard similarity is 106 / 126.
NEAR_DUPLICATES = [
    make_doc_with_passage(
        n + 1000, replace_words(generate_text(("near", n), 120), 40, 80)
    )
    for n in range(1000, 1100)
]
# Every shingle of HIDDEN first occurs in a document that contains only a fragment of the passage.
DECOYS = [
    make_doc_with_passage(3000 + n, " ".join(HIDDEN[n % 46 :][:5])) for n in range(460)
]
DUPLICATES_AFTER_DECOYS = [
    make_doc_with_passage(n, " ".join(HIDDEN)) for n in (4000, 4001)
]
TOO_SHORT = [make_doc_with_passage(n, generate_text("short", 49)) for n in (5000, 5001)]
TOO_DIFFERENT = [
    make_doc_with_passage(5002, generate_text("far", 200)),
    make_doc_with_passage(
        5003, replace_words(generate_text("far", 200), *range(0, 200, 12))
    ),
]
FULL_DOC_DUPLICATES = [
    (9100, generate_text("long", 60_000).replace("a", "A")),
    (9101, "again " * 5_000),
    (None, HOT),
]
UNCHANGED_ROWS = [
    EXACT_DUPLICATES[0],
    *ORIGINALS,
    *DECOYS,
    DUPLICATES_AFTER_DECOYS[0],
    *TOO_SHORT,
    *TOO_DIFFERENT,
    *edge_case_rows(),
]
ROWS = [
    *UNCHANGED_ROWS,
    *EXACT_DUPLICATES[1:],
    *NEAR_DUPLICATES,
    DUPLICATES_AFTER_DECOYS[1],
    *FULL_DOC_DUPLICATES,
]


@pytest.fixture(scope="module")
def result(spark):
    return remove_repeated_passages(
        corpus(spark, ROWS).selectExpr("*", "text AS original")
    )


@pytest.fixture(scope="module")
def rows(result):
    return result.collect()


@given(
    st.lists(st.lists(st.integers(0, 9), max_size=40), min_size=1, max_size=4),
    st.integers(2, 8),
)
def test_each_span_maps_to_exactly_one_window_with_its_min_hash(texts, width):
    hashes = np.array([value << 32 for text in texts for value in text], np.uint64)
    nodes = find_large_subtrees(
        hashes, np.cumsum([0, *map(len, texts)]), width
    ).T.tolist()
    for text_index, text in enumerate(texts):
        windows = [node[1:] for node in nodes if node[0] == text_index]
        for start in range(len(text) - width + 1):
            centres = [
                centre
                for left, centre, right in windows
                if left <= start <= centre < start + width <= right
            ]
            assert [text[centre] for centre in centres] == [
                min(text[start : start + width])
            ]


def test_removes_exact_duplicate_passages(rows):
    texts = {row.doc_id: row.text for row in rows if row.passages}
    assert all(
        texts[doc_id] == text.replace(HOT, "") for doc_id, text in EXACT_DUPLICATES[1:]
    )
    assert [row.n_repeats for row in rows if row.doc_id == 100] == [
        len(EXACT_DUPLICATES)
    ]
    assert texts[4001] == DUPLICATES_AFTER_DECOYS[1][1].replace(" ".join(HIDDEN), "")
    assert [texts[doc_id].strip() for doc_id, _ in FULL_DOC_DUPLICATES] == ["", "", ""]


def test_removes_near_duplicate_passages(rows):
    assert (
        sum(2000 <= (row.doc_id or 0) < 2100 and "edit" not in row.text for row in rows)
        >= 95
    )


def test_output_documents_share_no_50_word_ngram(rows):
    documents = {(row.doc_id, row.text) for row in rows if row.text}
    assert (
        max(
            Counter(
                ngram for _, text in documents for ngram in word_ngrams(text, 50)
            ).values()
        )
        == 1
    )


def test_reported_passages_are_similar_to_an_earlier_source(rows):
    texts = {doc_id: (text or "").encode() for doc_id, text in ROWS}
    for row in rows:
        for begin, end, source_id, source_begin, source_end, similarity in row.passages:
            excerpts = (
                row.original.encode()[begin:end],
                texts[source_id][source_begin:source_end],
            )
            shingles, source_shingles = (
                word_ngrams(excerpt, 5) for excerpt in excerpts
            )
            assert (
                similarity
                == len(shingles & source_shingles) / len(shingles | source_shingles)
                >= 0.8
            )
            assert min(len(excerpt.split()) for excerpt in excerpts) >= 50 and (
                row.doc_id is None or source_id < row.doc_id
            )


def test_first_occurrences_and_edge_case_rows_are_unchanged(result):
    filtered_df = result.where("doc_id IS NULL OR doc_id NOT BETWEEN 2000 AND 2099")
    assert_rows_equal(
        filtered_df.where("size(passages) = 0").select("doc_id", "text"), UNCHANGED_ROWS
    )
    assert_preserves_other_columns(result)


def test_deduplicates_texts_built_from_overlapping_fragments(spark):
    rng = random.Random(0)
    base_words = rng.choices("abcd", k=300)
    fragments = (
        base_words[rng.randrange(300) :][: rng.randint(3, 25)] for _ in range(1500)
    )
    texts = [
        " ".join(word for fragment in batch for word in fragment)
        for batch in batched(fragments, 5)
    ]
    passages = repeated_passages(
        corpus(spark, enumerate(texts)), PassageSettings(min_words=12, shingle_words=3)
    ).collect()
    removed_starts = {
        (row.doc_id, start)
        for row in passages
        for start in range(row.begin, row.end - 22)
    }
    all_starts = {
        (n, start)
        for n, text in enumerate(texts)
        for start in range(0, len(text) - 22, 2)
    }
    remaining_ngrams = {
        (n, texts[n][start : start + 23]) for n, start in all_starts - removed_starts
    }
    assert max(Counter(ngram for _, ngram in remaining_ngrams).values()) == 1


def jaccard_similarity(left_text, right_text):
    left_shingles = word_ngrams(left_text, 5)
    right_shingles = word_ngrams(right_text, 5)
    return len(left_shingles & right_shingles) / len(left_shingles | right_shingles)


def generate_overlapping_texts(kind, seed):
    """Return texts that share many shingles with a passage, followed by the passage and its near duplicate."""
    passage = generate_text((kind, seed), 70)
    words = passage.split()
    earlier_texts_by_kind = {
        "variant": [replace_words(passage, 8, 61)],
        "variants": [replace_words(passage, 6 + n, 48 + n) for n in range(12)],
        "quotes": [" ".join(words[start : start + 40]) for start in (0, 15, 30)],
        "long quote": [" ".join(words[:55])],
        "chain": [replace_words(passage, 20)],
        "crowd": [replace_words(passage, 8, 61), replace_words(passage, 20, 49)] * 150,
    }
    return [*earlier_texts_by_kind[kind], passage, replace_words(passage, 35)]


def test_near_duplicate_removal_matches_brute_force_despite_earlier_partial_matches(
    spark,
):
    kinds = ["variant", "variants", "quotes", "long quote", "chain"] * 20 + [
        "crowd"
    ] * 4
    text_groups = {
        1000 * (n + 1): generate_overlapping_texts(kind, n)
        for n, kind in enumerate(kinds)
    }
    docs = [
        make_doc_with_passage(base_id + n, text)
        for base_id, texts in text_groups.items()
        for n, text in enumerate(texts)
    ]
    deduplicated_texts = dict(
        remove_repeated_passages(corpus(spark, docs)).select("doc_id", "text").collect()
    )
    false_negatives = Counter()
    for kind, (base_id, texts) in zip(kinds, text_groups.items()):
        assert (
            jaccard_similarity(*texts[-2:]) >= 0.8
            and deduplicated_texts[base_id]
            == make_doc_with_passage(base_id, texts[0])[1]
        )
        for n, text in enumerate(texts):
            if any(
                jaccard_similarity(text, earlier_text) >= 0.8
                for earlier_text in texts[:n]
            ):
                false_negatives[kind] += (
                    deduplicated_texts[base_id + n]
                    != make_doc_with_passage(base_id + n, "")[1]
                )
    assert false_negatives.total() == 0, false_negatives


def variants(n_texts, n_words):
    """Generate synthetic variants of one text, each with about 5% of its words replaced or deleted."""
    rng = random.Random(0)
    words = generate_text("template", n_words).split()
    return [
        " ".join(
            rng.choice(["", f"edit{n}"]) if rng.random() < 0.05 else word
            for word in words
        )
        for n in range(n_texts)
    ]


def test_avoids_materializing_all_pairs_and_is_independent_of_tile_size(
    spark, monkeypatch
):
    docs = corpus(spark, enumerate(variants(300, 150)))
    pair_counts = []
    original_store = ScratchDir.store

    def store_and_count_pairs(scratch_dir, df):
        stored_df = original_store(scratch_dir, df)
        if "source_begin" in stored_df.columns:
            pair_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(ScratchDir, "store", store_and_count_pairs)
    passages = repeated_passages(docs).collect()
    assert len({row.doc_id for row in passages}) > 200 and sum(pair_counts) < 10 * 300
    monkeypatch.setattr(substring_dedup, "_TILE_EXCERPT_BYTES", 20_000)
    monkeypatch.setattr(substring_dedup, "_TILE_SOURCE_BYTES", 60_000)
    assert sorted(repeated_passages(docs).collect()) == sorted(passages)


@pytest.mark.parametrize("probed_share", [0.02, 0.3])
def test_region_pruning_preserves_results(monkeypatch, probed_share):
    settings = PassageSettings()
    base_texts = variants(60, 200)
    reordered = [text[500:] + " " + text[:500] for text in base_texts[:10]]
    with_repeats = [text[:400] + text[300:] for text in base_texts[10:20]]
    texts = [
        text.encode()
        for text in random.Random(0).sample(
            [*reordered, *with_repeats, *base_texts[20:]], 60
        )
    ]
    shingles = Shingles(pa.array(texts), settings)
    ones = np.ones(len(shingles.hashes), np.int64)
    probe_indices = np.flatnonzero(
        np.random.default_rng(0).random(len(ones)) < probed_share
    )
    areas = [
        {
            **area,
            "key": n,
            "excerpt": texts[n][area["begin"] : area["end"]],
            "bucket": 0,
        }
        | {"settled": [{"begin": 100, "end": 600}] * (n % 2)}
        for n, text_areas in enumerate(
            source_search.probed_areas(
                shingles.windows(probe_indices, n=ones, home=ones)
            ).to_pylist()
        )
        for area in text_areas
    ]
    full_text_regions = [{"begin": 0, "end": max(map(len, texts))}]
    sources = [
        {"source": n, "text": text, "lot": 0.0, "regions": full_text_regions}
        for n, text in enumerate(texts)
    ]
    tile_args = (
        pa.Table.from_pylist(areas),
        pa.Table.from_pylist(sources),
        32,
        1,
        settings,
    )
    passages_with_pruning = source_search.find_additional_passages(*tile_args)
    monkeypatch.setattr(source_search._Tile, "_promising", lambda *_: slice(None))
    assert len(
        passages_with_pruning
    ) > 100 and passages_with_pruning == source_search.find_additional_passages(
        *tile_args
    )


@given(
    st.lists(st.lists(st.text("abé", min_size=1, max_size=40), max_size=6), max_size=4)
)
def test_shingle_hashes_match_polynomial_of_xxh64_word_hashes(texts):
    words = Words.of(pa.array([" ".join(text) for text in texts], pa.string()))
    word_hashes = (
        [xxhash.xxh64_intdigest(f"{word} ".encode()) for word in text] for text in texts
    )
    expected = [
        (first * 0x9E3779B97F4A7C15 + second) % 2**64
        for hashes in word_hashes
        for first, second in pairwise(hashes)
    ]
    shingle_starts = np.array(
        [
            index
            for start, stop in pairwise(words.bounds)
            for index in range(start, stop - 1)
        ],
        int,
    )
    assert words.rolling_shingles(2)[0].tolist() == expected
    assert words.rolling_shingles_at(shingle_starts[::3], 2).tolist() == expected[::3]


def reference_similar_passages(texts, positions):
    left_matches, right_matches = (
        [
            pos
            for pos in positions[n]
            if texts[n][pos] in {texts[1 - n][x] for x in positions[1 - n]}
        ]
        for n in (0, 1)
    )
    if (
        not left_matches
        or min(left_matches[-1] - left_matches[0], right_matches[-1] - right_matches[0])
        < 2
    ):
        return []
    left, right = (
        set(text[matches[0] : matches[-1] + 1])
        for text, matches in zip(texts, (left_matches, right_matches))
    )
    if (similarity := len(left & right) / len(left | right)) >= 0.8:
        return [
            (
                2 * left_matches[0],
                2 * left_matches[-1] + 1,
                2 * right_matches[0],
                2 * right_matches[-1] + 1,
                similarity,
            )
        ]
    split_side = max(
        left_matches, right_matches, key=lambda matches: max(np.diff(matches))
    )
    split_points = np.flatnonzero(np.diff(split_side) == max(np.diff(split_side))) + 1
    halves = (
        split_side[: split_points[len(split_points) // 2]],
        split_side[split_points[len(split_points) // 2] :],
    )
    return [
        passage
        for half in halves
        for passage in reference_similar_passages(
            texts,
            (
                (half, right_matches)
                if split_side is left_matches
                else (left_matches, half)
            ),
        )
    ]


@given(
    st.lists(
        st.tuples(st.text("abcdefwx", max_size=40), st.text("abcdefyz", max_size=40)),
        min_size=1,
        max_size=5,
    )
)
def test_batch_verification_matches_per_pair_reference(pairs):
    text_arrays = (pa.array(map(" ".join, side)) for side in zip(*pairs))
    actual = verified_passages(
        *text_arrays, PassageSettings(min_words=3, shingle_words=1)
    ).to_pylist()
    for texts, passages in zip(pairs, actual, strict=True):
        expected = reference_similar_passages(
            texts, [range(len(text)) for text in texts]
        )
        assert sorted(tuple(passage.values()) for passage in passages) == sorted(
            expected
        )


def test_source_trimming_and_pair_pruning_preserve_results(monkeypatch):
    settings = PassageSettings()
    base_texts = variants(40, 200)
    embedded_texts = [
        text[:400] + text[300:] if n % 4 == 0 else text
        for n, text in enumerate(base_texts)
    ]
    texts = pa.array(
        [
            f"{generate_text(n, 900)} {text} {generate_text(~n, 900)}".encode()
            for n, text in enumerate(embedded_texts)
        ]
    )
    shingles = Shingles(texts, settings)
    ones = np.ones(len(shingles.hashes), np.int64)
    probe_indices = np.flatnonzero(
        np.isin(
            shingles.hashes, Shingles(pa.array(base_texts[:1]), settings).hashes[::25]
        )
    )
    areas = pa.Table.from_pylist(
        [
            {
                **area,
                "key": n,
                "excerpt": texts[n].as_py()[area["begin"] : area["end"]],
                "bucket": 0,
                "settled": None,
            }
            for n, text_areas in enumerate(
                source_search.probed_areas(
                    shingles.windows(probe_indices, n=ones, home=ones)
                ).to_pylist()
            )
            for area in text_areas
        ]
    )
    regions = pa.array([[{"begin": 0, "end": 10**6}]] * 40)
    positions_by_text = (
        probe_indices[shingles.text[probe_indices] == n] - shingles.bounds[n]
        for n in range(40)
    )
    probe_hits = pa.array(
        [
            [{"place": pos, "reach": 0} for pos in positions]
            for positions in positions_by_text
        ]
    )
    trimmed_sources = source_search.surroundings(texts, regions, probe_hits, settings)
    assert (
        max(len(text.split()) for text in trimmed_sources.field("text").to_pylist())
        < 350
    )

    def find_passages(texts, regions):
        sources = pa.table(
            {
                "source": range(40),
                "text": texts,
                "lot": np.zeros(40),
                "regions": regions,
            }
        )
        return source_search.find_additional_passages(areas, sources, 32, 1, settings)

    passages = find_passages(
        trimmed_sources.field("text"), trimmed_sources.field("regions")
    )
    monkeypatch.setattr(source_search, "_RUNS_AT_ONCE", 0)
    assert len(passages) > 30 and passages == find_passages(texts, regions)


def test_enables_shuffle_cleanup_for_each_step_and_restores_session_config(
    spark, monkeypatch
):
    observed_settings = set()
    original_store = ScratchDir.store

    def record_setting_and_store(scratch_dir, df):
        observed_settings.add(spark.conf.get(SHUFFLE_CLEANUP_SETTING))
        return original_store(scratch_dir, df)

    monkeypatch.setattr(ScratchDir, "store", record_setting_and_store)
    assert repeated_passages(corpus(spark, EXACT_DUPLICATES[:2])).count() == 1
    assert (
        observed_settings == {"true"}
        and spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
    )


def test_handles_empty_input(spark):
    assert repeated_passages(corpus(spark, [])).count() == 0
