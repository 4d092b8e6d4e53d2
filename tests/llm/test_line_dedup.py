from collections import Counter
from itertools import groupby, pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    assert_no_python_udfs,
    assert_preserves_other_columns,
    corpus,
    edge_case_rows,
    generate_text,
)
from tierlake.llm.line_dedup import ChunkSettings, line_chunks, remove_repeated_chunks


def lines(seed, n_lines):
    return "\n".join(generate_text((seed, n), 5) for n in range(n_lines))


REPEATED_BLOCK = lines("block", 30)
ROWS = [
    *[
        (n, f"{lines(n, n % 7 + 1)}\n{REPEATED_BLOCK}\n{lines(-n, 3)}")
        for n in range(1, 30)
    ],
    (40, f"{lines('twice', 20)}\n{lines('twice', 20)}"),
    *[(n, lines("copy", 9)) for n in (41, 42, None)],
    *[(n, "a single line") for n in (43, 44)],
    *[(n, "\n\n \n") for n in (45, 46)],
    *[(47, lines("repeated row", 6))] * 2,
    (48, lines("very long", 20_000)),
    (49, lines("very long", 20_000) + "\nend"),
    *[
        (
            50 + n,
            "\n".join(
                [lines(("run", n), n % 3 + 1), *[f"run {n % 4}"] * n, f"end {n}"]
            ),
        )
        for n in range(2, 20)
    ],
    *edge_case_rows(),
]


def reference_chunks(text):
    text_lines = text.split("\n")
    line_hashes = [xxhash.xxh64_intdigest(line.encode(), 42) for line in text_lines]
    rolling_hashes = [
        (current ^ previous << 1 ^ previous >> 63 ^ 2**63) % 2**64
        for previous, current in pairwise([0, *line_hashes])
    ]
    is_forced_boundary = [
        n > 0 and n % 2 == 0
        for _, run in groupby(rolling_hashes)
        for n, _ in enumerate(run)
    ]
    candidates = (
        n
        for n in range(2, len(text_lines) - 1)
        if rolling_hashes[n - 1] <= rolling_hashes[n]
    )
    boundaries = [
        n
        for n in candidates
        if rolling_hashes[n - 2] > rolling_hashes[n - 1] or is_forced_boundary[n - 1]
    ]
    return [
        "\n".join(text_lines[start:stop])
        for start, stop in pairwise([0, *boundaries, len(text_lines)])
    ]


def brute_force(rows, keep_first):
    documents = sorted(
        {row for row in rows if row[1] is not None},
        key=lambda row: (row[0] is None, row[0] or 0),
    )
    chunk_counts = Counter(
        chunk for _, text in documents for chunk in reference_chunks(text)
    )
    seen = {chunk for chunk, n in chunk_counts.items() if n > 1 and not keep_first}
    results = {}
    for row in documents:
        retained, removed = [], []
        for chunk in reference_chunks(row[1]):
            (
                removed
                if chunk in seen and "\n" in chunk and chunk.strip()
                else retained
            ).append(chunk)
            seen.add(chunk)
        results[row] = (
            "\n".join(retained),
            len(removed),
            sum(chunk.count("\n") + 1 for chunk in removed),
        )
    return [(row[0], *results.get(row, (None, 0, 0))) for row in rows]


@pytest.mark.parametrize("keep_first", [True, False])
def test_chunk_deduplication_matches_brute_force(spark, keep_first):
    result = remove_repeated_chunks(
        corpus(spark, ROWS), ChunkSettings(keep_first=keep_first)
    )
    expected = brute_force(ROWS, keep_first)
    assert_rows_equal(
        result.select("doc_id", "text", "n_chunks_removed", "n_lines_removed"), expected
    )
    assert all(row[3] >= 20 for row in expected[1:29]) and (42, "") in [
        row[:2] for row in expected
    ]
    assert_preserves_other_columns(result)
    assert_no_python_udfs(result)


def test_inserted_line_changes_only_adjacent_chunks(spark):
    text = lines("original", 200)
    docs = corpus(
        spark, [(1, text), (2, text.replace("\n", "\ninserted\n", 1))]
    ).orderBy("doc_id")
    before, after = (
        row[0]
        for row in docs.select(
            line_chunks(F.col("text"), ChunkSettings(3, 4))
        ).collect()
    )
    assert "\n".join(before) == text and all(chunk.count("\n") >= 3 for chunk in before)
    assert len(before) > 15 and len(set(before) - set(after)) <= 2


@pytest.mark.parametrize("settings", [ChunkSettings(), ChunkSettings(3, 4)])
def test_splits_run_of_identical_lines_and_deduplicates_interior_chunks(
    spark, settings
):
    text = "\n".join([lines("before", 5), *["the same line"] * 181, lines("after", 5)])
    docs = corpus(spark, [(1, text)])
    chunks = docs.select(line_chunks(F.col("text"), settings)).first()[0]
    assert "\n".join(chunks) == text and all(
        chunk.count("\n") + 1 >= settings.min_lines for chunk in chunks
    )
    deduplicated_text = remove_repeated_chunks(docs, settings).first().text
    assert (
        settings.min_lines
        <= deduplicated_text.count("the same line")
        <= settings.window_lines + 4 * settings.min_lines
    )
    assert deduplicated_text.replace("the same line\n", "") == text.replace(
        "the same line\n", ""
    )


def test_keeps_distinct_chunks_on_hash_collision(spark, monkeypatch):
    original_hash = F.xxhash64
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda value: original_hash(
            F.length(value) if str(value) == "chunk" else value
        ),
    )
    result = remove_repeated_chunks(
        corpus(spark, [(1, "a\nb"), (2, "c\nd"), (3, "c\nd")])
    )
    assert_rows_equal(
        result.select("doc_id", "text"), [(1, "a\nb"), (2, "c\nd"), (3, "")]
    )


def test_handles_empty_input(spark):
    assert remove_repeated_chunks(corpus(spark, [])).count() == 0
