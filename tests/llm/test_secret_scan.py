"""All credentials in this module are synthetic test data."""

import random
import string

import pytest
from pyspark.sql import functions as F

from tests.building import get_physical_plan, table
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    assert_no_python_udfs,
    assert_preserves_other_columns,
    corpus,
    edge_case_rows,
)
from tierlake.llm.secret_scan import candidates, scan_secrets, train_secret_forest

FINDINGS_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)
WORDS = "service manager factory request handler client storage window number".split()


def finding(seed):
    """Generate a labelled finding. Each kind of false positive differs from a secret in exactly one input field."""
    rng = random.Random(seed)
    words = " ".join(rng.choices(WORDS, k=3))
    value = "".join(
        rng.choices(
            rng.choice([string.ascii_lowercase, string.hexdigits]),
            k=rng.randint(20, 40),
        )
    )
    secret = {
        "path": "deploy/app.env",
        "before": f'{words} token = "',
        "value": value,
        "after": f'" {words}',
    }
    false_positive_overrides = [
        {"path": "tests/fixtures.py"},
        {"before": f'{words} commit = "'},
        {"value": "".join(rng.choices(WORDS, k=4))},
        {"value": "x" * len(value)},
    ]
    is_secret = seed % 2 == 0
    return (
        *(
            secret if is_secret else secret | rng.choice(false_positive_overrides)
        ).values(),
        is_secret,
    )


@pytest.fixture(scope="module")
def forest(spark):
    incomplete_rows = [
        (None, None, None, None, True),
        ("a", "b", "c", "d", None),
        (None, None, "v" * 20, None, False),
    ]
    return train_secret_forest(
        table(spark, FINDINGS_SCHEMA, [*map(finding, range(1500)), *incomplete_rows])
    )


def test_masks_held_out_secrets_and_preserves_false_positives(spark, forest):
    held_out = [finding(seed) for seed in range(5000, 5300)]
    rows = [
        (n, before + value + after, path)
        for n, (path, before, value, after, _) in enumerate(held_out)
    ]
    scanned_df = scan_secrets(
        corpus(spark, rows, "doc_id long, text string, path string"),
        forest,
        F.col("path"),
    )
    n_correct = 0
    for row in scanned_df.collect():
        _, before, value, after, is_secret = held_out[row.doc_id]
        assert (
            row.n_candidates == 1
            and row.text == before + ("[SECRET]" if row.secrets else value) + after
        )
        assert all(
            (secret.start, secret.length) == (len(before), len(value))
            for secret in row.secrets
        )
        n_correct += bool(row.secrets) == is_secret
    assert n_correct >= 294


def test_offsets_are_correct_with_thousands_of_candidates(spark):
    pem_block = (
        "-----BEGIN RSA PRIVATE KEY-----\nbm90IGEga2V5\n-----END RSA PRIVATE KEY-----"
    )
    tokens = [f"{n:020}" for n in range(20_000)]
    text = f"A_VERY_LONG_SECRET_NAME=p4ss!word é\U0001f600 db://me:hunter2222@host {pem_block} {' ß '.join(tokens)}"
    rows = (
        corpus(spark, [(1, text)]).select(F.inline(candidates(F.col("text")))).collect()
    )
    assert [row.value for row in rows] == [
        "A_VERY_LONG_SECRET_NAME=",
        "p4ss!word",
        "hunter2222",
        pem_block,
        *tokens,
    ]
    assert all(
        text.startswith(row.before + row.value + row.after, row.start - len(row.before))
        for row in rows
    )


def test_edge_case_rows_are_unchanged(spark, forest):
    scanned_df = scan_secrets(corpus(spark, edge_case_rows()), forest, F.lit(None))
    assert_rows_equal(
        scanned_df.select("doc_id", "text", "n_candidates", "secrets"),
        [(*row, 0, []) for row in edge_case_rows()],
    )
    assert_preserves_other_columns(scanned_df)
    assert scan_secrets(corpus(spark, []), forest).count() == 0


def test_scan_uses_no_python_udfs_or_shuffles(spark, forest, small_tables):
    scanned_df = scan_secrets(
        spark.read.parquet(f"{small_tables}/documents.parquet"), forest
    )
    assert_no_python_udfs(scanned_df)
    assert "Exchange" not in get_physical_plan(scanned_df)


def test_masks_every_candidate_without_training_data(spark):
    untrained_forest = train_secret_forest(table(spark, FINDINGS_SCHEMA, []))
    assert (
        scan_secrets(corpus(spark, [(1, "a " + "x" * 20)]), untrained_forest)
        .first()
        .text
        == "a [SECRET]"
    )
