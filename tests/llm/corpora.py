"""Test helpers for building small synthetic corpora of random words."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import get_physical_plan, table

# Input column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "size",
    "score",
    "label",
    "position",
    "matches",
    "fingerprint",
    "digest",
    "copy",
    "a.b`c",
]


def generate_text(seed: object, n_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"edit{position}" if position in positions else word
        for position, word in enumerate(text.split(" "))
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blank and very long texts, duplicate rows, duplicate IDs and min/max IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\n\v"),
        (9004, "12345 !!! \0 \U0001f600️"),
        (9005, generate_text("long", 60_000)),
        (9006, "again " * 5_000),
        *[(9007, generate_text("repeated row", 80))] * 3,
        (9008, generate_text("one text of an id", 70)),
        (9008, generate_text("another text of the id", 70)),
        (None, generate_text("no id", 60)),
        (None, generate_text("no id", 60)),
        (None, None),
        (-(2**63), "İ ÉCOLE Straße x"),
        (2**63 - 1, "i̇ école STRASSE"),
    ]


def corpus(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema_ddl: str = "doc_id long, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame from the rows, with ``CONFLICTING_COLUMNS`` appended."""
    return (
        table(spark, schema_ddl, rows)
        .select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))
        .repartition(3)
    )


def assert_preserves_other_columns(df: DataFrame, *excluded: str) -> None:
    assert all(
        row[name] == name
        for row in df.limit(5).collect()
        for name in CONFLICTING_COLUMNS
        if name not in excluded
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        node in get_physical_plan(df)
        for node in ("EvalPython", "InArrow", "InPandas", "UDF")
    )
