"""Building small inputs, looking at written folders and stopping jobs halfway."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierlake.schemas import FLIGHTS_SCHEMA, INT, LINES_SCHEMA, extend_schema
from tierlake.sources.tables import create_small_dataframe


def table(spark: SparkSession, columns: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_dataframe(spark, rows, StructType.fromDDL(columns))


def records(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = FLIGHTS_SCHEMA
) -> DataFrame:
    """A table of flights, or of another schema, in which unnamed values are null."""
    return create_small_dataframe(
        spark, ([row.get(name) for name in schema.names] for row in rows), schema
    )


def create_lines_df(
    spark: SparkSession, files: dict[int, Sequence[str]], year: int = 2018
) -> DataFrame:
    rows = [
        (file_id, n, line, year)
        for file_id, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
    return create_small_dataframe(
        spark, rows, extend_schema(LINES_SCHEMA, load_year=INT)
    )


def write_file(path: str | Path, *lines: str) -> str:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def list_subdirectories(path: str) -> set[str]:
    return {entry.name for entry in Path(path).iterdir() if entry.is_dir()}


def list_parquet_files(path: str) -> set[Path]:
    """The Parquet files under a path. Spark names each anew, so equal sets mean that nothing was rewritten."""
    return set(Path(path).rglob("*.parquet"))


def get_physical_plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply SQL settings that are otherwise unset for the length of a block."""
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


class Stopped(Exception):
    """Stands for a job being killed."""


@contextmanager
def stopped_at(owner: object, function: str, call: int = 1) -> Iterator[None]:
    """Expect the block to be killed just before its n-th call of a function of a module or class."""
    original = getattr(owner, function)
    calls = count(1)

    def stop_or_call(*args, **kwargs):
        if next(calls) == call:
            raise Stopped
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception) as raised:
        patch.setattr(owner, function, stop_or_call)
        yield
    # A stream wraps the error in one of its own.
    assert raised.type is Stopped or Stopped.__name__ in str(raised.value)
