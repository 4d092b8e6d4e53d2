"""Jobs that write cleaned copies of a silver dataset. The source dataset is never modified."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tierlake.functions.columns import column
from tierlake.lake import Lake
from tierlake.operators.cleaning import standardize
from tierlake.operators.ranking import latest_per_key
from tierlake.sources.parquet import publish, write_parquet


def write_latest(
    df: DataFrame, lake: Lake, dataset: str, key: str, timestamp_col: str
) -> DataFrame:
    """Deduplicate to the latest report per key, write the result to silver and return it.

    ``n_reports`` holds the number of input reports per key. Rows with a null key are quarantined.
    """
    write_parquet(df.where(column(key).isNull()), lake.quarantine(dataset))
    latest_df = latest_per_key(
        df.where(column(key).isNotNull()), [key], [timestamp_col], count_as="n_reports"
    )
    return publish(latest_df, lake.path("silver", dataset))


def write_standardized(
    df: DataFrame,
    lake: Lake,
    dataset: str,
    code_cols: Sequence[str],
    free_text_cols: Sequence[str] = (),
) -> DataFrame:
    """Write and return the dataset with standardized codes, so that each airport maps to one gold partition."""
    return publish(
        standardize(df, code_cols, free_text_cols), lake.path("silver", dataset)
    )
