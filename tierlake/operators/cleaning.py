"""Standardization of code and free-text columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.functions.columns import all_of, column
from tierlake.functions.text import normalize_code, is_blank


def standardize(
    df: DataFrame, code_cols: Sequence[str], free_text_cols: Sequence[str] = ()
) -> DataFrame:
    """Trim and uppercase codes, set blank codes and blank free text to null, and flag changes in ``was_changed``."""
    cleaned = {
        name: F.when(~is_blank(column(name)), normalize_code(column(name)))
        for name in code_cols
    }
    cleaned |= {
        name: F.when(~is_blank(column(name)), column(name)) for name in free_text_cols
    }
    is_unchanged = all_of(
        column(name).eqNullSafe(value) for name, value in cleaned.items()
    )
    return df.withColumns({**cleaned, "was_changed": ~is_unchanged})
