"""Helpers for partition values, paths and filters."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tierlake.functions.columns import resolve_column_names, column, quote_identifier
from tierlake.functions.text import null_if_empty
from tierlake.lake import YEAR_COLUMN
from tierlake.sources.measuring import observe_aggregate

# One string value per partition key. Null and empty values share a partition, represented as None.
Partition = tuple[str | None, ...]

# The null placeholder and the percent-encoded characters in Hive-style partition paths.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def as_partition(values: Iterable[object]) -> Partition:
    """Convert key values of any type to the strings that identify their partition."""

    def format_value(value: object) -> str:
        return str(value).lower() if isinstance(value, bool) else str(value)

    return tuple(
        None if value is None or value == "" else format_value(value)
        for value in values
    )


def partition_path(root: str, keys: Sequence[str], values: Sequence[object]) -> str:
    """Return the directory where Spark stores the partition with these key values."""
    pairs = zip(keys, as_partition(values), strict=True)
    segments = [
        f"{_escape_path_name(key)}={_escape_path_name(value or _NULL_PARTITION_VALUE)}"
        for key, value in pairs
    ]
    return "/".join([root.rstrip("/"), *segments])


def partition_values(keys: Sequence[str]) -> Column:
    """Return each row's :data:`Partition` as an array column."""
    return F.array(*[null_if_empty(column(key).cast("string")) for key in keys])


def collect_partitions(df: DataFrame, keys: Sequence[str]) -> set[Partition]:
    """Collect the distinct partitions in a DataFrame: one entry per directory, regardless of row count."""
    return {
        tuple(row[0]) for row in df.select(partition_values(keys)).distinct().collect()
    }


def collect_load_years(df: DataFrame) -> list[int]:
    """Collect the distinct load years in ascending order."""
    return sorted(year for (year,) in df.select(YEAR_COLUMN).distinct().collect())


def observe_partitions(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Callable[[], set[Partition]]]:
    """Like :func:`collect_partitions` without a second scan: write the returned DataFrame, then call the function."""
    observed_df, get_partitions = observe_aggregate(
        df, F.collect_set(partition_values(keys))
    )
    return observed_df, lambda: set(map(tuple, get_partitions()))


def nullify_empty_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace empty partition keys with null, matching how a partitioned dataset reads them back."""
    string_keys = [
        key
        for key in resolve_column_names(df.schema, keys)
        if isinstance(df.schema[key].dataType, StringType)
    ]
    return df.withColumns({key: null_if_empty(column(key)) for key in string_keys})


def partition_filter(keys: Sequence[str], partitions: Iterable[Partition]) -> Column:
    """Build a predicate on the partition keys only, so that a scan prunes all other partitions."""
    # Hex-encoded values need no escaping, and Spark evaluates a long IN list as a hash set lookup.
    key_exprs = ", ".join(
        f"hex(coalesce(string({quote_identifier(key)}), ''))" for key in keys
    )
    in_list = ", ".join(
        repr("/".join((value or "").encode().hex().upper() for value in partition))
        for partition in partitions
    )
    return (
        F.expr(f"concat_ws('/', {key_exprs}) IN ({in_list})")
        if in_list
        else F.lit(False)
    )


def _escape_path_name(text: str) -> str:
    return _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match.group()):02X}", text)
