"""Operators for change data capture (CDC) feeds of inserts, updates and deletes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.operators.ranking import latest_per_key
from tierlake.operators.sequences import collapse_runs


@dataclass(frozen=True)
class ChangeFeed:
    """Column mapping for a CDC feed in which every change carries all ``values`` for one ``key``.

    Changes are ordered by ``time``, then by ``serial``, and never by arrival, so replays and late-arriving changes
    are safe. An ``op`` equal to ``delete_op`` is a delete; any other value is an upsert.
    """

    key: str
    values: Sequence[str]
    time: str = "changed_at"
    serial: str = "change_id"
    op: str = "op"
    delete_op: str = "D"

    @property
    def is_delete(self) -> Column:
        return F.col(self.op).eqNullSafe(self.delete_op)


def get_latest_changes(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Return the latest change for each key, including deletes."""
    return latest_per_key(changes, [feed.key], [feed.time, feed.serial])


def apply_updates_and_deletes(
    target_df: DataFrame, latest_changes: DataFrame, feed: ChangeFeed
) -> DataFrame:
    """Apply each key's latest change to the target. Nulls overwrite existing values; unmatched changes are ignored."""
    change = F.struct(feed.is_delete.alias("_deletes"), *feed.values).alias("_change")
    has_change = F.col("_change").isNotNull()
    return (
        target_df.join(latest_changes.select(feed.key, change), feed.key, "left")
        .where(~F.col("_change._deletes").eqNullSafe(True))
        .withColumns(
            {
                name: F.when(has_change, F.col("_change")[name]).otherwise(F.col(name))
                for name in feed.values
            }
        )
        .select(*target_df.columns)
    )


def build_scd2_history(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Build an SCD Type 2 history with one row and validity interval per version of each key.

    If several changes to a key share a timestamp, only the last applies. A change that repeats the current values
    creates no new version, and a delete closes the current version without opening another.
    """
    state = F.when(~feed.is_delete, F.struct(*feed.values)).alias("state")
    states = changes.select(feed.key, feed.time, feed.serial, state)
    runs = collapse_runs(
        latest_per_key(states, [feed.key, feed.time], [feed.serial]),
        feed.key,
        feed.time,
        continues=lambda previous, current: previous["state"].eqNullSafe(
            current["state"]
        ),
    )
    return runs.where(F.col("first.state").isNotNull()).select(
        feed.key,
        F.col("first")[feed.time].alias("valid_from"),
        F.col("next_start").alias("valid_to"),
        F.col("next_start").isNull().alias("is_current"),
        F.col("first")[feed.serial].alias(feed.serial),
        "first.state.*",
    )
