"""Audit logging of the row count and duration of each load."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import astuple, dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from tierlake.lake import Lake
from tierlake.schemas import BIGINT, DOUBLE, TEXT, TIMESTAMP, build_schema
from tierlake.sources.parquet import read_parquet, write_parquet
from tierlake.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

AUDIT_DATASET = "load_audit"
_AUDIT_SCHEMA = build_schema(
    stage=TEXT,
    rows_written=BIGINT,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    elapsed_seconds=DOUBLE,
)


@dataclass(frozen=True)
class LoadRecord:
    """Audit record for a completed load. Timestamps are in UTC."""

    stage: str
    rows_written: int
    started_at: datetime
    ended_at: datetime
    elapsed_seconds: float


def run_load(stage: str, load_fn: Callable[[], int]) -> LoadRecord:
    """Run ``load_fn``, which returns the number of rows written, and log its start, end and elapsed time."""
    started_at = datetime.now(timezone.utc).replace(tzinfo=None)
    log.info("%s started at %s", stage, started_at)
    # Use the monotonic clock so that a wall-clock adjustment cannot produce a negative duration.
    timer_start = time.monotonic()
    row_count = load_fn()
    elapsed = timedelta(seconds=time.monotonic() - timer_start)
    log.info(
        "%s ended at %s after %s, with %d rows written",
        stage,
        started_at + elapsed,
        elapsed,
        row_count,
    )
    return LoadRecord(
        stage, row_count, started_at, started_at + elapsed, elapsed.total_seconds()
    )


def record_load(spark: SparkSession, lake: Lake, record: LoadRecord) -> None:
    """Append a load record to the audit table in the gold zone."""
    audit_df = create_small_dataframe(spark, [astuple(record)], _AUDIT_SCHEMA)
    write_parquet(audit_df, lake.path("gold", AUDIT_DATASET), mode="append")


def read_audit(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_parquet(spark, lake.path("gold", AUDIT_DATASET), _AUDIT_SCHEMA)
