"""A three-zone data lake on Spark: CSV in raw, typed Parquet in silver, partitioned Parquet in gold."""

from tierlake.lake import Lake
from tierlake.session import build_session, tune

__all__ = ["Lake", "build_session", "tune"]
