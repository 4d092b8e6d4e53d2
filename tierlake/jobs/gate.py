"""Data quality gate between the silver and gold zones."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.lake import YEAR_COLUMN, Lake
from tierlake.operators.quality import (
    KnownValueRule,
    RowRule,
    Rule,
    UniqueRule,
    check_rules,
)
from tierlake.sources.parquet import publish, require_unreleased, write_parquet
from tierlake.sources.rewrite import recover_interrupted_rewrite

log = logging.getLogger(__name__)

DEFAULT_TOLERANCE = 0.05


def flight_rules(airports: DataFrame) -> list[Rule]:
    """Return the data quality rules for one year of flight reports."""
    airport_codes = airports.select("airport_code")
    return [
        RowRule("id_present", fails=F.col("flight_id").isNull()),
        UniqueRule("id_unique", "flight_id"),
        KnownValueRule("origin_known", "origin", airport_codes),
        KnownValueRule("dest_known", "dest", airport_codes),
        RowRule("times_ordered", fails=F.col("sched_arr") <= F.col("sched_dep")),
        RowRule("air_time_positive", fails=F.col("air_time") <= 0),
    ]


def publish_passing_years(
    silver_df: DataFrame,
    lake: Lake,
    dataset: str,
    rules: Sequence[Rule],
    tolerance: float = DEFAULT_TOLERANCE,
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Validate each year, write the quality report to ``<dataset>_quality`` and return it.

    A year that passes all rules fully overwrites its gold directory, subpartitioned by ``then_by``. Existing
    gold data is left unchanged for years that fail.
    """
    results_df = check_rules(
        silver_df, YEAR_COLUMN, rules, tolerance
    ).withColumnRenamed("batch_passed", "year_passed")
    report_df = publish(results_df, lake.path("gold", f"{dataset}_quality"))
    require_unreleased(silver_df.sparkSession, lake.path("gold", dataset))
    recover_interrupted_rewrite(silver_df.sparkSession, lake.path("gold", dataset))
    for year, passed in sorted(
        set(report_df.select(YEAR_COLUMN, "year_passed").collect())
    ):
        if passed:
            year_df = silver_df.where(F.col(YEAR_COLUMN) == year).drop(YEAR_COLUMN)
            write_parquet(year_df, lake.path("gold", dataset, year), then_by)
        else:
            log.warning(
                "%s %s failed the quality gate and was not published", dataset, year
            )
    return report_df
