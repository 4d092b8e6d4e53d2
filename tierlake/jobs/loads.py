"""Load jobs for the raw, silver and gold zones. These jobs never filter or clean rows."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tierlake.jobs.audit import LoadRecord, run_load
from tierlake.lake import Lake
from tierlake.sources import files
from tierlake.sources.csv import read_csv, write_csv
from tierlake.sources.parquet import read_parquet, write_parquet
from tierlake.sources.rewrite import recover_interrupted_rewrite

log = logging.getLogger(__name__)


def land_to_raw(
    spark: SparkSession, lake: Lake, source: str, dataset: str, iso_times: bool = False
) -> LoadRecord:
    """Infer the schema of a CSV export with a header, show its first rows and write it to raw as headerless CSV.

    Values are reserialized from their inferred types, so ``007`` in a numeric column is written as ``7``. Raw
    is never overwritten: if the dataset exists, the job fails before it reads anything.
    """
    target = lake.path("raw", dataset)
    if files.exists(spark, target):
        raise FileExistsError(target)

    def load() -> int:
        source_df = read_csv(spark, source, iso_times=iso_times)
        source_df.show()
        return write_csv(source_df, target)

    return run_load("land_to_raw", load)


def raw_to_silver(
    spark: SparkSession,
    lake: Lake,
    dataset: str,
    year: int | None = None,
    source: str | None = None,
    **csv_options,
) -> LoadRecord:
    """Convert raw CSV files to Parquet, overwriting a silver dataset or one year of it.

    Files are read from the raw directory of the same name, or from ``source`` within raw. ``csv_options`` are
    passed to :func:`~tierlake.sources.csv.read_csv`; by default each file is parsed using its own header, and
    types are inferred from all values.
    """
    raw_path = lake.path("raw", source) if source else lake.path("raw", dataset, year)
    silver_path = lake.path("silver", dataset, year)
    files.require_disjoint_paths(spark, raw_path, silver_path)
    recover_interrupted_rewrite(spark, lake.path("silver", dataset))
    return run_load(
        "raw_to_silver",
        lambda: _report_and_write(
            read_csv(spark, raw_path, **csv_options), silver_path
        ),
    )


def silver_to_gold(
    spark: SparkSession,
    lake: Lake,
    dataset: str,
    partition_by: Sequence[str],
    year: int | None = None,
) -> LoadRecord:
    """Publish a silver dataset, or one year of it, to gold, partitioned by ``partition_by``.

    The entire gold dataset is overwritten, including other years and partitions that receive no rows. If years
    differ in columns or types, their merged schema is resolved and logged before gold is modified.
    """
    source = lake.path("silver", dataset, year)
    target = lake.path("gold", dataset)
    files.require_disjoint_paths(spark, source, target)
    recover_interrupted_rewrite(spark, lake.path("silver", dataset))
    return run_load(
        "silver_to_gold",
        lambda: _report_and_write(read_parquet(spark, source), target, partition_by),
    )


def refresh(
    spark: SparkSession,
    lake: Lake,
    dataset: str,
    partition_by: Sequence[str],
    year: int | None = None,
    source: str | None = None,
    on_finished: Callable[[LoadRecord], None] = lambda record: None,
    **csv_options,
) -> None:
    """Run raw to silver, then silver to gold. Gold is unchanged if the first stage fails.

    Both stages overwrite their target from the upstream zone, so an interrupted refresh is safe to rerun.
    Partition keys are kept as strings, since ``007`` and ``7`` must remain separate partitions. ``on_finished``
    is called with each stage's load record as soon as that stage finishes.
    """
    on_finished(
        raw_to_silver(
            spark, lake, dataset, year, source, keep_text=partition_by, **csv_options
        )
    )
    on_finished(silver_to_gold(spark, lake, dataset, partition_by, year))


def _report_and_write(
    df: DataFrame, target: str, partition_by: Sequence[str] = ()
) -> int:
    log.info("writing %s with the schema\n%s", target, df.schema.treeString())
    return write_parquet(df, target, partition_by)
