"""Jobs that ingest raw file deliveries into silver. Each job takes the files as a DataFrame of lines."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tierlake.functions.columns import column, all_not_null
from tierlake.lake import YEAR_COLUMN, Lake
from tierlake.operators.column_types import conform_to_schema, infer_schema
from tierlake.operators.ranking import latest_per_key
from tierlake.operators.raw_files import (
    file_digests,
    collect_header_names,
    parse_records_by_header,
    validate_records,
)
from tierlake.schemas import INT, extend_schema
from tierlake.sources import files
from tierlake.sources.lines import file_sort_key, parse_typed_records
from tierlake.sources.parquet import register_schema, publish, write_parquet
from tierlake.sources.partitions import (
    partition_filter,
    partition_path,
    collect_partitions,
    collect_load_years,
)
from tierlake.sources.rewrite import (
    recover_interrupted_rewrite,
    read_for_rewrite,
    rewrite_partitions,
)
from tierlake.sources.workspace import scratch

log = logging.getLogger(__name__)

_PROVENANCE = ("file_id", "line_no", "line")
_ARRIVAL = "_arrival"


def load_validated(
    lines_df: DataFrame,
    lake: Lake,
    dataset: str,
    year: int,
    schema: StructType,
    required: Sequence[str] = (),
) -> tuple[int, int]:
    """Overwrite a silver year partition with records that pass schema validation, and its quarantine with the rest.

    The quarantine stores each rejected line with its source file and rejection reason. Validation runs once and
    both outputs are filtered from that result, so each record is written to exactly one of them. Returns the
    accepted and rejected counts.
    """
    recover_interrupted_rewrite(lines_df.sparkSession, lake.path("silver", dataset))
    validated_df = validate_records(lines_df, schema, required)
    is_rejected = F.col("reason").isNotNull()
    with scratch(lines_df.sparkSession, "validation") as workspace:
        validated_df = workspace.store(
            validated_df.withColumn("line", F.when(is_rejected, F.col("line")))
        )
        accepted_df = validated_df.where(~is_rejected).select(
            *map(column, schema.names)
        )
        rejected_df = validated_df.where(is_rejected).select(
            "file_id", "line", "reason", "column_name"
        )
        counts = (
            write_parquet(accepted_df, lake.path("silver", dataset, year)),
            write_parquet(rejected_df, lake.quarantine(dataset, year)),
        )
    log.info("%s %s: accepted %d records and rejected %d", dataset, year, *counts)
    return counts


def backfill_years(
    lines_df: DataFrame, lake: Lake, dataset: str, schema: StructType
) -> list[int]:
    """Backfill each ``load_year`` into its silver partition, mapping columns by each file's header.

    All years are written with the same schema, even if their file layouts differ. Completed years get a marker
    and are skipped on later runs, so an interrupted backfill can resume. Returns the years loaded by this run.
    """
    spark = lines_df.sparkSession
    silver_path = lake.path("silver", dataset)
    recover_interrupted_rewrite(spark, silver_path)
    register_schema(spark, silver_path, extend_schema(schema, **{YEAR_COLUMN: INT}))
    # Store completion markers outside the year partitions, which later jobs overwrite.
    marker_paths = {
        year: f"{silver_path}/_backfilled/{year}"
        for year in collect_load_years(lines_df)
    }
    pending_years = [
        year
        for year, marker_path in marker_paths.items()
        if not files.is_complete(spark, marker_path)
    ]
    if not pending_years:
        return []
    with scratch(spark, "backfill") as workspace:
        records_df = parse_records_by_header(
            lines_df, schema, workspace, keep=[YEAR_COLUMN]
        )
        for year in pending_years:
            year_path = lake.path("silver", dataset, year)
            row_count = write_parquet(
                records_df.where(F.col(YEAR_COLUMN) == year).drop(YEAR_COLUMN),
                year_path,
            )
            files.mark_finished(spark, marker_paths[year])
            log.info("%s %s: loaded %d records", dataset, year, row_count)
    return pending_years


def load_years_with_inferred_schema(
    lines_df: DataFrame, lake: Lake, dataset: str, keep_text: Collection[str] = ()
) -> list[int]:
    """Overwrite each silver year partition from its files, lowercasing column names and inferring types per year.

    Returns the years loaded. Years whose headers contain no column names are skipped.
    """
    recover_interrupted_rewrite(lines_df.sparkSession, lake.path("silver", dataset))

    def load_year(year: int) -> bool:
        year_df = lines_df.where(F.col(YEAR_COLUMN) == year)
        string_schema = StructType(
            [StructField(name, StringType()) for name in collect_header_names(year_df)]
        )
        if string_schema:
            with scratch(lines_df.sparkSession, "year") as workspace:
                raw_df = workspace.store(
                    parse_records_by_header(year_df, string_schema, workspace)
                )
                write_parquet(
                    conform_to_schema(raw_df, infer_schema(raw_df, keep_text)),
                    lake.path("silver", dataset, year),
                )
        return bool(string_schema)

    return [year for year in collect_load_years(lines_df) if load_year(year)]


def load_new_files(
    lines_df: DataFrame, lake: Lake, dataset: str, schema: StructType
) -> int:
    """Incrementally load files that are not yet in the ledger into silver, and return the number of new files.

    A file with the same lines as an earlier one is recorded as a ``copy`` and skipped. Each run writes a numbered
    directory to silver and then to the ledger, and is committed only once the latter is marked complete.
    After a failure, the next run reuses the run number and overwrites both, so no file is loaded twice.
    """
    spark = lines_df.sparkSession
    run_dir = f"run={len(_list_ledger_runs(spark, lake, dataset)) + 1}"
    ledger_df = read_ledger(spark, lake, dataset)
    new_lines_df = (
        lines_df
        if ledger_df is None
        else lines_df.join(ledger_df, "file_id", "left_anti")
    )
    file_stats = F.struct(F.count("*"), F.min("file_id"), F.max("file_id"))
    with scratch(spark, "new-files") as workspace:
        new_files_df = _mark_duplicate_files(
            file_digests(new_lines_df, workspace), ledger_df
        )
        entries_df, (file_count, min_file_id, max_file_id) = workspace.store_measured(
            new_files_df, file_stats
        )
        if not file_count and ledger_df is not None:
            return 0
        # Unlike the join, the range filter is pushed down, so the scan skips files from earlier runs.
        recent_df = lines_df.where(F.col("file_id").between(min_file_id, max_file_id))
        to_load_df = recent_df.join(
            entries_df.where(F.col("copy_of").isNull()), "file_id", "left_semi"
        )
        records_df = parse_records_by_header(
            to_load_df, schema, workspace, keep=["file_id"]
        )
        row_counts_df = (
            publish(records_df, f"{lake.path('silver', dataset)}/{run_dir}")
            .groupBy("file_id")
            .count()
        )
        new_entries_df = entries_df.join(row_counts_df, "file_id", "left").select(
            "file_id",
            F.when(F.col("copy_of").isNull(), "loaded")
            .otherwise("copy")
            .alias("status"),
            "copy_of",
            F.coalesce("count", F.lit(0)).alias("rows_loaded"),
            "digest",
        )
        write_parquet(new_entries_df, f"{_ledger_path(lake, dataset)}/{run_dir}")
        files.mark_finished(spark, f"{_ledger_path(lake, dataset)}/{run_dir}")
    return file_count


def read_ledger(spark: SparkSession, lake: Lake, dataset: str) -> DataFrame | None:
    """Return one row per file processed by :func:`load_new_files`, or None if no run has completed."""
    run_paths = _list_ledger_runs(spark, lake, dataset)
    return spark.read.parquet(*run_paths) if run_paths else None


def upsert_delivery(
    lines_df: DataFrame,
    delivery: str,
    lake: Lake,
    dataset: str,
    year: int,
    schema: StructType,
    key: str,
) -> None:
    """Upsert a delivery into silver: the latest record for each key replaces all existing rows with that key.

    New rows are written to the ``year`` partition, and replaced rows are deleted from whichever partition holds
    them. Other partitions are not rewritten. Files are ordered by :func:`~tierlake.sources.lines.file_sort_key`.
    Records with a null key go to a quarantine partitioned by ``delivery`` name.
    """
    spark = lines_df.sparkSession
    silver_path = lake.path("silver", dataset)
    silver_df = read_for_rewrite(spark, silver_path)
    records_df = _parse_records_with_lineage(lines_df, schema)
    quarantine_path = partition_path(
        lake.quarantine(f"{dataset}_upserts"), ["delivery"], [delivery]
    )
    valid_df = _quarantine_incomplete(records_df, [key], quarantine_path)
    with scratch(spark, "upsert") as workspace:
        latest_df = workspace.store(
            latest_per_key(valid_df, [key], [_ARRIVAL]).drop(_ARRIVAL)
        )
        partitions = collect_partitions(
            silver_df.join(latest_df, key, "left_semi"), [YEAR_COLUMN]
        ) | {(str(year),)}
        unchanged_df = silver_df.where(
            partition_filter([YEAR_COLUMN], partitions)
        ).join(latest_df, key, "left_anti")
        upserts_df = latest_df.withColumn(
            YEAR_COLUMN, F.lit(year).cast(silver_df.schema[YEAR_COLUMN].dataType)
        )
        merged_df = unchanged_df.unionByName(upserts_df).select(
            *map(column, silver_df.columns)
        )
        rewrite_partitions(
            merged_df, silver_path, [YEAR_COLUMN], partitions, cluster=False
        )


def load_latest_records(
    lines_df: DataFrame,
    lake: Lake,
    dataset: str,
    schema: StructType,
    keys: Sequence[str],
    order: Sequence[str] = (),
    required: Sequence[str] = (),
    partition_by: Sequence[str] = (),
    headed: bool = True,
) -> DataFrame:
    """Overwrite a silver dataset with the latest record for each key, and return the result.

    The latest record ranks highest by the ``order`` columns, with ties going to the last one delivered. Records
    with a null key or a null ``required`` column are quarantined.
    """
    records_df = _parse_records_with_lineage(lines_df, schema, headed)
    valid_df = _quarantine_incomplete(
        records_df, [*keys, *required], lake.quarantine(dataset)
    )
    latest_df = latest_per_key(valid_df, keys, [*order, _ARRIVAL]).drop(_ARRIVAL)
    return publish(latest_df, lake.path("silver", dataset), partition_by)


def _parse_records_with_lineage(
    lines_df: DataFrame, schema: StructType, headed: bool = True
) -> DataFrame:
    """Parse lines into typed records, keeping each record's source line and arrival order."""
    sequenced_df = lines_df.withColumn(
        _ARRIVAL, F.struct(file_sort_key(lines_df), "line_no")
    )
    return parse_typed_records(
        sequenced_df, schema, headed, keep=[*_PROVENANCE, _ARRIVAL]
    )


def _quarantine_incomplete(
    records: DataFrame, required: Sequence[str], path: str
) -> DataFrame:
    """Quarantine the source lines of records with a null required column, and return the remaining records."""
    is_complete = all_not_null(*required)
    write_parquet(
        records.where(~is_complete).select(
            *_PROVENANCE, F.lit("missing_key").alias("reason")
        ),
        path,
    )
    return records.where(is_complete).drop(*_PROVENANCE)


def _mark_duplicate_files(
    digests_df: DataFrame, ledger_df: DataFrame | None
) -> DataFrame:
    """Add ``copy_of`` to new files: the original's ``file_id`` for duplicates, otherwise null.

    The original is the previously loaded file with the same digest or, if there is none, the new file with
    that digest and the lowest ``file_id``.
    """
    files_df = digests_df.withColumn("is_new", F.lit(True))
    if ledger_df is not None:
        files_df = files_df.union(
            ledger_df.where(F.col("copy_of").isNull()).select(
                "file_id", "digest", F.lit(False)
            )
        )
    originals_df = files_df.groupBy("digest").agg(
        F.min(F.struct("is_new", "file_id"))["file_id"].alias("original")
    )
    copy_of = F.nullif("original", "file_id").alias("copy_of")
    return digests_df.join(originals_df, "digest").select("file_id", copy_of, "digest")


def _ledger_path(lake: Lake, dataset: str) -> str:
    return lake.path("silver", f"{dataset}_ledger")


def _list_ledger_runs(spark: SparkSession, lake: Lake, dataset: str) -> list[str]:
    return files.list_completed_dirs(spark, f"{_ledger_path(lake, dataset)}/run=*")
