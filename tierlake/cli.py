"""Command-line interface with one subcommand per job, for manual or scheduled runs."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierlake import schemas
from tierlake.jobs import deliveries, loads, maintenance, profiles
from tierlake.jobs.audit import record_load
from tierlake.jobs.releases import ReleasedDataset
from tierlake.lake import Lake
from tierlake.operators import inspection, profile, sampling
from tierlake.operators.changes import ChangeFeed
from tierlake.operators.comparison import reconcile
from tierlake.operators.raw_files import (
    file_shapes,
    header_drift,
    validate_column_positions,
)
from tierlake.plans.catalog import describe_queries, named_queries
from tierlake.session import build_session
from tierlake.sources.csv import read_csv, write_lossless_csv
from tierlake.sources.lines import read_file_headers, open_lines, open_records
from tierlake.sources.object_store import ObjectStore
from tierlake.sources.parquet import read_parquet, read_partition, write_parquet
from tierlake.streaming import loads as stream_loads
from tierlake.streaming.sinks import Destination
from tierlake.streaming.sources import read_csv_stream, read_parquet_stream

Command = Callable[[SparkSession, Namespace], DataFrame | None]

NAMED_SCHEMAS = {
    "flights": schemas.FLIGHT_REPORT_SCHEMA,
    "flights-any-year": schemas.FLIGHT_REPORT_MERGED_SCHEMA,
    "claims": schemas.CLAIM_SCHEMA,
    "enrolments": schemas.ENROLMENT_SCHEMA,
}


def _key_and_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not key or not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


_ARGUMENTS = {
    "zone": dict(choices=["raw", "silver", "gold"]),
    "dataset": dict(help="the dataset's folder within its zone"),
    "path": dict(help="a path that every executor can reach"),
    "name": dict(
        choices=sorted(named_queries()), metavar="name", help="see the list below"
    ),
    "--year": dict(type=int, help="the year folder to work on"),
    "--source": dict(
        help="the raw file or folder, if it is not named like the dataset"
    ),
    "--partition-by": dict(
        nargs="+", metavar="COLUMN", help="the partition keys of gold"
    ),
    "--partition": dict(
        nargs="+",
        type=_key_and_value,
        metavar="KEY=VALUE",
        help="the one partition to open",
    ),
    "--schema": dict(
        help=f"columns as in 'id bigint, day date', or one of: {', '.join(NAMED_SCHEMAS)}"
    ),
    "--no-header": dict(
        action="store_true", help="the first line of each file is a record"
    ),
    "--no-infer": dict(action="store_true", help="keep every column as text"),
    "--width": dict(
        type=int,
        help="the columns of files without a header; default: those of the longest record",
    ),
    "--iso-times": dict(
        action="store_true", help="read ISO 8601 times as timestamps in UTC"
    ),
    "--order": dict(
        choices=["name", "time"],
        default="name",
        help="later files have higher numbers, or newer times",
    ),
    "--key": dict(metavar="COLUMN", help="the column that identifies a row"),
    "--not-null": dict(
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="reject records without these values",
    ),
    "--values": dict(
        nargs="+", metavar="COLUMN", help="the columns that a change restates"
    ),
    "--fraction": dict(
        type=float, help="use a random sample of this share of the rows"
    ),
    "--max-file-rows": dict(type=int, default=5_000_000, help="default: %(default)s"),
    "--day": dict(metavar="COLUMN", help="the date column that gives a row's age"),
    "--before": dict(
        type=date.fromisoformat, metavar="YYYY-MM-DD", help="the first day to keep"
    ),
    "--interval": dict(
        help="keep running and look for files this often, as in '1 minute'"
    ),
}

_COMMANDS: list[tuple[Command, Sequence[str], Sequence[str]]] = []


def _register_command(
    *required: str, optional: Sequence[str] = ()
) -> Callable[[Command], Command]:
    """Register a function as a subcommand named after it, using its docstring as the help text."""

    def decorator(command: Command) -> Command:
        _COMMANDS.append((command, required, optional))
        return command

    return decorator


_CSV_FLAGS = ("--no-header", "--no-infer", "--width", "--schema", "--iso-times")
_READ_FLAGS = ("--year", "--partition", *_CSV_FLAGS)


@_register_command("path", "dataset", optional=["--iso-times"])
def land(spark: SparkSession, args: Namespace) -> None:
    """infer types for a CSV export with a header and land it in raw without overwriting"""
    record_load(
        spark,
        args.lake,
        loads.land_to_raw(spark, args.lake, args.path, args.dataset, args.iso_times),
    )


@_register_command("dataset", optional=("--year", "--source", *_CSV_FLAGS))
def raw_to_silver(spark: SparkSession, args: Namespace) -> None:
    """overwrite a silver dataset or year from its raw CSV files"""
    load_record = loads.raw_to_silver(
        spark, args.lake, args.dataset, args.year, args.source, **_csv_options(args)
    )
    record_load(spark, args.lake, load_record)


@_register_command("dataset", "--partition-by", optional=["--year"])
def silver_to_gold(spark: SparkSession, args: Namespace) -> None:
    """overwrite a partitioned gold dataset from silver"""
    record_load(
        spark,
        args.lake,
        loads.silver_to_gold(
            spark, args.lake, args.dataset, args.partition_by, args.year
        ),
    )


@_register_command(
    "dataset", "--partition-by", optional=("--year", "--source", *_CSV_FLAGS)
)
def refresh(spark: SparkSession, args: Namespace) -> None:
    """run raw-to-silver and then silver-to-gold"""
    audit = partial(record_load, spark, args.lake)
    options = _csv_options(args)
    loads.refresh(
        spark,
        args.lake,
        args.dataset,
        args.partition_by,
        args.year,
        args.source,
        audit,
        **options,
    )


@_register_command("zone", "dataset", optional=_READ_FLAGS)
def preview(spark: SparkSession, args: Namespace) -> DataFrame:
    """show twenty rows"""
    return inspection.preview(_read_dataset(spark, args))


@_register_command("zone", "dataset", optional=_READ_FLAGS)
def columns(spark: SparkSession, args: Namespace) -> DataFrame:
    """list the columns and their types"""
    return inspection.schema_report(spark, _read_dataset(spark, args).schema)


@_register_command("zone", "dataset", optional=("--fraction", *_READ_FLAGS))
def count(spark: SparkSession, args: Namespace) -> DataFrame:
    """count the rows, or estimate the count from a sample"""
    df = _read_dataset(spark, args)
    return (
        inspection.row_count(df)
        if args.fraction is None
        else sampling.estimate_rows(df, args.fraction)
    )


@_register_command("zone", "dataset", optional=_READ_FLAGS)
def describe(spark: SparkSession, args: Namespace) -> DataFrame:
    """report summary statistics for each column"""
    return profile.describe(_read_dataset(spark, args))


@_register_command("dataset", "--partition")
def profile_partition(spark: SparkSession, args: Namespace) -> DataFrame:
    """show the first rows and the column statistics of one gold partition"""
    return profiles.profile_partition(
        spark, args.lake, args.dataset, dict(args.partition)
    )


@_register_command("zone", "dataset", "path", optional=_READ_FLAGS)
def export(spark: SparkSession, args: Namespace) -> None:
    """export a dataset to a new directory as lossless CSV with a header"""
    write_lossless_csv(_read_dataset(spark, args), args.path)


@_register_command("dataset", optional=["--year"])
def check_files(spark: SparkSession, args: Namespace) -> None:
    """report blank, short, long and duplicate lines in each raw file"""
    with open_lines(spark, args.lake.path("raw", args.dataset, args.year)) as lines_df:
        _output_result(file_shapes(lines_df), args)


@_register_command("dataset", "--schema", optional=["--year"])
def check_headers(spark: SparkSession, args: Namespace) -> DataFrame:
    """report raw files whose header differs from the schema"""
    return header_drift(
        read_file_headers(spark, args.lake.path("raw", args.dataset, args.year)),
        _schema(args).names,
    )


@_register_command("dataset", "--year", "--schema", optional=["--not-null"])
def load_validated(spark: SparkSession, args: Namespace) -> None:
    """load a year of raw data and quarantine records that fail schema validation"""
    with open_records(
        spark, args.lake.path("raw", args.dataset, args.year)
    ) as lines_df:
        validate_column_positions(lines_df, _schema(args).names)
        deliveries.load_validated(
            lines_df, args.lake, args.dataset, args.year, _schema(args), args.not_null
        )


@_register_command("dataset", "--schema")
def backfill(spark: SparkSession, args: Namespace) -> None:
    """backfill all pending years from raw, mapping columns by each file's header"""
    with open_records(spark, args.lake.path("raw", args.dataset)) as lines_df:
        deliveries.backfill_years(lines_df, args.lake, args.dataset, _schema(args))


@_register_command("dataset", "--schema")
def load_new(spark: SparkSession, args: Namespace) -> None:
    """load the raw files that are not in the ledger, skipping duplicate files"""
    ledger_df = deliveries.read_ledger(spark, args.lake, args.dataset)
    with open_lines(
        spark, args.lake.path("raw", args.dataset), skip=ledger_df
    ) as lines_df:
        deliveries.load_new_files(lines_df, args.lake, args.dataset, _schema(args))


@_register_command(
    "dataset", "--source", "--year", "--schema", "--key", optional=["--order"]
)
def upsert(spark: SparkSession, args: Namespace) -> None:
    """upsert a raw delivery into silver by key"""
    with open_lines(
        spark, args.lake.path("raw", args.source), by_time=args.order == "time"
    ) as lines_df:
        validate_column_positions(lines_df, _schema(args).names)
        deliveries.upsert_delivery(
            lines_df,
            args.source,
            args.lake,
            args.dataset,
            args.year,
            _schema(args),
            args.key,
        )


@_register_command("path", "dataset", "--partition-by", "--key", "--values")
def merge_changes(spark: SparkSession, args: Namespace) -> None:
    """apply a Parquet change feed of inserts, updates and deletes to gold"""
    feed = ChangeFeed(args.key, args.values)
    maintenance.merge_changes(
        read_parquet(spark, args.path), feed, args.lake, args.dataset, args.partition_by
    )


@_register_command("dataset", "--partition-by", optional=["--max-file-rows"])
def compact(spark: SparkSession, args: Namespace) -> None:
    """compact small files in gold into fewer, larger files"""
    maintenance.compact(
        spark, args.lake, args.dataset, args.partition_by, args.max_file_rows
    )


@_register_command("dataset", "--partition-by", "--day", "--before")
def archive(spark: SparkSession, args: Namespace) -> None:
    """move old rows from gold to its archive"""
    maintenance.archive_before(
        spark, args.lake, args.dataset, args.partition_by, args.day, args.before
    )


@_register_command("dataset", "--partition-by", optional=["--year"])
def reconcile_zones(spark: SparkSession, args: Namespace) -> DataFrame:
    """compare gold with silver row by row"""
    silver_df = read_parquet(spark, args.lake.path("silver", args.dataset, args.year))
    return reconcile(
        silver_df,
        read_parquet(spark, args.lake.path("gold", args.dataset)),
        args.partition_by,
    )


@_register_command("dataset", "--partition-by", optional=["--year"])
def release(spark: SparkSession, args: Namespace) -> None:
    """atomically publish silver as a new version of gold, unless it is empty"""
    silver_df = read_parquet(spark, args.lake.path("silver", args.dataset, args.year))
    ReleasedDataset(spark, args.lake, args.dataset).publish(
        silver_df, args.partition_by, lambda df: not df.isEmpty()
    )


@_register_command("dataset")
def roll_back(spark: SparkSession, args: Namespace) -> None:
    """roll back a released gold dataset to its previous version"""
    ReleasedDataset(spark, args.lake, args.dataset).roll_back()


@_register_command("dataset", "--schema", optional=("--year", "--interval"))
def stream_raw_to_silver(spark: SparkSession, args: Namespace) -> None:
    """append raw files to silver as they arrive"""
    stream_df = read_csv_stream(
        spark, args.lake.path("raw", args.dataset, args.year), _schema(args).names
    )
    sink = Destination.at(args.lake.path("silver", args.dataset), args.interval)
    stream_loads.load_silver(stream_df, _schema(args), sink).awaitTermination()


@_register_command("dataset", "--partition-by", optional=["--interval"])
def stream_silver_to_gold(spark: SparkSession, args: Namespace) -> None:
    """append new silver rows to gold, dropping duplicates"""
    path = args.lake.path("silver", args.dataset)
    silver_df = read_parquet(spark, path)
    sink = Destination.at(args.lake.path("gold", args.dataset), args.interval)
    stream_df = read_parquet_stream(spark, path, silver_df.schema)
    stream_loads.publish_distinct(stream_df, sink, args.partition_by).awaitTermination()


@_register_command("name", "path")
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """run a predefined query on a directory of input tables"""
    return named_queries()[args.name](spark, args.path)


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    parser = argparse.ArgumentParser(
        prog="tierlake", description="Run a job on a raw, silver and gold data lake."
    )
    parser.add_argument("--root", help="a folder that holds raw, silver and gold")
    for zone in ("raw", "silver", "gold"):
        parser.add_argument(
            f"--{zone}",
            metavar="URI",
            help=f"the root of the {zone} zone, if it is not under --root",
        )
    parser.add_argument(
        "--plain-years",
        action="store_true",
        help="year folders are named 2018, not load_year=2018",
    )
    parser.add_argument(
        "--s3-endpoint",
        metavar="HOST",
        help="an S3-compatible store; keys come from the environment",
    )
    parser.add_argument("--s3-proxy", metavar="HOST:PORT")
    parser.add_argument("--s3-no-tls", action="store_true")
    parser.add_argument(
        "--output", metavar="PATH", help="a new Parquet folder for the whole result"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, required, optional in _COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            epilog=describe_queries() if command is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for argument in (*required, *optional):
            required_kwargs = (
                {"required": True}
                if argument.startswith("--") and argument in required
                else {}
            )
            subparser.add_argument(argument, **_ARGUMENTS[argument], **required_kwargs)

    args = parser.parse_args(argv)
    if args.command is not query:
        roots = [
            getattr(args, zone) or (args.root and f"{args.root}/{zone}")
            for zone in ("raw", "silver", "gold")
        ]
        if not all(roots):
            parser.error("give --root, or all of --raw, --silver and --gold")
        args.lake = (
            Lake(*roots, year_folder="{year}") if args.plain_years else Lake(*roots)
        )
    return args


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command in the given Spark session."""
    result_df = args.command(spark, args)
    if result_df is not None:
        _output_result(result_df, args)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tierlake").setLevel(logging.INFO)
    with build_session(
        f"tierlake {args.command.__name__}", build_object_store(args)
    ) as spark:
        run(spark, args)


def build_object_store(args: Namespace) -> ObjectStore | None:
    """Build the object store config from the S3 options, or return None if no endpoint or proxy is set."""
    if not args.s3_endpoint and not args.s3_proxy:
        return None
    host, _, port = (args.s3_proxy or "").partition(":")
    return ObjectStore.from_environment(
        endpoint=args.s3_endpoint,
        proxy_host=host or None,
        proxy_port=int(port) if port else None,
        tls=not args.s3_no_tls,
    )


def _output_result(result_df: DataFrame, args: Namespace) -> None:
    if args.output:
        write_parquet(result_df, args.output, mode="errorifexists")
    else:
        result_df.show(100, truncate=100)


def _read_dataset(spark: SparkSession, args: Namespace) -> DataFrame:
    path = args.lake.path(args.zone, args.dataset, args.year)
    if args.zone == "raw":
        if args.partition:
            raise ValueError("raw datasets have no partitions; use --year")
        return read_csv(spark, path, **_csv_options(args))
    return (
        read_partition(spark, path, dict(args.partition))
        if args.partition
        else read_parquet(spark, path)
    )


def _csv_options(args: Namespace) -> dict:
    layout = dict(header=not args.no_header, width=args.width)
    return dict(
        **layout,
        infer=not args.no_infer,
        schema=_schema(args),
        iso_times=args.iso_times,
    )


def _schema(args: Namespace) -> StructType | None:
    return args.schema and (
        NAMED_SCHEMAS.get(args.schema) or StructType.fromDDL(args.schema)
    )
