"""Readers and writers for partitioned and unpartitioned Parquet datasets.

Partition directory names are untyped, so Spark would infer the value ``007`` as the number 7, and an empty
partitioned dataset has no file to infer a schema from. Partitioned writes therefore store a schema file in the
dataset root for this module's readers to use. Other tools ignore that file.

A dataset published in releases stores each version in its own directory. The readers resolve the current
release, and the writers reject such datasets.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tierlake.functions.columns import resolve_column_names, column
from tierlake.functions.widening import merge_schemas, align_to_schema
from tierlake.lake import YEAR_COLUMN
from tierlake.sources import files
from tierlake.sources.measuring import counting
from tierlake.sources.partitions import as_partition, partition_filter, partition_path

WriteMode = Literal["overwrite", "overwrite_partitions", "append", "errorifexists"]

RELEASES_DIR = "releases"

_SCHEMA_FILE = "_schema.json"
_STREAM_METADATA_DIR = "_spark_metadata"


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    keys_last: bool = False,
) -> DataFrame:
    """Read a dataset from its root directory.

    With an explicit or stored schema, partition columns keep their declared type and, unless ``keys_last`` is set,
    their position. Otherwise they come last, with types inferred from the directory names. Years loaded with
    different schemas are merged into one table with all columns, and types are widened to fit all values.
    """
    path = resolve_current_path(spark, path)
    schema = schema or read_stored_schema(spark, path)
    if schema is None:
        return _union_years(spark, path) or spark.read.parquet(path)
    df = spark.read.schema(schema).parquet(path)
    return (
        df
        if keys_last or df.columns == schema.names
        else df.select(*map(column, schema.names))
    )


def read_by_year(spark: SparkSession, path: str) -> dict[int, DataFrame]:
    """Read each year directory of a dataset with the schema it was written with."""
    year_dirs = files.glob_paths(
        spark, f"{path}/{{{YEAR_COLUMN}=,}}[0-9][0-9][0-9][0-9]"
    )
    return {
        int(year_dir[-4:]): read_parquet(spark, year_dir)
        for year_dir in year_dirs
        if files.has_data_files(spark, year_dir)
    }


def read_partition(
    spark: SparkSession, path: str, spec: Mapping[str, object], keep_keys: bool = False
) -> DataFrame:
    """Read the partition that matches ``spec``. Return an empty DataFrame if it does not exist."""
    df = read_partitions(spark, path, list(spec), [tuple(spec.values())])
    return df if keep_keys else df.drop(*spec)


def read_partitions(
    spark: SparkSession, path: str, keys: Sequence[str], key_values: Iterable[Sequence]
) -> DataFrame:
    """Read the given partitions, each identified by its values for ``keys``.

    For leading partition keys, only the matching directories are listed. Otherwise the root is read with a
    partition filter, which lists every directory but scans only the matching ones. Streaming sinks are also read
    that way, since only their metadata log identifies the committed files.
    """
    path = resolve_current_path(spark, path)
    schema = read_stored_schema(spark, path)
    partitions = set(map(as_partition, key_values))
    keys = keys if schema is None else resolve_column_names(schema, keys)
    partition_dirs = sorted(
        partition_path(path, keys, partition) for partition in partitions
    )
    existing_dirs = [
        directory for directory in partition_dirs if files.exists(spark, directory)
    ]
    if (
        not existing_dirs
        or is_streaming_sink(spark, path)
        or (schema is None and keys[0] == YEAR_COLUMN)
    ):
        return read_parquet(spark, path).where(partition_filter(keys, partitions))
    if schema is None:
        partition_fields = [StructField(key, StringType()) for key in keys]
        schema = StructType(
            [*spark.read.parquet(existing_dirs[0]).schema, *partition_fields]
        )
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*existing_dirs)
        .select(*map(column, schema.names))
    )


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: WriteMode = "overwrite",
    cluster: bool = True,
    max_file_rows: int | None = None,
) -> int:
    """Write a dataset and return the row count observed during the write.

    ``overwrite`` replaces everything at the path, regardless of the session's partition overwrite mode, and
    ``overwrite_partitions`` replaces only the partitions present in ``df``. Appends and partition overwrites
    must match the dataset's stored schema.

    A partitioned write first clusters rows by partition key. Otherwise every task would write a file to every
    partition. Spark splits skewed keys across tasks, so a hot key does not cause a straggler. Disable ``cluster``
    if the rows are already clustered or have only a few distinct keys.
    """
    spark = df.sparkSession
    keys = resolve_column_names(df.schema, partition_by)
    require_unreleased(spark, path)
    is_incremental = mode in ("overwrite_partitions", "append")
    if is_incremental and files.exists(spark, path):
        _require_matching_schema(spark, path, df.schema)
    elif is_incremental and keys:
        register_schema(spark, path, df.schema)

    options = files.parquet_write_options(spark, path)
    options["partitionOverwriteMode"] = (
        "dynamic" if mode == "overwrite_partitions" else "static"
    )
    if max_file_rows:
        options["maxRecordsPerFile"] = str(max_file_rows)
    if keys and cluster:
        df = df.hint("rebalance", *map(column, keys))
    observed_df, get_row_count = counting(df)
    observed_df.write.options(**options).mode(
        mode.removesuffix("_partitions")
    ).partitionBy(*keys).parquet(path)

    if keys and not is_incremental:
        register_schema(spark, path, df.schema)
    return get_row_count()


def publish(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), cluster: bool = True
) -> DataFrame:
    """Overwrite the dataset at the path and return a DataFrame that reads it back."""
    write_parquet(df, path, partition_by, cluster=cluster)
    return read_parquet(df.sparkSession, path, df.schema)


def get_latest_release(spark: SparkSession, path: str) -> dict | None:
    """The content of the dataset's highest release file, if it is published in releases."""
    release_paths = files.glob_paths(spark, f"{path}/{RELEASES_DIR}/*.json")
    return files.read_json(spark, release_paths[-1]) if release_paths else None


def resolve_current_path(spark: SparkSession, path: str) -> str:
    """Return the data directory of the current release, or ``path`` if the dataset has no releases."""
    release = get_latest_release(spark, path)
    return f"{path}/{release['version']}" if release else path


def require_unreleased(spark: SparkSession, path: str) -> None:
    if get_latest_release(spark, path):
        raise ValueError(
            f"{path} is published in releases, which never change; publish a new release instead"
        )


def is_streaming_sink(spark: SparkSession, path: str) -> bool:
    """Return whether the dataset is the file sink of a streaming query."""
    return files.exists(spark, f"{path}/{_STREAM_METADATA_DIR}")


def register_schema(spark: SparkSession, path: str, schema: StructType) -> None:
    """Store a dataset's schema, including partition columns. If one is already stored, the two must match."""
    require_unreleased(spark, path)
    if files.exists(spark, f"{path}/{_SCHEMA_FILE}"):
        _require_matching_schema(spark, path, schema)
    else:
        files.write_json(
            spark, f"{path}/{_SCHEMA_FILE}", schema.toNullable().jsonValue()
        )


def read_stored_schema(spark: SparkSession, path: str) -> StructType | None:
    """Read the schema stored at the path by a partitioned write, if any."""
    if not files.exists(spark, f"{path}/{_SCHEMA_FILE}"):
        return None
    return StructType.fromJson(files.read_json(spark, f"{path}/{_SCHEMA_FILE}"))


def _union_years(spark: SparkSession, path: str) -> DataFrame | None:
    """Union a dataset's years, or return None if it has none or Spark can read them natively as one table."""
    dfs_by_year = {} if is_streaming_sink(spark, path) else read_by_year(spark, path)
    schemas = [df.schema for df in dfs_by_year.values()]
    is_hive_partitioned = all(
        files.exists(spark, partition_path(path, [YEAR_COLUMN], [year]))
        for year in dfs_by_year
    )
    if is_hive_partitioned and all(schema == schemas[0] for schema in schemas):
        return None
    schema = merge_schemas(schemas)
    aligned_dfs = (
        df.select(align_to_schema(df.schema, schema)).withColumn(
            YEAR_COLUMN, F.lit(year)
        )
        for year, df in dfs_by_year.items()
    )
    return reduce(DataFrame.union, aligned_dfs)


def _require_matching_schema(
    spark: SparkSession, path: str, schema: StructType
) -> None:
    stored_schema = read_stored_schema(spark, path) or schema
    expected, actual = (
        {field.simpleString().lower() for field in fields}
        for fields in (stored_schema, schema)
    )
    if expected != actual:
        raise ValueError(
            f"the rows differ from the schema of {path} in {', '.join(sorted(expected ^ actual))}"
        )
