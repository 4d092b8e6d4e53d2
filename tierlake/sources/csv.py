"""Readers and writers for CSV files and directories of CSV files."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tierlake.functions.cells import (
    column_names,
    count_cells,
    positional_names,
    text_schema,
)
from tierlake.functions.columns import column
from tierlake.functions.fitting import normalize_iso_timestamp, parse_utc_timestamp
from tierlake.operators.column_types import conform_to_schema, infer_schema
from tierlake.sources import files
from tierlake.sources.lines import file_sort_key, read_file_headers
from tierlake.sources.measuring import counting
from tierlake.sources.spreading import repartition_small_input
from tierlake.sources.workspace import ScratchDir

# With more distinct first lines than this, the files are assumed to have no header.
_MAX_HEADERS = 200
# Up to this many files, reading each first line on the driver is cheaper than running a Spark job.
_SMALL_FILE_COUNT = 32

# Write timestamps in the format that raw zone ingestion recognizes, with millisecond precision.
_DEFAULT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS",
}

_LOSSLESS_OPTIONS = {
    "header": True,
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Substrings that a lossless export percent-encodes, in this order: the escape character, line and
# string terminators, and the null marker.
_PERCENT_ENCODINGS = {"%": "%25", "\n": "%0A", "\r": "%0D", "\0": "%00", "\\N": "%5CN"}


def read_csv(
    spark: SparkSession,
    path: str,
    header: bool = True,
    infer: bool = True,
    schema: StructType | None = None,
    width: int | None = None,
    keep_text: Collection[str] = (),
    iso_times: bool = False,
) -> DataFrame:
    """Read CSV files, skipping blank lines, padding short records with nulls and truncating long ones.

    Columns are matched case-insensitively against each file's header, and columns missing from a file are null.
    An empty name becomes ``_c`` plus its position, and duplicate names get their position appended. Without a
    header the columns are ``_c0``, ``_c1`` and so on: ``width`` of them, or as many as the longest record has.

    With ``infer``, an extra pass infers the narrowest type that fits all values of each column, except for those in
    ``keep_text``. Without it, all columns are strings. Passing a ``schema`` skips inference, and values that do not
    fit it become null. The schema is matched by name if its names are a subset or superset of the header names.
    Otherwise it is matched by position, which raises ``ValueError`` if the headers differ between files. With
    ``iso_times``, ISO 8601 values are also accepted as timestamps and converted to UTC.
    """
    if header:
        raw_df = _read_columns_by_header(spark, path, schema and schema.names)
    else:
        names = (
            schema.names
            if schema
            else positional_names(width or _max_field_count(spark, path))
        )
        raw_df = spark.read.schema(text_schema(names)).csv(path)
    if schema is not None:
        return conform_to_schema(
            _normalize_iso_timestamps(raw_df, schema) if iso_times else raw_df, schema
        )
    if not infer:
        return raw_df

    def cast_field(field: StructField) -> Column:
        if iso_times and field.dataType == TimestampNTZType():
            return parse_utc_timestamp(column(field.name).cast("string")).alias(
                field.name
            )
        return column(field.name).cast(field.dataType)

    return raw_df.select(*map(cast_field, infer_schema(raw_df, keep_text, iso_times)))


def write_csv(
    frame: DataFrame, path: str, header: bool = False, mode: str = "errorifexists"
) -> int:
    """Write a directory of plain CSV files and return the row count.

    The output is lossy: strings are trimmed, empty strings read back as null and timestamps are
    truncated to milliseconds. Use :func:`write_lossless_csv` to preserve exact values.
    """
    observed_df, get_row_count = counting(frame)
    observed_df.write.mode(mode).options(header=header, **_DEFAULT_OPTIONS).csv(path)
    return get_row_count()


def write_lossless_csv(
    frame: DataFrame, path: str, mode: str = "errorifexists"
) -> None:
    r"""Write CSV files with headers so that every value round-trips through :func:`read_lossless_csv`.

    Quoting follows RFC 4180 and null is ``\N``. Line breaks, percent signs and a literal ``\N`` in strings are
    percent-encoded. This keeps every record on one line, so files of any size can be split across tasks,
    which is not possible with multi-line records.
    """
    encoded_df = repartition_small_input(frame).select(
        *[
            _replace_substrings(field, _PERCENT_ENCODINGS.items())
            for field in frame.schema
        ]
    )
    # With a single column, an unquoted whitespace-only value would be a blank line, which readers skip.
    quote_all = len(frame.columns) == 1
    encoded_df.write.mode(mode).options(
        quoteAll=quote_all, **_LOSSLESS_OPTIONS, **_LOSSLESS_TIMESTAMP_OPTIONS
    ).csv(path)


def read_lossless_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a lossless export, failing on any header or value that does not match the schema."""
    encoded_df = (
        spark.read.schema(schema)
        .options(mode="FAILFAST", enforceSchema=False, **_LOSSLESS_OPTIONS)
        .csv(path)
    )
    decodings = [
        (encoded, decoded) for decoded, encoded in reversed(_PERCENT_ENCODINGS.items())
    ]
    return encoded_df.select(
        *[_replace_substrings(field, decodings) for field in schema]
    )


def _read_columns_by_header(
    spark: SparkSession, path: str, schema_names: Sequence[str] | None
) -> DataFrame:
    """Read string columns named by ``schema_names``, defaulting to all header names in order of first appearance."""
    header_lines = _read_distinct_headers(spark, path)
    reader = spark.read.option("header", True)
    header_names = {}
    for name in (name for line in header_lines for name in column_names(line)):
        header_names.setdefault(name.lower(), name)
    names = schema_names or list(header_names.values())
    target_layout = [name.lower() for name in names]
    layouts = [[name.lower() for name in column_names(line)] for line in header_lines]

    match_by_name = (
        set(target_layout) <= header_names.keys()
        or set(target_layout) >= header_names.keys()
    )
    if all(
        layout == (target_layout if match_by_name else layouts[0]) for layout in layouts
    ):
        return reader.csv(path, schema=text_schema(names) or None)
    if not match_by_name:
        raise ValueError(
            f"the headers of {path} differ, and the schema cannot be matched with them by name"
        )

    headers_df = read_file_headers(spark, path)
    positional_cols = positional_names(max(map(len, layouts)))
    file_layouts_df = headers_df.select(
        "file_id",
        (F.array_position(F.lit(header_lines), F.col("line")) - 1).alias("_layout"),
    )
    raw_df = reader.csv(path, schema=text_schema(positional_cols))
    records_df = raw_df.withColumn("file_id", F.col("_metadata.file_path"))

    def resolve_column(name: str) -> Column:
        indices = ", ".join(
            str(layout.index(name.lower())) if name.lower() in layout else "-1"
            for layout in layouts
        )
        return F.expr(f"get(_cells, array({indices})[_layout])").alias(name)

    joined_df = records_df.join(
        ScratchDir(spark, "headers").store(file_layouts_df), "file_id"
    )
    partition_cols = raw_df.columns[len(positional_cols) :]
    return joined_df.withColumn("_cells", F.array(*positional_cols)).select(
        *map(resolve_column, names), *map(column, partition_cols)
    )


def _read_distinct_headers(spark: SparkSession, path: str) -> list[str]:
    """Return the distinct header lines in file arrival order."""
    uris = spark.read.text(path).inputFiles()
    if (
        len(uris) <= _SMALL_FILE_COUNT
        and len(
            first_lines := {files.read_first_line(spark, uri) for uri in uris} - {None}
        )
        <= 1
    ):
        return list(first_lines)
    headers_df = read_file_headers(spark, path)
    distinct_df = (
        headers_df.groupBy("line")
        .agg(F.min(file_sort_key(headers_df)).alias("first"))
        .orderBy("first")
    )
    header_lines = [row.line for row in distinct_df.take(_MAX_HEADERS + 1)]
    if len(header_lines) > _MAX_HEADERS:
        raise ValueError(
            f"the files of {path} begin with over {_MAX_HEADERS} different lines; do they have headers?"
        )
    return header_lines


def _max_field_count(spark: SparkSession, path: str) -> int:
    return spark.read.text(path).agg(F.max(count_cells(F.col("value")))).first()[0] or 1


def _normalize_iso_timestamps(df: DataFrame, schema: StructType) -> DataFrame:
    """Convert ISO 8601 values to plain timestamp strings in the schema's timestamp columns."""
    timestamp_types = (TimestampNTZType, TimestampType)
    timestamp_cols = [
        name
        for name, field in zip(df.columns, schema)
        if isinstance(field.dataType, timestamp_types)
    ]
    return df.withColumns(
        {
            name: normalize_iso_timestamp(column(name).cast("string"))
            for name in timestamp_cols
        }
    )


def _replace_substrings(
    field: StructField, replacements: Collection[tuple[str, str]]
) -> Column:
    value = column(field.name)
    if not isinstance(field.dataType, StringType):
        return value
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)), replacements, value
    ).alias(field.name)
