"""Text files as a table of lines: ``file_id``, ``line_no`` (1-based) and ``line``.

Used by jobs that depend on file boundaries, headers or record order. Files that arrive later have
higher file IDs, which may be numbers or paths; see :func:`file_sort_key`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tierlake.functions.cells import split_cells
from tierlake.functions.columns import force_hash_aggregate
from tierlake.functions.text import is_blank
from tierlake.operators.column_types import conform_to_schema
from tierlake.sources.measuring import counting
from tierlake.sources.spreading import repartition_small_input
from tierlake.sources.workspace import ScratchDir, scratch

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1
_NUMBER_PAD_WIDTH = 20


@contextmanager
def open_lines(
    spark: SparkSession, path: str, skip: DataFrame | None = None, by_time: bool = False
) -> Iterator[DataFrame]:
    """Yield the numbered lines of the text files under a path, valid only inside the ``with`` block.

    Each file's path is its ``file_id``, and partition keys such as ``load_year`` become columns. Files listed in
    ``skip`` are excluded, and are pruned from the scan if they are older than all remaining files. With ``by_time``,
    a ``modified_at`` column is added to determine file arrival order. Numbering materializes the lines in a scratch
    directory, which :func:`open_records` avoids.
    """
    text_df = spark.read.text(path)
    file_id = F.col("_metadata.file_path").alias("file_id")
    modified_at = F.col("_metadata.file_modification_time")
    if skip is not None:
        files_df = (
            spark.read.format("binaryFile")
            .load(path)
            .select(file_id, F.unix_micros(modified_at).alias("time"))
        )
        min_mtime = (
            files_df.join(skip, "file_id", "left_anti").agg(F.min("time")).first()[0]
        )
        text_df = text_df.where(F.unix_micros(modified_at) >= F.lit(min_mtime))
    split_start = F.col("_metadata.file_block_start").alias("split")
    row_id = F.monotonically_increasing_id().alias("serial")
    lines_df = text_df.select(
        file_id, split_start, row_id, "*", *[modified_at.alias("modified_at")] * by_time
    )
    if skip is not None:
        lines_df = lines_df.join(skip, "file_id", "left_anti")
    with scratch(spark, "lines") as scratch_dir:
        yield _add_line_numbers(
            scratch_dir.store(lines_df.withColumnRenamed("value", "line")), scratch_dir
        )


@contextmanager
def open_records(spark: SparkSession, path: str) -> Iterator[DataFrame]:
    """Like :func:`open_lines`, but without materializing the lines, for jobs that do not depend on record order.

    The header has ``line_no`` 1 and all other lines have ``line_no`` 2. Duplicates of a file's header are dropped.
    """
    text_df = (
        spark.read.text(path)
        .selectExpr("_metadata.file_path AS file_id", "*")
        .withColumnRenamed("value", "line")
    )
    with scratch(spark, "headers") as scratch_dir:
        headers_df = scratch_dir.store(read_file_headers(spark, path))
        yield headers_df.unionByName(
            text_df.join(headers_df, ["file_id", "line"], "left_anti").withColumn(
                "line_no", F.lit(2)
            )
        )


def read_file_headers(spark: SparkSession, path: str) -> DataFrame:
    """Read the first non-blank line of each text file under a path, with ``line_no`` set to 1."""
    text_df = spark.read.text(path)
    first_split_df = text_df.where(
        (F.col("_metadata.file_block_start") == 0)
        & (F.btrim("value", F.lit(" \t")) != "")
    )
    lines_df = first_split_df.selectExpr(
        "_metadata.file_path AS file_id", "monotonically_increasing_id() AS serial", "*"
    )
    first_line = force_hash_aggregate(F.min_by("value", "serial")).alias("line")
    return (
        lines_df.groupBy("file_id", *text_df.columns[1:])
        .agg(first_line)
        .withColumn("line_no", F.lit(1))
    )


def file_sort_key(lines_df: DataFrame) -> Column:
    """Return the arrival sort key: ``modified_at`` if present, then file ID in natural order (9.csv before 10.csv)."""
    natural_sort_key = file_id = F.col("file_id")
    if isinstance(lines_df.schema["file_id"].dataType, StringType):
        padded_id = F.regexp_replace(file_id, "[0-9]+", "0" * _NUMBER_PAD_WIDTH + "$0")
        natural_sort_key = F.regexp_replace(
            padded_id, f"0*([0-9]{{{_NUMBER_PAD_WIDTH},}})", "$1"
        )
    return F.struct(
        *{"modified_at"} & set(lines_df.columns),
        natural_sort_key.alias("name"),
        file_id,
    )


def filter_header_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.where(F.col("line_no") == 1)


def filter_record_lines(lines_df: DataFrame, headed: bool = True) -> DataFrame:
    """Return the data lines, excluding blank lines and headers."""
    records_df = lines_df.where(~is_blank("line"))
    return records_df.where(F.col("line_no") > 1) if headed else records_df


def get_first_header(lines_df: DataFrame) -> str | None:
    """Return the header of the earliest file that has one."""
    first_row = (
        filter_header_lines(lines_df)
        .where(~is_blank("line"))
        .orderBy(file_sort_key(lines_df))
        .select("line")
        .first()
    )
    return first_row and first_row.line


def parse_records(
    lines_df: DataFrame,
    names: Sequence[str],
    headed: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse each record by position into the string columns in ``names``, followed by the ``keep`` columns."""
    return repartition_small_input(filter_record_lines(lines_df, headed)).select(
        split_cells("line", names), *keep
    )


def parse_typed_records(
    lines_df: DataFrame,
    schema: StructType,
    headed: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`parse_records`, but cast to the schema's types. Values that do not fit their type become null."""
    return conform_to_schema(
        parse_records(lines_df, schema.names, headed, keep), schema, keep
    )


def write_records(records_df: DataFrame, path: str, header: str | None = None) -> None:
    """Write record lines unchanged to a new directory of CSV files, each starting with the header if one is given.

    Each task writes its own partition, so there is no shuffle and one very large input file becomes many files.
    """
    line = F.col("line")
    # Spark's reader treats a tab-only line as blank, so append an empty field to preserve the record.
    line = F.when(
        line.rlike(r"\A[\x00-\x20]+\z"), F.concat(line, F.lit(","))
    ).otherwise(line)
    if header is not None:
        is_first_row = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0
        line = F.concat_ws("\n", F.when(is_first_row, header), line)
    observed_df, get_row_count = counting(records_df.select(line))
    observed_df.write.option("maxRecordsPerFile", 0).text(path)
    if header is not None and not get_row_count():
        records_df.sparkSession.range(1).select(F.lit(header)).write.mode(
            "append"
        ).text(path)


def _add_line_numbers(lines_df: DataFrame, scratch_dir: ScratchDir) -> DataFrame:
    """Number lines by position in their split plus the line count of earlier splits, so no task needs a whole file."""
    preceding_line_count = F.sum("n_lines").over(
        Window.partitionBy("file_id").orderBy("split")
    ) - F.col("n_lines")
    offsets_df = scratch_dir.store(
        lines_df.groupBy("file_id", "split")
        .agg(F.min("serial").alias("first_serial"), F.count("*").alias("n_lines"))
        .select(
            "file_id",
            "split",
            (preceding_line_count + 1 - F.col("first_serial")).alias("offset"),
        )
    )
    numbered_df = lines_df.join(offsets_df, ["file_id", "split"]).withColumn(
        "line_no", F.col("serial") + F.col("offset")
    )
    return numbered_df.drop("split", "serial", "offset")
