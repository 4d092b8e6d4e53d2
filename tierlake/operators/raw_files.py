"""Per-file validation and parsing of raw deliveries, operating on a DataFrame of lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tierlake.functions.cells import (
    column_names,
    count_cells,
    parse_header_names,
    positional_names,
    split_cells,
)
from tierlake.functions.columns import column
from tierlake.functions.digests import aggregate_digests, line_digest
from tierlake.functions.fitting import fit
from tierlake.functions.text import is_blank
from tierlake.operators.column_types import conform_to_schema, infer_schema
from tierlake.sources.lines import (
    get_first_header,
    filter_header_lines,
    parse_records,
    filter_record_lines,
)
from tierlake.sources.spreading import repartition_small_input
from tierlake.sources.workspace import ScratchDir

_BLOCK_SIZE_BITS = 18


def infer_delivery_schema(lines: DataFrame) -> StructType:
    """Infer a delivery's schema, taking column names from the first header and types from all records."""
    header = get_first_header(lines)
    if header is None:
        return StructType()
    names = column_names(header)
    inferred = infer_schema(parse_records(lines, positional_names(len(names))))
    return StructType(
        [StructField(name, field.dataType) for name, field in zip(names, inferred)]
    )


def collect_header_names(lines: DataFrame) -> list[str]:
    """Return the distinct lowercase header names across all files, ordered by their minimum position."""
    header_names = (
        filter_header_lines(lines)
        .select(F.posexplode(parse_header_names(F.col("line"))).alias("place", "name"))
        .dropna()
    )
    min_positions = header_names.groupBy("name").agg(F.min("place").alias("place"))
    return [row.name for row in min_positions.orderBy("place", "name").collect()]


def file_shapes(lines: DataFrame) -> DataFrame:
    """Count the blank, short, long and duplicate lines in each file, treating line 1 as the header.

    Lines are pre-aggregated by file and cell count before they are compared with the header, so a large file
    is never shuffled to a single task.
    """
    line = F.col("line")
    role = (
        F.when(is_blank(line), "blank")
        .when(F.col("line_no") == 1, "header")
        .otherwise("record")
    )
    width_counts = (
        lines.groupBy("file_id", role.alias("role"), line)
        .count()
        .groupBy("file_id", "role", count_cells(line).alias("width"))
        .agg(
            F.sum("count").alias("n"),
            F.count("*").alias("n_distinct"),
            F.max(F.length(line)).alias("longest"),
        )
    )
    header_width = F.max(F.when(F.col("role") == "header", F.col("width"))).over(
        Window.partitionBy("file_id")
    )
    is_record = F.col("role") == "record"
    has_header = F.max("n_columns").isNotNull()

    def sum_if(condition: Column, count_col: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(count_col)).otherwise(0))

    return (
        width_counts.withColumn("n_columns", header_width)
        .groupBy("file_id")
        .agg(
            F.sum("n").alias("n_lines"),
            sum_if(F.col("role") == "blank").alias("n_blank"),
            sum_if(is_record).alias("n_records"),
            F.max("n_columns").alias("n_columns"),
            F.when(
                has_header, sum_if(is_record & (F.col("width") < F.col("n_columns")))
            ).alias("n_short"),
            F.when(
                has_header, sum_if(is_record & (F.col("width") > F.col("n_columns")))
            ).alias("n_long"),
            (sum_if(is_record) - sum_if(is_record, count_col="n_distinct")).alias(
                "n_repeated"
            ),
            F.max("longest").alias("longest_line"),
        )
    )


def header_drift(lines: DataFrame, expected_columns: Sequence[str]) -> DataFrame:
    """Report missing, added and moved columns in each file's header, ignoring case and surrounding spaces."""
    expected_names = F.lit([name.lower() for name in expected_columns])
    found_names = F.col("names")
    expected_ordinal = F.col("expected_ordinal")
    found_ordinal = F.col("found_ordinal")
    drift = (
        F.when(found_ordinal.isNull(), "missing")
        .when(expected_ordinal.isNull(), "added")
        .otherwise("moved")
    )
    return (
        filter_header_lines(lines)
        .select("file_id", parse_header_names(F.col("line"), trim=True).alias("names"))
        .withColumn(
            "column_name",
            F.explode(F.array_union(expected_names, F.array_compact(found_names))),
        )
        .withColumn("expected_ordinal", _ordinal(expected_names, F.col("column_name")))
        .withColumn("found_ordinal", _ordinal(found_names, F.col("column_name")))
        .where(~expected_ordinal.eqNullSafe(found_ordinal))
        .select(
            "file_id",
            "column_name",
            drift.alias("drift"),
            expected_ordinal,
            found_ordinal,
        )
    )


def validate_column_positions(
    lines: DataFrame, expected_columns: Sequence[str]
) -> None:
    """Raise ``ValueError`` if an expected column has moved in any header, as a positional load would misread it."""
    if moved := header_drift(lines, expected_columns).where("drift = 'moved'").first():
        raise ValueError(
            f"{moved.file_id} has {moved.column_name} in another place than the schema"
        )


def file_digests(lines: DataFrame, scratch_dir: ScratchDir) -> DataFrame:
    """Compute a content ``digest`` per file. Digests match only for files with the same lines in the same order.

    Lines are hashed and aggregated map-side, so only one row per file and task is shuffled.
    """

    def compute_digests(numbered_lines: DataFrame) -> DataFrame:
        hashed_lines = numbered_lines.withColumn(
            "digest", line_digest(F.col("line_no"), F.col("line"))
        )
        has_gaps = (F.min("line_no") != 1) | (F.max("line_no") != F.count("*"))
        digest = aggregate_digests(F.col("digest"))
        return hashed_lines.groupBy("file_id").agg(
            digest.alias("digest"), has_gaps.alias("has_gaps")
        )

    digests, any_gaps = scratch_dir.store_measured(
        compute_digests(lines), F.bool_or("has_gaps")
    )
    if any_gaps:
        lines_with_gaps = lines.join(digests.where("has_gaps"), "file_id", "left_semi")
        digests = scratch_dir.store(
            digests.where("NOT has_gaps").union(
                compute_digests(_renumber_lines(lines_with_gaps))
            )
        )
    return digests.drop("has_gaps")


def parse_records_by_header(
    lines: DataFrame,
    schema: StructType,
    scratch_dir: ScratchDir,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse typed records, mapping cells to schema columns by the names in each file's header.

    Matching is case-insensitive and uses the first occurrence of a duplicate name. Columns not in the schema
    are dropped. Columns missing from a header and cells that cannot be cast become null. All layouts are read
    in a single pass by joining each record to its file's column positions.
    """
    positions = F.transform(
        F.lit([name.lower() for name in schema.names]),
        lambda name: _ordinal(F.col("names"), name),
    )
    headers = filter_header_lines(lines).select(
        "file_id", parse_header_names(F.col("line")).alias("names")
    )
    layouts, max_position = scratch_dir.store_measured(
        headers.select("file_id", positions.alias("_positions")),
        F.max(F.array_max("_positions")),
    )
    cell_cols = positional_names((max_position or 0) + 1)
    mapped_cols = [
        F.expr(f"get(_cells, _positions[{index}])").alias(name)
        for index, name in enumerate(schema.names)
    ]
    parsed_df = (
        repartition_small_input(filter_record_lines(lines))
        .join(layouts, "file_id", "left")
        .select(split_cells("line", cell_cols), "_positions", *keep)
        .select(F.array(*cell_cols).alias("_cells"), "_positions", *keep)
        .select(*mapped_cols, *keep)
    )
    return conform_to_schema(parsed_df, schema, keep)


def validate_records(
    lines: DataFrame, schema: StructType, required: Sequence[str] = ()
) -> DataFrame:
    """Validate records from files with headers against a schema, matching columns by position.

    Return every record cast to the schema, with its ``file_id`` and ``line``. For invalid records, ``reason``
    is the first that applies of ``too_few_cells``, ``too_many_cells``, ``bad_value`` and ``missing_key``.
    For the last two, ``column_name`` is the first column that failed.
    """
    if unknown_cols := set(required) - set(schema.names):
        raise ValueError(
            f"required columns are not in the schema: {', '.join(sorted(unknown_cols))}"
        )

    def find_first_invalid_column(conditions: dict[str, Column]) -> Column:
        return F.coalesce(
            *[F.when(is_invalid, name) for name, is_invalid in conditions.items()],
            F.lit(None).cast("string"),
        )

    typed_df = parse_records(lines, schema.names, keep=["file_id", "line"]).select(
        *[
            fit(column(field.name), field.dataType).alias(field.name)
            for field in schema
        ],
        F.struct(*map(column, schema.names)).alias("_cells"),
        count_cells(F.col("line")).alias("_width"),
        "file_id",
        "line",
    )
    cast_cols = [
        field.name for field in schema if not isinstance(field.dataType, StringType)
    ]
    error_cols = {
        "_misfit": find_first_invalid_column(
            {
                name: column(name).isNull() & F.col("_cells")[name].isNotNull()
                for name in cast_cols
            }
        ),
        "_missing": find_first_invalid_column(
            {name: column(name).isNull() for name in schema.names if name in required}
        ),
    }
    width = F.col("_width")
    reason = (
        F.when(width < len(schema), "too_few_cells")
        .when(width > len(schema), "too_many_cells")
        .when(F.col("_misfit").isNotNull(), "bad_value")
        .when(F.col("_missing").isNotNull(), "missing_key")
    )
    invalid_column = F.when(width == len(schema), F.coalesce("_misfit", "_missing"))
    return typed_df.withColumns(error_cols).select(
        *map(column, schema.names),
        "file_id",
        "line",
        reason.alias("reason"),
        invalid_column.alias("column_name"),
    )


def _renumber_lines(lines: DataFrame) -> DataFrame:
    """Renumber each file's lines consecutively from 1, in blocks so that no task sorts an entire file."""
    blocks = lines.withColumn("block", F.shiftright("line_no", _BLOCK_SIZE_BITS))
    block_offset = F.sum("count").over(
        Window.partitionBy("file_id").orderBy("block")
    ) - F.col("count")
    offsets = (
        blocks.groupBy("file_id", "block")
        .count()
        .select("file_id", "block", block_offset.alias("offset"))
    )
    block_row_number = F.row_number().over(
        Window.partitionBy("file_id", "block").orderBy("line_no")
    )
    return blocks.join(offsets, ["file_id", "block"]).withColumn(
        "line_no", F.col("offset") + block_row_number
    )


def _ordinal(names: Column, name: Column) -> Column:
    """Return the zero-based index of the first occurrence of ``name`` in ``names``, or null if absent."""
    return (F.nullif(F.array_position(names, name), F.lit(0)) - 1).cast("int")
