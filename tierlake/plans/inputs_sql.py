"""Pieces of DuckDB SQL that the statements of several queries share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import StructType

from tierlake.schemas import FLIGHT_REPORT_SCHEMA

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"

# For each type, its name in DuckDB and the written form of a cell that fits it.
_TYPE_PATTERNS = {
    "int": ("INTEGER", r"[+-]?\d+"),
    "bigint": ("BIGINT", r"[+-]?\d+"),
    "decimal(21,0)": ("DECIMAL(21,0)", r"[+-]?\d+"),
    "decimal(38,0)": ("DECIMAL(38,0)", r"[+-]?\d+"),
    "double": ("DOUBLE", r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?"),
    "boolean": ("BOOLEAN", "(?i)true|false"),
    "date": ("DATE", _DATE_PATTERN),
    "timestamp_ntz": (
        "TIMESTAMP",
        _DATE_PATTERN + r" ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?",
    ),
}


def try_cast_cell(cell: str, type_name: str) -> str:
    """The value of a text cell in a type, or null if it does not fit."""
    if type_name == "string":
        return cell
    sql_type, form = _TYPE_PATTERNS[type_name]
    value = f"TRY_CAST({cell} AS {sql_type})"
    fits = f"regexp_full_match({cell}, '{form}')"
    if type_name == "double":
        fits += f" AND isfinite({value})"
    elif form.startswith(_DATE_PATTERN):
        fits += f" AND NOT starts_with({cell}, '0000')"
    return f"CASE WHEN {fits} THEN {value} END"


def cell_matches_type(type_name: str) -> str:
    return f"({try_cast_cell('cell', type_name)}) IS NOT NULL"


def inferred_type() -> str:
    """An aggregate that names the narrowest type that every non-null ``cell`` fits, or is null."""
    return f"""CASE
        WHEN bool_and({cell_matches_type("int")}) THEN 'int'
        WHEN bool_and({cell_matches_type("bigint")}) THEN 'bigint'
        WHEN bool_and({cell_matches_type("decimal(38,0)")})
            THEN 'decimal(' || least(max(length(ltrim(cell, '+-'))), 38) || ',0)'
        WHEN bool_and({cell_matches_type("double")}) THEN 'double'
        WHEN bool_and({cell_matches_type("date")}) THEN 'date'
        WHEN bool_and({cell_matches_type("timestamp_ntz")}) THEN 'timestamp'
        WHEN bool_and({cell_matches_type("boolean")}) THEN 'boolean' END"""


def lines_with_cells(table: str) -> str:
    """A table of lines, with each line's ``cells`` as a list."""
    return rf"""(
        SELECT *, list_transform(
            regexp_extract_all(line || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1),
            lambda c: nullif(CASE WHEN starts_with(c, '"') THEN replace(c[2:-2], '\"', '"') ELSE c END, '')
        ) AS cells
        FROM {table})"""


def records(table: str, headed: bool = True) -> str:
    """The lines that are records, with their ``cells``."""
    return f"(SELECT * FROM {lines_with_cells(table)} WHERE trim(line, ' ') <> '' AND line_no > {int(headed)})"


def typed_cells(schema: StructType) -> str:
    """A select list of the cells by position, under the schema's names and types."""
    values = [
        try_cast_cell(f"cells[{n}]", field.dataType.simpleString())
        for n, field in enumerate(schema, 1)
    ]
    return ", ".join(f"{value} AS {name}" for value, name in zip(values, schema.names))


def text_cells(names: Sequence[str]) -> str:
    """A select list of the cells by position, as text."""
    return ", ".join(f"cells[{n}] AS {name}" for n, name in enumerate(names, 1))


def unpivot_columns(
    names: Sequence[str], value: str = "{name}", keep: str = "", table: str = "flights"
) -> str:
    """The columns one below the other, as ``column_name`` and ``value``."""
    part = f"SELECT '{{name}}' AS column_name, {value} AS value, {keep} FROM {table}"
    return f"({' UNION ALL '.join(part.format(name=name) for name in names)})"


DELIVERY_LINES = "(SELECT * FROM flight_lines WHERE load_year = 2018)"
DELIVERY_RECORDS = records(DELIVERY_LINES)
DELIVERY = f"(SELECT {typed_cells(FLIGHT_REPORT_SCHEMA)}, load_year, file_id, line_no FROM {DELIVERY_RECORDS})"

GOLD = "(SELECT * REPLACE (nullif(origin, '') AS origin) FROM flights)"

LATEST_CHANGES = """(
    SELECT * FROM flight_changes
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY changed_at DESC, change_id DESC) = 1)"""
