"""Helpers for parsing CSV lines into cells.

Cells are comma-delimited and may be double-quoted. Inside quotes, commas are literal and a backslash
escapes a quote. Empty cells are null and whitespace is not trimmed. These are the defaults of Spark's CSV reader.
"""

from __future__ import annotations

import csv
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierlake.functions.columns import quote_identifier
from tierlake.functions.text import fast_lower, null_if_empty

# Use possessive quantifiers so that a very long cell cannot overflow the regex engine's stack.
_QUOTED_CELL = r'"(?:[^"\\]++|\\.)*+"'


def positional_names(num_columns: int) -> list[str]:
    """Return Spark's default column names for a file without a header."""
    return [f"_c{position}" for position in range(num_columns)]


def column_names(header: str) -> list[str]:
    """Parse column names from a header as Spark does, suffixing empty and duplicate names with their position."""
    cells = next(csv.reader([header], escapechar="\\", doublequote=False))
    name_counts = Counter(cell.lower() for cell in cells)
    return [
        cell if cell and name_counts[cell.lower()] == 1 else f"{cell or '_c'}{position}"
        for position, cell in enumerate(cells)
    ]


def text_schema(names: Sequence[str]) -> str:
    return ", ".join(f"{quote_identifier(name)} string" for name in names)


def split_cells(line: Column | str, names: Sequence[str]) -> Column:
    """Parse a line into one string column per name, padding short lines with nulls and dropping extra cells.

    Returns a generator expression. Catalyst does not push filters below a generator, so each line is parsed
    once no matter how many of its cells are filtered on downstream.
    """
    return F.inline(F.array(F.from_csv(line, text_schema(names))))


def count_cells(line: Column) -> Column:
    """Count the cells in a line, including empty ones."""
    unquoted = F.when(
        line.contains('"'), F.regexp_replace(line, _QUOTED_CELL, "")
    ).otherwise(line)
    return (
        F.octet_length(unquoted) - F.octet_length(F.replace(unquoted, F.lit(","))) + 1
    )


def parse_header_names(line: Column, trim: bool = False) -> Column:
    """Parse a header with any number of columns into an array of lowercase names; empty names become null."""

    def normalize_name(cell: Column) -> Column:
        unquoted = F.replace(
            F.regexp_replace(cell, r'\A"|"\z', ""), F.lit('\\"'), F.lit('"')
        )
        return null_if_empty(fast_lower(F.trim(unquoted) if trim else unquoted))

    cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_CELL}|[^,]*),")
    )
    return F.transform(cells, normalize_name)
