"""Type inference and strict parsing for string cells.

The rules are stricter than Spark's cast, which also accepts ``412D`` as a double, `` 7`` as an integer and
``10:30`` as a timestamp on the current date. This keeps loads deterministic across run dates and sessions.
"""

from __future__ import annotations

from enum import IntFlag, auto

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tierlake.functions.times import MINUTE

# Accepted string formats for each type. Year 0000 is not a valid calendar year.
_DATE_FRAGMENT = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"
_DATE_PATTERN = rf"\A{_DATE_FRAGMENT}\z"
_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_FRAGMENT} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(?:\.[0-9]{{1,6}})?\z"
)
_ISO_ZONE_FRAGMENT = "(?:Z|[+-][01][0-9]:?[0-5][0-9])?"
_ISO_TIMESTAMP_PATTERN = rf"\A{_DATE_FRAGMENT}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(?:\.[0-9]{{1,6}})?{_ISO_ZONE_FRAGMENT}\z"
_BOOLEAN_PATTERN = r"\A(?i:true|false)\z"

_INT_RANGE = (-(2**31), 2**31 - 1)
_BIGINT_RANGE = (-(2**63), 2**63 - 1)
MAX_DECIMAL_DIGITS = 38


class CellType(IntFlag):
    """The narrowest type that can represent a cell. The types found in a column combine as bit flags."""

    INT = auto()
    BIGINT = auto()
    DECIMAL = auto()
    DOUBLE = auto()
    DATE = auto()
    TIMESTAMP = auto()
    BOOLEAN = auto()
    TEXT = auto()


def is_finite(number: Column) -> Column:
    """Return false for infinite values and for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def fit(cell: Column, data_type: DataType) -> Column:
    """Strictly parse a cell as ``data_type``, returning null if it is invalid."""
    if isinstance(data_type, StringType):
        return cell
    value = cell.try_cast(data_type)
    is_valid = cell.rlike(_get_type_pattern(data_type))
    if isinstance(data_type, (FloatType, DoubleType)):
        is_valid &= is_finite(value)
    return F.when(is_valid, value)


def safe_cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a value to ``target_type``, returning null if it is invalid; 12.0 is a valid integer but 12.5 is not."""
    if source_type == target_type:
        return value
    if isinstance(source_type, NumericType) and isinstance(target_type, NumericType):
        converted = value.try_cast(target_type)
        return (
            F.when(converted == value, converted)
            if _is_integral(target_type)
            else converted
        )
    return fit(value.cast("string"), target_type)


def normalize_iso_timestamp(cell: Column) -> Column:
    """Rewrite an ISO 8601 timestamp as a UTC string in the format :func:`fit` accepts; other cells are unchanged.

    Timestamps without an offset are treated as UTC.
    """
    return F.coalesce(
        F.when(
            cell.rlike(_ISO_TIMESTAMP_PATTERN), parse_utc_timestamp(cell).cast("string")
        ),
        cell,
    )


def parse_utc_timestamp(cell: Column) -> Column:
    """Parse a timestamp to UTC. The offset is located by position, so the format must be plain or ISO 8601."""
    suffix = F.substring(cell, -len("+hh:mm"), len("+hh:mm"))

    def parse_local(zone_fmt: str) -> Column:
        return F.substring(cell, 1, F.octet_length(cell) - len(zone_fmt)).try_cast(
            "timestamp_ntz"
        )

    def convert_to_utc(zone_fmt: str) -> Column:
        hours, minutes = (
            F.substring(suffix, start, 2).try_cast("int")
            for start in (1 - len(zone_fmt), -2)
        )
        return (
            parse_local(zone_fmt)
            + F.when(suffix.contains("-"), 1).otherwise(-1)
            * (hours * 60 + minutes)
            * MINUTE
        )

    return (
        F.when(cell.endswith("Z"), parse_local("Z"))
        .when(
            ~suffix.contains("+") & ~suffix.contains("-"),
            cell.try_cast("timestamp_ntz"),
        )
        .when(suffix.contains(":"), convert_to_utc("+hh:mm"))
        .otherwise(convert_to_utc("+hhmm"))
    )


def matches_type_fast(
    cell: Column, data_type: DataType, iso_times: bool = False
) -> Column:
    """Check a cell against an inferred type using only a regex.

    There are no false positives, and false negatives are limited to rare values such as 29 February.
    """
    date_re = r"(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8]|(?<!02-)(?:29|30)|(?<!0[2469]-|11-)31)"
    time_re = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
    # Exclude years 0001 and 9999, where an offset can push a timestamp out of the supported range.
    iso_or_plain_re = (
        f"(?!0001|9999){date_re}(?:T{time_re}{_ISO_ZONE_FRAGMENT}| {time_re})"
    )
    patterns = {
        IntegerType(): "-?[0-9]{1,9}",
        LongType(): "-?[0-9]{1,15}",
        DoubleType(): r"-?[0-9]{1,15}(?:\.[0-9]+)?",
        DateType(): date_re,
        TimestampNTZType(): iso_or_plain_re if iso_times else f"{date_re} {time_re}",
        BooleanType(): "(?i:true|false)",
    }
    return cell.rlike(
        rf"\A{patterns.get(data_type) or f'-?[0-9]{{1,{data_type.precision}}}'}\z"
    )


def infer_cell_type(cell: Column) -> Column:
    """Return a cell's :class:`CellType` as an integer, or null for an empty cell.

    This runs on every cell of a load, so it rules out most types by length and first character before any
    regex matching. It also avoids casts that are likely to fail, because failed casts are slow.
    """
    length = F.octet_length(cell)

    def parses_as(data_type: DataType) -> Column:
        return fit(cell, data_type).isNotNull()

    in_int_range = cell.try_cast("bigint").between(*_INT_RANGE)
    decimal_value = cell.try_cast(DecimalType(MAX_DECIMAL_DIGITS, 0))
    integer_cell_type = (
        F.when(length <= 9, CellType.INT.value)
        .when(
            length <= 18,
            F.when(in_int_range, CellType.INT.value).otherwise(CellType.BIGINT.value),
        )
        .when(decimal_value.between(*_INT_RANGE), CellType.INT.value)
        .when(decimal_value.between(*_BIGINT_RANGE), CellType.BIGINT.value)
        .when(decimal_value.isNotNull(), CellType.DECIMAL.value)
        .when(parses_as(DoubleType()), CellType.DOUBLE.value)
        .otherwise(CellType.TEXT.value)
    )
    boolean_or_text = F.when(
        length.between(4, 5) & cell.rlike(_BOOLEAN_PATTERN), CellType.BOOLEAN.value
    ).otherwise(CellType.TEXT.value)
    return (
        F.when(cell.isNull(), None)
        .when(cell >= "A", boolean_or_text)
        .when(
            (length >= len("yyyy-MM-dd HH:mm:ss")) & parses_as(TimestampNTZType()),
            CellType.TIMESTAMP.value,
        )
        .when(
            (length == len("yyyy-MM-dd")) & parses_as(DateType()), CellType.DATE.value
        )
        .when(cell.rlike(_INTEGER_PATTERN), integer_cell_type)
        .when(parses_as(DoubleType()), CellType.DOUBLE.value)
        .otherwise(CellType.TEXT.value)
    )


def _is_integral(data_type: DataType) -> bool:
    return isinstance(data_type, IntegralType) or (
        isinstance(data_type, DecimalType) and not data_type.scale
    )


def _get_type_pattern(data_type: DataType) -> str:
    if _is_integral(data_type):
        return _INTEGER_PATTERN
    if isinstance(data_type, NumericType):
        return _NUMBER_PATTERN
    if isinstance(data_type, DateType):
        return _DATE_PATTERN
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        return _TIMESTAMP_PATTERN
    if isinstance(data_type, BooleanType):
        return _BOOLEAN_PATTERN
    raise TypeError(f"a CSV cell cannot hold {data_type.simpleString()}")
