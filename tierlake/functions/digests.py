"""Content hashes of rows and files, based on SHA-256."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierlake.functions.columns import to_comparable

_HEX_DIGITS_PER_WORD = 15
_WORDS = 4


def row_digest(schema: StructType) -> Column:
    """Return a null-safe 32-byte hash of all columns; equal rows have equal hashes."""
    values = F.array(*[to_comparable(field)[0].cast("string") for field in schema])
    return F.unhex(F.sha2(F.to_json(values), 256))


def line_digest(position: Column, line: Column) -> Column:
    """Return the hex digest of a line and its position in the file."""
    return F.sha2(F.concat_ws(":", position, line), 256)


def aggregate_digests(digest: Column) -> Column:
    """Aggregate line digests into a file digest with XOR, independent of row order and partitioning."""
    words = [
        F.conv(
            F.substring(digest, 1 + index * _HEX_DIGITS_PER_WORD, _HEX_DIGITS_PER_WORD),
            16,
            10,
        ).cast("bigint")
        for index in range(_WORDS)
    ]
    return F.concat_ws("-", *[F.hex(F.bit_xor(word)) for word in words])
