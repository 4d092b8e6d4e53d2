"""String column expressions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

ELLIPSIS = "..."


def is_blank(text: Column | str) -> Column:
    """Return true for strings that are empty or contain only spaces."""
    return F.trim(text) == ""


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null, matching how partition values are stored."""
    return F.nullif(text, F.lit(""))


def normalize_code(code: Column | str) -> Column:
    """Trim surrounding spaces and uppercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(F.trim(code), ascii_lowercase, ascii_uppercase)


def fast_lower(text: Column) -> Column:
    """Lowercase a string. ASCII input bypasses ``lower``, whose Unicode tables take seconds to load per executor."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(
        is_ascii, F.translate(text, ascii_uppercase, ascii_lowercase)
    ).otherwise(F.lower(text))


def truncate_text(text: Column, max_length: int) -> Column:
    """Limit a string to ``max_length`` code points, ending with an ellipsis if it was truncated."""
    truncated = F.concat(
        F.substring(text, 1, max_length - len(ELLIPSIS)), F.lit(ELLIPSIS)
    )
    return F.when(F.length(text) > max_length, truncated).otherwise(text)
