"""Document keys and helpers for joining results back to documents while shuffling as little text as possible."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KEYS_PER_FILTER_WORD = 4
_MAX_FILTER_WORDS = 1 << 20
# At this many keys per 64-bit word, the Bloom filter's false positive rate reaches 50%.
_KEYS_PER_FULL_WORD = 32


def document_key() -> Column:
    """Build a key that identifies documents and sorts them by id (nulls last), then by text hash.

    Rows with the same id and text share a key, and therefore a result.
    """
    doc_id = F.col("doc_id").cast("long")
    fields = (
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    return F.struct(*fields).alias("key")


def compact_document_key(docs: DataFrame) -> Column:
    """Return the id if unique and non-null, as it is far cheaper to shuffle and group; else :func:`document_key`."""
    key = F.col("doc_id").cast("long").alias("key")
    return (
        key
        if docs.groupBy(key).count().where("key IS NULL OR count > 1").isEmpty()
        else document_key()
    )


def doc_id_from_key(df: DataFrame, name: str) -> Column:
    """Extract the document id from a compact or struct key column."""
    return F.col(name) if dict(df.dtypes)[name] == "bigint" else F.col(name).doc_id


def packed(docs: DataFrame, *columns: Column) -> DataFrame:
    """Pack each input row into a ``row`` struct to avoid name collisions, and select it with the given columns."""
    return docs.select(F.struct("*").alias("row"), *columns)


def unpack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Expand the ``row`` struct into columns. Each given column replaces the field of the same name or is appended."""
    names = df.schema["row"].dataType.names
    fields = [
        columns.pop(name.lower(), F.col("row")[name]).alias(name) for name in names
    ]
    return df.select(*fields, *(value.alias(name) for name, value in columns.items()))


def bloom_might_contain(lookup_df: DataFrame, name: str) -> Column:
    """Test whether the value of column ``name`` occurs in that column of a materialized table, with few false positives.

    Uses a Bloom filter of at most 8 MB to prefilter the large side of a join before the shuffle. If the key count
    would saturate the filter, the predicate is always true and the join shuffles every row.
    """
    n_keys = lookup_df.count()
    if n_keys > _MAX_FILTER_WORDS * _KEYS_PER_FULL_WORD:
        return F.lit(True)
    n_words = min(_MAX_FILTER_WORDS, n_keys // _KEYS_PER_FILTER_WORD + 1)
    key_hash = F.xxhash64(name)
    one = F.lit(1).cast("long")
    word_idx = F.pmod(F.shiftright(key_hash, 18), F.lit(n_words))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )

    zero_words = lookup_df.sparkSession.range(n_words, numPartitions=1).select(
        "id", F.lit(0)
    )
    word_masks = lookup_df.select(word_idx.alias("word"), mask.alias("bits")).union(
        zero_words
    )
    filter_words = word_masks.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    bitmap = filter_words.agg(
        F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
    ).scalar()
    return F.get(bitmap, word_idx.cast("int")).bitwiseAND(mask) == mask


def bloom_join(df: DataFrame, lookup_df: DataFrame, name: str = "key") -> DataFrame:
    """Inner-join to a materialized table after Bloom filtering. Intended for joins where few rows of ``df`` match."""
    return df.where(bloom_might_contain(lookup_df, name)).join(lookup_df, name)


def join_findings(
    docs: DataFrame, findings: DataFrame, key: Column | None = None
) -> DataFrame:
    """Pack documents and left-join materialized findings by key. Most documents without findings skip the shuffle."""
    rows = packed(docs, document_key() if key is None else key)
    might_match = bloom_might_contain(findings, "key")
    joined = rows.where(might_match).join(findings, "key", "left")
    return joined.unionByName(rows.where(~might_match), allowMissingColumns=True)


def filter_retained_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return documents absent from the materialized ``keep_flags`` (``key``, ``kept``), plus one row per kept key."""
    rows = packed(docs, document_key())
    might_match = bloom_might_contain(keep_flags, "key")
    # Spark limits each task to its first row per key before the shuffle, and the join reuses that shuffle.
    row_num = F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    joined = (
        rows.where(might_match)
        .withColumn("place", row_num)
        .where("place = 1")
        .join(keep_flags, "key", "left")
    )
    return unpack_rows(
        joined.where("kept IS NOT FALSE")
        .select("row")
        .union(rows.where(~might_match).select("row"))
    )
