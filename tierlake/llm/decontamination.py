"""Detect and remove benchmark contamination using suffix arrays over the training text.

Each task splits its documents into shards, builds a suffix array per shard and binary-searches it for every suffix of
the benchmark items. The corpus is never shuffled. A benchmark has the columns ``item_id`` and ``text``; if it exceeds
the block size, it is searched block by block, with one corpus scan per block.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null text has no words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm.arrays import (
    split_into_blocks,
    lengths,
    group_into_lists,
    concat_ranges,
    batched_udf,
    to_struct_array,
)
from tierlake.llm.documents import join_findings, document_key, packed, unpack_rows
from tierlake.llm.suffix_arrays import STOP_TOKEN, Tokens, search, suffix_array
from tierlake.llm.words import PUNCTUATION_TRANSLATION, Words
from tierlake.sources.workspace import ScratchDir

_MATCH_SCHEMA = "doc_word long, n_words long, item_id string, item_word long"
_OCCURRENCES_PER_BLOCK = 1 << 20


@dataclass(frozen=True)
class SearchSettings:
    """A match requires ``min_words`` consecutive words of a benchmark item, or the entire item if it is shorter.

    ``shard_bytes`` (training text per suffix array) and ``block_bytes`` limit memory use and do not affect results.
    """

    min_words: int = 10
    shard_bytes: int = 2 << 20
    block_bytes: int = 8 << 20


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A tokenized block of benchmark items that is sent to every task."""

    ids: pa.Array
    vocabulary: pa.Array
    tokens: Tokens


def contamination(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` (number of words covered by a match) and ``matches`` for every row.

    Matches are maximal: they cannot be extended in either direction. Each has ``n_words``, ``item_id`` as a string,
    and word offsets into the document (``doc_word``) and the item (``item_word``). Matching uses only the row's text.
    Items without words match nothing, duplicate items match once, and items without an id match with a null id.
    """

    def add_coverage(acc: Column, match: Column) -> Column:
        max_end = F.greatest(acc.reach, match.doc_word + match.n_words)
        n_words = acc.n_words + max_end - F.greatest(acc.reach, match.doc_word)
        return F.struct(n_words.alias("n_words"), max_end.alias("reach"))

    n_hit = F.aggregate(
        "matches", F.expr("struct(0L AS n_words, 0L AS reach)"), add_coverage
    ).n_words
    return _search_documents(docs, benchmark, settings).select(
        "row.doc_id", "n_words", n_hit.alias("n_hit"), "matches"
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return the rows that match no benchmark item, including duplicates and rows with empty or null text."""
    return unpack_rows(
        _search_documents(docs, benchmark, settings).where(F.size("matches") == 0)
    )


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Find the longest match in the corpus for each benchmark item, with no minimum length.

    Returns ``doc_id`` and the match fields. Ties are broken by smallest id (nulls last), then by earliest position.
    Items that share no words with the corpus are omitted.
    """
    scratch = ScratchDir(docs.sparkSession, "longest-matches")
    sort_key = F.struct(
        -F.col("n_words"), F.isnull("doc_id"), "doc_id", "doc_word", "item_word"
    )
    longest = F.min_by(
        F.struct("n_words", "item_word", "doc_id", "doc_word"), sort_key
    ).alias("longest")

    def select_longest(matches: DataFrame) -> DataFrame:
        return matches.groupBy("item_id").agg(longest).select("item_id", "longest.*")

    def scan(items: _BenchmarkBlock) -> DataFrame:
        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in split_into_blocks(
                    lengths(batch["text"]), settings.shard_bytes
                ):
                    yield _find_longest_matches_in_shard(
                        batch[shard].sort_by("doc_id"), items
                    )

        texts = docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")
        )
        return scratch.store(
            select_longest(
                texts.mapInArrow(search_shards, f"doc_id long, {_MATCH_SCHEMA}")
            )
        )

    return select_longest(
        reduce(
            DataFrame.union,
            (
                scan(_load_benchmark_block(block))
                for block in _split_benchmark(benchmark, settings)
            ),
        )
    )


def _search_documents(
    docs: DataFrame, benchmark: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Return packed documents with ``n_words`` and their sorted ``matches``."""

    def search_block(block: DataFrame, text_col: str) -> Column:
        kernel = partial(
            _find_matches_in_shard,
            items=_load_benchmark_block(block),
            min_words=settings.min_words,
        )
        return batched_udf(
            kernel,
            f"n_words long, matches array<struct<{_MATCH_SCHEMA}>>",
            settings.shard_bytes,
        )(text_col)

    *prior_blocks, last_block = _split_benchmark(benchmark, settings)
    rows, prior_matches = packed(docs), F.array()
    if prior_blocks:
        scratch = ScratchDir(docs.sparkSession, "contamination")
        block_matches = (
            scratch.store(
                docs.select(
                    document_key(),
                    F.explode(search_block(block, "text").matches).alias("match"),
                )
            )
            for block in prior_blocks
        )
        grouped = (
            reduce(DataFrame.union, block_matches)
            .groupBy("key")
            .agg(F.collect_set("match").alias("earlier"))
        )
        rows = join_findings(docs, scratch.store(grouped))
        prior_matches = F.coalesce("earlier", F.array())
    matches = F.sort_array(F.array_union("found.matches", prior_matches)).alias(
        "matches"
    )
    return rows.withColumn("found", search_block(last_block, "row.text")).select(
        "row", "found.n_words", matches
    )


def _split_benchmark(benchmark: DataFrame, settings: SearchSettings) -> list[DataFrame]:
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .toDF("item_id", "text")
        .where("text != ''")
    )
    n_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    n_blocks = math.ceil(n_bytes / settings.block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    return [items.where(block_id == i).distinct() for i in range(n_blocks)]


def _load_benchmark_block(block: DataFrame) -> _BenchmarkBlock:
    ids, texts = (column.combine_chunks() for column in block.toArrow().columns)
    words = Words.of(texts, PUNCTUATION_TRANSLATION)
    vocabulary = words.to_arrow().unique()
    return _BenchmarkBlock(ids, vocabulary, Tokens.of(words, vocabulary))


def _build_shard_index(
    texts: pa.Array, items: _BenchmarkBlock
) -> tuple[Tokens, np.ndarray]:
    shard = Tokens.of(Words.of(texts, PUNCTUATION_TRANSLATION), items.vocabulary)
    return shard, suffix_array(shard.values, items.tokens.counts.max(initial=0))


def _find_matches_in_shard(
    texts: pa.Array, items: _BenchmarkBlock, min_words: int
) -> pa.Array:
    shard, suffixes = _build_shard_index(texts, items)
    hits = search(shard.values, suffixes, items.tokens.values)
    min_lengths = np.minimum(items.tokens.counts, min_words)[
        items.tokens.locate(hits[0])[0]
    ]
    hits = hits[:, hits[1] >= min_lengths]
    counts = hits[3] - hits[2]

    maximal_matches = [np.empty((3, 0), np.int64)]
    for block in split_into_blocks(counts, _OCCURRENCES_PER_BLOCK):
        item_pos, length = np.repeat(hits[:2, block], counts[block], axis=1)
        shard_pos = suffixes[concat_ranges(hits[2, block], counts[block])]
        prev_token = shard.values[shard_pos - 1]
        is_left_maximal = (prev_token == STOP_TOKEN) | (
            prev_token != items.tokens.values[item_pos - 1]
        )
        maximal_matches.append(
            np.stack([shard_pos, length, item_pos])[:, is_left_maximal]
        )
    text_idx, fields = _build_match_fields(shard, items, *np.hstack(maximal_matches))
    return to_struct_array(
        n_words=shard.counts,
        matches=group_into_lists(text_idx, len(texts), to_struct_array(**fields)),
    )


def _find_longest_matches_in_shard(
    docs: pa.RecordBatch, items: _BenchmarkBlock
) -> pa.RecordBatch:
    shard, suffixes = _build_shard_index(docs["text"], items)
    hits = search(shard.values, suffixes, items.tokens.values)
    item_idx, _ = items.tokens.locate(hits[0])
    max_lengths = np.zeros(len(items.ids), np.int64)
    np.maximum.at(max_lengths, item_idx, hits[1])
    item_pos, length, low, high = hits[:, hits[1] == max_lengths[item_idx]]
    shard_pos = np.array(
        [suffixes[start:stop].min() for start, stop in zip(low, high)], np.int64
    )
    text_idx, fields = _build_match_fields(shard, items, shard_pos, length, item_pos)
    return pa.record_batch({"doc_id": docs["doc_id"].take(text_idx), **fields})


def _build_match_fields(
    shard: Tokens,
    items: _BenchmarkBlock,
    shard_pos: np.ndarray,
    length: np.ndarray,
    item_pos: np.ndarray,
) -> tuple[np.ndarray, dict]:
    """Return each match's text index within the shard, along with the match fields."""
    (text_idx, doc_word), (item_idx, item_word) = shard.locate(
        shard_pos
    ), items.tokens.locate(item_pos)
    return text_idx, {
        "doc_word": doc_word,
        "n_words": length,
        "item_id": items.ids.take(item_idx),
        "item_word": item_word,
    }
