"""Remove passages that are exact or near duplicates of a passage in an earlier document.

Compact windows group all spans of a text by min-hash. Each window is matched with the earliest window in the corpus
that has the same min-hash, so the number of pairs is linear rather than quadratic in the number of copies. An
interval join finds the regions where two documents agree under enough hash functions, and only the excerpts of those
regions are joined and verified.

When three or more windows share a min-hash, the earliest may belong to a different passage, so matches among the
others can be missed. A second pass matches every potentially affected span by the hash of all its words, which
guarantees that no run of ``min_words`` words remains in two documents. Spans that are still unresolved are then looked
up among all such spans by their rarest shingles, until each is removed or has been compared with every earlier
near-duplicate candidate.

Words are split on ASCII whitespace, with A-Z lowercased. Documents are ordered by id, nulls last.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tierlake.llm.arrays import batched_udf
from tierlake.llm.compact_windows import (
    PASSAGES_TYPE,
    REGIONS_TYPE,
    WINDOW_FIELDS,
    PassageSettings,
    compact_windows,
    matched_regions,
    verbatim_windows,
    verified_passages,
)
from tierlake.llm.documents import (
    join_findings,
    document_key,
    doc_id_from_key,
    bloom_join,
    bloom_might_contain,
    compact_document_key,
    unpack_rows,
)
from tierlake.llm.expressions import let, prefix_scan
from tierlake.llm.occurrences import summarize_repeated_hashes
from tierlake.llm.rare_shingles import (
    PROBES_TYPE,
    SHARED_SHINGLES_SCHEMA,
    SHINGLE_FIELDS,
    probing_windows,
    shared_shingles,
    shingle_windows,
)
from tierlake.llm.source_search import (
    AREAS,
    SURROUNDINGS,
    find_additional_passages,
    probed_areas,
    surroundings,
)
from tierlake.sources.workspace import ScratchDir, scratch, short_lived_shuffles

_MATCHES_AT_ONCE = 100_000
# Approximate amount of text per shard when counting hashes.
_SHARD_BYTES = 3 << 20
# Each near-duplicate search round samples this many times more sources per shingle, until all are covered.
_WIDENING = 32
_SEEKERS_PER_BUCKET = 256
# Approximate amounts of a bucket's excerpt and source text compared in one task.
_TILE_EXCERPT_BYTES = 2 << 20
_TILE_SOURCE_BYTES = 3 << 20
_SPANS = "begin int, end int, source_begin int, source_end int"


def repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return one row per passage that is an exact or near duplicate of one in an earlier document.

    Each row has ``doc_id``, ``begin`` and ``end`` (UTF-8 byte offsets), ``source_id``, ``source_begin``,
    ``source_end`` and the exact ``similarity``. Passages may overlap. Null, empty and too-short texts have no
    passages, and repeats within a document are ignored. Rows with the same id and text count as one document.
    """
    doc_passages = _find_passages_by_document(
        docs, compact_document_key(docs), settings
    )
    return doc_passages.select(
        doc_id_from_key(doc_passages, "key").alias("doc_id"), F.inline("passages")
    )


def remove_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return every row with its ``passages`` (see :func:`repeated_passages`) listed and removed from ``text``.

    ``n_repeats`` counts the passages in later documents that have this document as their source. Whitespace around a
    passage is preserved. A fully duplicated document becomes empty, and null text stays null.
    """
    text = F.col("row.text")
    passages = F.col("passages")

    def get_retained_segments(data: Column) -> Column:
        starts = F.array_prepend(
            prefix_scan(passages.end, lambda a, b: F.greatest(a, b)), 0
        )
        stops = F.array_append(passages.begin, F.length(data))
        return F.zip_with(
            starts,
            stops,
            lambda start, stop: data.substr(start + 1, stop - start).cast("string"),
        )

    deduped_text = F.when(passages.isNull(), text).otherwise(
        F.array_join(let(text.cast("binary"), get_retained_segments), "")
    )
    key = compact_document_key(docs)
    rows = join_findings(docs, _find_passages_by_document(docs, key, settings), key)
    return unpack_rows(
        rows,
        text=deduped_text,
        passages=F.coalesce(passages, F.array()),
        n_repeats=F.zeroifnull("n_repeats"),
    )


def _find_passages_by_document(
    docs: DataFrame, key: Column, settings: PassageSettings
) -> DataFrame:
    # A deterministic value in [0, 1) that controls how early a document is sampled as a near-duplicate source.
    sampling_value = F.pmod(F.xxhash64(document_key()), F.lit(2**30)) / 2**30
    keyed_docs = docs.select(
        key, F.col("text").cast("binary").alias("text"), sampling_value.alias("lot")
    )
    texts = keyed_docs.drop("lot")
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n_shards = max(
        docs.sparkSession.sparkContext.defaultParallelism, n_bytes // _SHARD_BYTES
    )
    with short_lived_shuffles(docs.sparkSession), scratch(
        docs.sparkSession, "compact-windows", compact=True
    ) as work_dir:
        matched = _match_windows(
            texts,
            partial(compact_windows, settings=settings),
            n_shards,
            work_dir,
            settings,
        )
        passages = _verified(matched, texts, work_dir, settings)
        ambiguous_matches = work_dir.store(
            _join_resolved_passages(
                matched.where(F.size("regions") > 0).drop("candidates"), passages
            )
        )
        candidate_docs = work_dir.store(bloom_join(keyed_docs, ambiguous_matches))

        passages = passages.union(
            _find_missed_exact_duplicates(candidate_docs, n_shards, work_dir, settings)
        )
        passages = _add_missed_near_duplicates(
            candidate_docs, passages, n_shards, work_dir, settings
        )
        passages_and_sources = passages.drop("source").union(
            passages.select("source", F.lit(None))
        )
        sorted_passages = F.sort_array(F.collect_set("passage"))
        n_repeats = F.count_if(F.isnull("passage"))
        doc_passages = passages_and_sources.groupBy("key").agg(
            sorted_passages.alias("passages"), n_repeats.alias("n_repeats")
        )
        return ScratchDir(docs.sparkSession, "passages").store(doc_passages)


def _match_windows(
    documents: DataFrame,
    window_fn: Callable,
    n_shards: int,
    work_dir: ScratchDir,
    settings: PassageSettings,
) -> DataFrame:
    """Match the windows from ``window_fn`` across all documents and return each one's :func:`matched_regions`."""
    key_type = dict(documents.dtypes)["key"]
    summary_fn = partial(matched_regions, settings=settings)
    schema = f"candidates array<struct<source {key_type}, {_SPANS}>>, regions {REGIONS_TYPE}, hidden {REGIONS_TYPE}"
    return summarize_repeated_hashes(
        documents, window_fn, WINDOW_FIELDS, summary_fn, schema, n_shards, work_dir
    )


def _verified(
    matched: DataFrame,
    texts: DataFrame,
    work_dir: ScratchDir,
    settings: PassageSettings,
) -> DataFrame:
    """Verify the regions where enough hashes agree, returning ``key``, ``source`` and ``passage`` rows."""
    regions = work_dir.store(matched.select("key", F.inline("candidates")))

    def slice_text(begin: str, end: str) -> Column:
        return F.col("text").substr(F.col(begin) + 1, F.col(end) - F.col(begin))

    sources = bloom_join(texts.withColumnRenamed("key", "source"), regions, "source")
    sources = sources.withColumn(
        "original", slice_text("source_begin", "source_end")
    ).drop("text")
    pairs = (
        texts.where(bloom_might_contain(regions, "key"))
        .join(sources, "key")
        .withColumn("source_id", doc_id_from_key(sources, "source"))
    )
    verified = batched_udf(
        partial(verified_passages, settings=settings), PASSAGES_TYPE
    )(slice_text("begin", "end"), "original")
    passage = F.expr(
        "struct(begin + alike.begin AS begin, begin + alike.end AS end, source_id,"
        " source_begin + alike.source_begin AS source_begin, source_begin + alike.source_end AS source_end,"
        " alike.similarity AS similarity)"
    )
    return work_dir.store(
        pairs.withColumn("alike", F.explode(verified)).select(
            "key", "source", passage.alias("passage")
        )
    )


def _find_missed_exact_duplicates(
    candidate_docs: DataFrame,
    n_shards: int,
    work_dir: ScratchDir,
    settings: PassageSettings,
) -> DataFrame:
    """Find exact duplicates among the unresolved ``hidden`` spans, which the first pass may have missed."""
    exact_settings = replace(settings, n_hashes=1, min_agreeing=1)
    spans = candidate_docs.where(F.size("hidden") > 0).select(
        "key", "text", "hidden", "settled"
    )
    matched = _match_windows(
        spans,
        partial(verbatim_windows, settings=exact_settings),
        n_shards,
        work_dir,
        exact_settings,
    )
    return _verified(
        matched, candidate_docs.select("key", "text"), work_dir, exact_settings
    )


def _add_missed_near_duplicates(
    candidate_docs: DataFrame,
    passages: DataFrame,
    n_shards: int,
    work_dir: ScratchDir,
    settings: PassageSettings,
) -> DataFrame:
    """Return ``passages`` plus the near duplicates missed because a window earlier than their source matched.

    If two spans agree under a hash function but were not matched, three or more windows share that min-hash. The
    search starts with a small sample of sources per shingle, so a large cluster of near duplicates is resolved without
    an all-pairs comparison. A document leaves the search only when it has no probes left or has been compared with
    all sources.
    """
    window_fn = partial(shingle_windows, settings=settings)
    summary_fn = partial(shared_shingles, settings=settings)
    spans = candidate_docs.select("key", "text", "regions", "settled")
    shingles = summarize_repeated_hashes(
        spans,
        window_fn,
        SHINGLE_FIELDS,
        summary_fn,
        SHARED_SHINGLES_SCHEMA,
        n_shards,
        work_dir,
    )
    known_shingles = work_dir.store(
        shingles.select("key", "known").where(F.size("known") > 0)
    )
    probes = batched_udf(partial(probing_windows, settings=settings), PROBES_TYPE)(
        "text", "regions", "settled", "known"
    )

    pending = bloom_join(
        candidate_docs.select("key", "text", "regions"), known_shingles
    )
    n_sources = _WIDENING
    max_frequency = F.array_max("windows.n")
    while True:
        probe_docs = _join_resolved_passages(pending, passages).withColumn(
            "windows", F.explode(F.array(probes))
        )
        probe_docs, n_needed = work_dir.store_measured(
            probe_docs.where(F.size("windows") > 0), F.max(max_frequency)
        )
        if not n_needed:
            return passages
        passages = passages.union(
            _search_additional_passages(
                probe_docs, shingles, candidate_docs, n_sources, work_dir, settings
            )
        )
        if n_needed <= n_sources:
            return passages
        pending = probe_docs.where(max_frequency > n_sources).select(*pending.columns)
        n_sources *= _WIDENING


def _search_additional_passages(
    probe_docs: DataFrame,
    shingles: DataFrame,
    candidate_docs: DataFrame,
    n_sources: int,
    work_dir: ScratchDir,
    settings: PassageSettings,
) -> DataFrame:
    """Find passages that no resolved passage contains, each with its earliest sampled source.

    About ``n_sources`` sources are sampled per probe. Excerpts and sources are co-located in buckets keyed on the
    probe's ``home``, so variants of the same text are shuffled to a few buckets rather than once per pair.
    """
    spark = probe_docs.sparkSession
    n_buckets = max(
        spark.sparkContext.defaultParallelism, probe_docs.count() // _SEEKERS_PER_BUCKET
    )
    begin, end = F.col("begin"), F.col("end")
    areas = probe_docs.select(
        "*", F.inline(batched_udf(probed_areas, AREAS, _MATCHES_AT_ONCE)("windows"))
    ).select(
        "key",
        "begin",
        "probes",
        F.col("text").substr(begin + 1, end - begin).alias("excerpt"),
        F.filter("settled", lambda span: (span.begin < end) & (begin < span.end)).alias(
            "settled"
        ),
        F.explode(
            F.array_distinct(
                F.transform(
                    "probes.home", lambda bucket_key: F.pmod(bucket_key, n_buckets)
                )
            )
        ).alias("bucket"),
    )
    with scratch(spark, "tiles", compact=True) as tile_dir:
        probes = probe_docs.select("key", F.inline("windows")).withColumn(
            "bucket", F.pmod("home", n_buckets)
        )
        probes = tile_dir.store(
            probes.groupBy("minhash", "n", "bucket").agg(F.max("key").alias("latest"))
        )
        sources, areas = _select_candidate_sources(
            probes, shingles, candidate_docs, n_sources, tile_dir, settings
        ), tile_dir.store(areas)

        rows = areas.groupBy("bucket").agg(
            F.ceil(F.sum(F.length("excerpt")) / _TILE_EXCERPT_BYTES).alias("n_row")
        )
        columns = sources.groupBy("bucket").agg(
            F.ceil(F.sum("n_bytes") / _TILE_SOURCE_BYTES).alias("n_column")
        )
        grids = tile_dir.store(rows.join(columns, "bucket"))
        tiles = _group_by_tile(areas, grids, "key", "row", "column").cogroup(
            _group_by_tile(sources, grids, "source", "column", "row")
        )

        def compare(areas, sources):
            return find_additional_passages(
                areas, sources, n_sources, n_buckets, settings
            )

        key_type = dict(probe_docs.dtypes)["key"]
        matches = tiles.applyInArrow(
            compare, f"key {key_type}, source {key_type}, {_SPANS}, similarity double"
        )
        source_id = doc_id_from_key(matches, "source").alias("source_id")
        passage = F.struct(
            "begin", "end", source_id, "source_begin", "source_end", "similarity"
        ).alias("passage")
        earliest = matches.groupBy("key", "begin", "end").agg(
            F.min(F.struct("source", passage)).alias("earliest")
        )
        return work_dir.store(earliest.select("key", "earliest.*"))


def _select_candidate_sources(
    probes: DataFrame,
    shingles: DataFrame,
    candidate_docs: DataFrame,
    n_sources: int,
    work_dir: ScratchDir,
    settings: PassageSettings,
) -> DataFrame:
    """Return one row per sampled ``source`` and bucket, with the :func:`surroundings` of its probed shingles."""
    postings = bloom_join(
        shingles.select("key", F.inline("shared")), probes, "minhash"
    ).where("key < latest")
    sampled = postings.join(
        candidate_docs.select("key", "lot").distinct(), "key"
    ).where(F.col("lot") * F.col("n") < n_sources)
    shingle_ranges = F.collect_list(F.struct("place", "reach"))
    buckets = F.collect_set("bucket")
    sampled = work_dir.store(
        sampled.groupBy("key").agg(
            shingle_ranges.alias("held"), buckets.alias("buckets")
        )
    )
    context = batched_udf(partial(surroundings, settings=settings), SURROUNDINGS)(
        "text", "regions", "held"
    )
    sources = bloom_join(candidate_docs, sampled).select(
        F.col("key").alias("source"), "lot", "buckets", context.alias("needed")
    )
    return work_dir.store(sources).select(
        "source", "lot", "needed.*", F.explode("buckets").alias("bucket")
    )


def _group_by_tile(
    df: DataFrame, grids: DataFrame, key: str, hash_axis: str, replicate_axis: str
) -> GroupedData:
    """Group each bucket's documents by tile, hashing along ``hash_axis`` and replicating along ``replicate_axis``."""
    partition = F.pmod(F.xxhash64(key), f"n_{hash_axis}")
    replicas = F.explode(F.sequence(F.lit(0), F.col(f"n_{replicate_axis}") - 1))
    tiled = (
        df.join(F.broadcast(grids), "bucket")
        .withColumn(hash_axis, partition)
        .withColumn(replicate_axis, replicas)
    )
    return tiled.drop("n_row", "n_column").groupBy("bucket", "row", "column")


def _join_resolved_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    return documents.join(
        passages.groupBy("key").agg(F.collect_list("passage").alias("settled")),
        "key",
        "left",
    )
