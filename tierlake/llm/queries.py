"""Predefined queries that run each operator with its recommended settings over the full corpus in a directory."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.llm.decontamination import contamination
from tierlake.llm.exact_dedup import MergeSettings, find_duplicate_groups
from tierlake.llm.language_id import identify_language, train_identifier
from tierlake.llm.line_dedup import remove_repeated_chunks
from tierlake.llm.mixing import MixSettings, allocate, assign_cyclic_weights
from tierlake.llm.pii import replace_personal_data
from tierlake.llm.quality import score_quality, train_rule_ensemble
from tierlake.llm.simhash import near_duplicate_groups
from tierlake.llm.substring_dedup import remove_repeated_passages
from tierlake.sources.spreading import repartition_small_input
from tierlake.sources.tables import table_path

log = logging.getLogger(__name__)

SURROGATE_KEY_SETTING = "spark.tierlake.surrogates.secret"

_DEMO_KEY = "for trial runs only"
_QUALITY_SCORE_THRESHOLD = 0.3


def read_corpus_table(
    spark: SparkSession, tables_dir: str, name: str = "documents"
) -> DataFrame:
    return repartition_small_input(spark.read.parquet(table_path(tables_dir, name)))


def build_default_recipe(docs: DataFrame) -> MixSettings:
    """Build mix settings with cyclic source weights 5, 2, 1, a 1.5x corpus budget and at most 2 copies per document."""
    return MixSettings(assign_cyclic_weights(docs, (5, 2, 1)), volume=1.5, max_copies=2)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize each document's benchmark overlap: matched word count, matched items and first match position."""
    report = contamination(
        read_corpus_table(spark, tables_dir),
        read_corpus_table(spark, tables_dir, "benchmark"),
    )
    item_ids = F.sort_array(F.array_compact(F.array_distinct("matches.item_id")))
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.n_words"), F.lit(0)).alias("longest_match"),
        F.array_min("matches.doc_word").alias("first_hit"),
    )


def personal_data_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates. Configure your own secret key before releasing the output."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None) or _DEMO_KEY
    if key == _DEMO_KEY:
        log.warning(
            "%s is not set, so anyone can test guesses against these surrogates",
            SURROGATE_KEY_SETTING,
        )
    pseudonymized = replace_personal_data(
        read_corpus_table(spark, tables_dir), key.encode()
    )
    return pseudonymized.selectExpr(
        "doc_id", "text", "size(surrogates) AS n_replaced", "surrogates.kind AS kinds"
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the default mix."""
    docs = read_corpus_table(spark, tables_dir)
    allocations = allocate(docs, build_default_recipe(docs))
    return allocations.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the latest document in each group as kept."""
    return find_duplicate_groups(
        read_corpus_table(spark, tables_dir), MergeSettings(keep_largest=True)
    )


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents and report their sources."""
    return remove_repeated_passages(read_corpus_table(spark, tables_dir)).selectExpr(
        "doc_id",
        "text",
        "size(passages) + n_repeats > 0 AS shares_passage",
        "size(passages) AS n_passages",
        "n_repeats",
        "sort_array(array_distinct(passages.source_id)) AS source_ids",
        "passages",
    )


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, tables_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third of the documents from training."""
    docs = read_corpus_table(spark, tables_dir)
    held_out = _in_fold(1, of=3)
    prediction = identify_language(
        F.col("text"), train_identifier(docs.where(~held_out))
    )
    return docs.select("doc_id", held_out, prediction.alias("found")).selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.score",
        "found.bits AS cross_entropy",
        "found.rejected",
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out one fifth of the labels from training."""
    docs = read_corpus_table(spark, tables_dir)
    held_out = _in_fold(0, of=5)
    ensemble = train_rule_ensemble(
        docs, read_corpus_table(spark, tables_dir, "labels").where(~held_out)
    )
    predicted = (
        (F.col("score") >= _QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted")
    )
    return score_quality(docs, ensemble).select("doc_id", held_out, "score", predicted)


def line_chunk_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove chunks of lines that already appeared earlier in the corpus."""
    deduplicated = remove_repeated_chunks(read_corpus_table(spark, tables_dir))
    return deduplicated.select("doc_id", "text", "n_chunks_removed", "n_lines_removed")


def _in_fold(fold: int, of: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % of)
        .eqNullSafe(fold)
        .alias("held_out")
    )
