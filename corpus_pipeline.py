"""Build a training data mix from raw documents in five stages.

    python corpus_pipeline.py TABLES_DIR OUTPUT

``TABLES_DIR`` must contain ``documents.parquet`` and ``benchmark.parquet``. Each stage's full output is materialized
in the shared scratch directory and read back as the input to the next stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake import build_session
from tierlake.llm.decontamination import remove_contaminated
from tierlake.llm.language_id import remove_unidentified, train_identifier
from tierlake.llm.line_dedup import remove_repeated_chunks
from tierlake.llm.mixing import mix
from tierlake.llm.queries import read_corpus_table, build_default_recipe
from tierlake.llm.simhash import remove_near_duplicates
from tierlake.sources.workspace import ScratchDir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's labelled languages."""
    return remove_unidentified(docs, train_identifier(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove chunks of lines that appear earlier in the corpus and recompute ``n_chars``."""
    nested_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("rest")
    )
    updated_columns = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    columns = (
        updated_columns.get(name.lower(), F.col("rest")[name]).alias(name)
        for name in docs.columns
    )
    return remove_repeated_chunks(nested_df).select(*columns)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near duplicates."""
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text."""
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share; ``copy`` numbers each document's copies."""
    return mix(docs, build_default_recipe(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix for ``sf_dir``. Each stage's output is deleted once the next stage's is written."""
    docs = read_corpus_table(spark, sf_dir)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = ScratchDir(spark, name)
        docs = stage_dir.store(stage(spark, docs, sf_dir))
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument("tables_dir")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables_dir).write.parquet(
        arguments.output
    )
