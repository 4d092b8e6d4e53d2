import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import assert_preserves_other_columns, corpus, edge_case_rows
from tierlake.llm.decontamination import contamination
from tierlake.llm.queries import read_corpus_table
from tierlake.llm.simhash import near_duplicate_groups

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_output_has_no_near_duplicates_or_benchmark_contamination(spark, tables):
    mixed_df = corpus_pipeline.run(spark, tables)
    docs = mixed_df.where("copy = 1")
    assert 700 < docs.count() < 930 and mixed_df.agg(F.max("copy")).first()[0] == 2
    assert docs.where("n_chars != length(text)").isEmpty()
    assert near_duplicate_groups(docs).where("doc_id != component_id").isEmpty()
    assert (
        contamination(docs, read_corpus_table(spark, tables, "benchmark"))
        .where("n_hit > 0")
        .isEmpty()
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_preserves_schema_on_edge_case_and_empty_input(
    spark, small_tables, stage, rows
):
    labelled_rows = [
        (*row, ["en", None][n % 2], ["web", None, ""][n % 3], None)
        for n, row in enumerate(rows)
    ]
    docs = corpus(spark, labelled_rows, COLUMNS)
    result = stage(spark, docs, small_tables)
    assert result.drop("copy").dtypes == docs.drop(
        "copy"
    ).dtypes and result.isEmpty() == (not rows)
    assert_preserves_other_columns(result, "copy")
