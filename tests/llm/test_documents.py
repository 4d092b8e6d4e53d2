import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.llm.corpora import corpus, edge_case_rows
from tierlake.llm import documents
from tierlake.llm.documents import (
    join_findings,
    document_key,
    bloom_might_contain,
    filter_retained_documents,
)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, work):
    candidates_df = spark.range(200_000).where(
        bloom_might_contain(work.store(spark.range(0, 200_000, 20)), "id")
    )
    n_true_positives, n_false_positives = candidates_df.agg(
        F.expr("count_if(id % 20 = 0)"), F.expr("count_if(id % 20 > 0)")
    ).first()
    assert n_true_positives == 10_000 and n_false_positives < 3_000


@pytest.mark.parametrize(
    "filter_words", [0, 100], ids=["too many findings for a filter", "filtered"]
)
def test_findings_join_only_to_matching_rows(spark, work, monkeypatch, filter_words):
    monkeypatch.setattr(documents, "_MAX_FILTER_WORDS", filter_words)
    docs = corpus(spark, edge_case_rows()).withColumn(
        "tags", F.create_map("key", "row")
    )
    flagged_df = docs.where("doc_id IS NULL OR doc_id = 9007")
    findings_df = work.store(
        flagged_df.select(
            document_key(), F.isnotnull("doc_id").alias("kept")
        ).distinct()
    )
    expected = [
        (doc_id, {None: False, 9007: True}.get(doc_id))
        for doc_id, _ in edge_case_rows()
    ]
    assert_rows_equal(
        join_findings(docs, findings_df).select("row.doc_id", "kept"), expected
    )
    assert_rows_equal(
        filter_retained_documents(docs, findings_df).select("doc_id", "text"),
        {row for row in edge_case_rows() if row[0] is not None},
    )
