import re
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tierlake.llm import queries, queries_sql
from tierlake.sources.tables import table_path


def run_reference_sql(sql, tables_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        path = table_path(tables_dir, name)
        connection.read_parquet(
            f"{path}/*.parquet" if Path(path).is_dir() else path
        ).create_view(name)
    return connection.sql(sql)


def join_with_input(result, tables_dir, table_name="documents"):
    input_df = queries.read_corpus_table(
        result.sparkSession, tables_dir, table_name
    ).withColumnRenamed("text", "original")
    return result.join(input_df, "doc_id")


def share(df, condition):
    return df.agg(F.avg(F.expr(condition).cast("int"))).first()[0]


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
    ],
    ids=["contamination", "duplicates"],
)
def test_query_matches_reference_sql(spark, tables, query, sql):
    result = query(spark, tables)
    expected = run_reference_sql(sql, tables)
    assert result.columns == expected.columns
    assert_rows_equal(result, expected.fetchall())


def test_language_prediction_accuracy_on_held_out_documents(spark, tables):
    held_out_df = join_with_input(
        queries.language_predictions(spark, tables), tables
    ).where("held_out")
    assert (
        share(held_out_df, "lang_pred = lang") > 0.98
        and share(held_out_df, "rejected") < 0.04
    )


def test_quality_prediction_accuracy_on_held_out_documents(spark, tables):
    held_out_df = join_with_input(
        queries.quality_scores(spark, tables), tables, "labels"
    ).where("held_out")
    assert (
        share(held_out_df, "predicted = quality") > 0.95
        and share(held_out_df.where("quality = 0"), "predicted = 0") > 0.8
    )


def test_replaces_all_emails_cards_ips_and_phone_numbers(spark, tables):
    pattern = re.compile(
        r"\w[\w.]*@[\w.]*\w|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+|\(\d{3}\) \d{3}-\d{4}"
    )
    rows = join_with_input(
        queries.personal_data_surrogates(spark, tables), tables
    ).collect()
    originals = {value for row in rows for value in pattern.findall(row.original)}
    surrogates = {value for row in rows for value in pattern.findall(row.text)}
    assert len(originals) == len(surrogates) > 20 and not originals & surrogates
    assert all(
        row.text == row.original for row in rows if not pattern.search(row.original)
    )
