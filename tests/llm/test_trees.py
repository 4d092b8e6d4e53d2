from tests.comparing import rows_of
from tierlake.llm.trees import bounded_sample


def test_sample_size_and_order_are_independent_of_partitioning_and_duplicates(spark):
    unique_df = spark.range(20_000, numPartitions=1)
    duplicated_df = spark.range(40_000, numPartitions=7).selectExpr("id div 2 AS id")
    sample = rows_of(bounded_sample(unique_df, 1_000))
    assert (
        len(set(sample)) == 1_000
        and rows_of(bounded_sample(duplicated_df, 1_000)) == sample
    )
    assert bounded_sample(duplicated_df, 25_000).count() == 20_000
