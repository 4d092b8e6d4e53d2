"""Samples and sketches are approximate, so these tests compare them to exact results within error bounds."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.building import records, table
from tests.comparing import assert_rows_equal, connect, rows_of
from tierlake.operators import inspection, sampling
from tierlake.operators.sketches import distinct_sketches, estimate_distinct
from tierlake.plans import profiles
from tierlake.plans.inputs_sql import GOLD
from tierlake.schemas import FLIGHTS_SCHEMA

ORIGIN = FLIGHTS_SCHEMA.names.index("origin")


@pytest.fixture(params=["tables", "awkward_tables", "empty_tables"])
def any_tables(request) -> str:
    return request.getfixturevalue(request.param)


def _query_exact_rows(tables_dir: str, sql: str) -> list[tuple]:
    return connect(tables_dir).sql(sql).fetchall()


def _is_within_sampling_error(n_sampled: int, expected: float) -> bool:
    return abs(n_sampled - expected) <= 5 * math.sqrt(expected) + 5


def _is_multiset_subset(sample: list[tuple], rows: list[tuple]) -> bool:
    return Counter(map(repr, sample)) <= Counter(map(repr, rows))


def test_bernoulli_sample_returns_about_one_percent_of_rows_unchanged(
    spark, any_tables
):
    sample = rows_of(profiles.bernoulli_sample(spark, any_tables))
    rows = _query_exact_rows(any_tables, "FROM flights")
    assert _is_multiset_subset(sample, rows) and _is_within_sampling_error(
        len(sample), len(rows) / 100
    )


def test_sampling_treats_duplicates_independently_and_is_reproducible_with_seed(spark):
    assert _is_within_sampling_error(
        sampling.sample_rows(spark.range(100_000).select(F.lit(None))).count(), 1000
    )
    assert_rows_equal(
        *[sampling.sample_rows(spark.range(5000), 0.1, seed=1) for _ in range(2)]
    )
    with pytest.raises(ValueError):
        sampling.sample_rows(spark.range(1), 0)


def test_keyed_sample_is_independent_of_partitioning(spark):
    samples = [
        sampling.sample_rows(spark.range(20_000, numPartitions=n), 0.1, key=["id"])
        for n in (1, 7)
    ]
    assert_rows_equal(*samples)
    assert _is_within_sampling_error(samples[0].count(), 2000)


@pytest.mark.parametrize(
    "query, rows",
    [
        (profiles.approx_row_count, "true"),
        (profiles.approx_partition_count, "origin = 'ABR'"),
    ],
)
def test_approx_row_counts_are_within_sampling_error(spark, any_tables, query, rows):
    [(n_sampled, n_estimated)] = rows_of(query(spark, any_tables))
    [(n_rows,)] = _query_exact_rows(
        any_tables, f"SELECT count(*) FROM flights WHERE {rows}"
    )
    assert (
        n_estimated == 100 * n_sampled
        and n_sampled <= n_rows
        and _is_within_sampling_error(n_sampled, n_rows / 100)
    )


def test_approx_partition_count_is_accurate_for_large_partition(spark, tmp_path):
    origins_df = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, "ABR").otherwise("ATL").alias("origin")
    )
    records(spark, []).unionByName(origins_df, allowMissingColumns=True).write.parquet(
        str(tmp_path / "flights.parquet")
    )
    assert profiles.approx_partition_count(
        spark, str(tmp_path)
    ).first().n_estimated == pytest.approx(100_000, rel=0.16)


def test_sample_per_partition_caps_each_partition_at_100_rows(spark, any_tables):
    sample = rows_of(profiles.sample_per_partition(spark, any_tables))
    rows = _query_exact_rows(any_tables, GOLD)
    assert _is_multiset_subset(sample, rows)
    sizes = Counter(row[ORIGIN] for row in rows)
    assert Counter(row[ORIGIN] for row in sample) == {
        origin: min(size, 100) for origin, size in sizes.items()
    }


@pytest.mark.parametrize("size", [1000, 2000])
def test_sample_per_group_is_uniform_across_skewed_partitions(spark, size):
    skewed_df = spark.range(9000, numPartitions=1).union(
        spark.range(9000, 10_000, numPartitions=5)
    )
    df = skewed_df.withColumn("group", F.lit("a"))
    sampled_ids = [
        row[0]
        for row in rows_of(sampling.sample_per_group(df, ["group"], size, seed=3))
    ]
    assert len(set(sampled_ids)) == len(sampled_ids) == size
    assert all(
        _is_within_sampling_error(count, size / 10)
        for count in Counter(n // 1000 for n in sampled_ids).values()
    )


def test_sampled_means_are_within_carrier_min_and_max(spark, tables):
    sql = """SELECT carrier, count(arr_delay), min(arr_delay), max(arr_delay)
             FROM flights WHERE carrier NOT NULL GROUP BY carrier"""
    exact_stats = {carrier: stats for carrier, *stats in _query_exact_rows(tables, sql)}
    estimates = rows_of(profiles.sampled_delay_estimate(spark, tables))
    expected = sum(n_rows for n_rows, *_ in exact_stats.values()) / 100
    assert len(estimates) > 5
    assert sum(row[1] for row in estimates) == pytest.approx(
        expected, abs=5 * math.sqrt(expected)
    )
    for carrier, n_sampled, mean, std_error in estimates:
        n_rows, min_delay, max_delay = exact_stats[carrier]
        assert (
            _is_within_sampling_error(n_sampled, n_rows / 100)
            and min_delay <= mean <= max_delay
        )
        assert (std_error is None) == (n_sampled == 1)


def test_estimated_mean_is_within_five_standard_errors_of_true_mean(spark):
    [(n_sampled, mean, std_error)] = rows_of(
        sampling.estimate_means(spark.range(200_001), [], "id", seed=5)
    )
    assert std_error == pytest.approx(200_000 / math.sqrt(12 * n_sampled), rel=0.1)
    assert abs(mean - 100_000) < 5 * std_error


def test_distinct_counts_per_origin_and_in_total(spark, any_tables):
    sql = f"""SELECT if(grouping(origin) = 1, 'total', 'origin'), origin, count(*), count(DISTINCT flight_id),
                     count(DISTINCT tail_num)
              FROM {GOLD} GROUP BY ROLLUP (origin)"""
    exact_counts = {row[:2]: row[2:] for row in _query_exact_rows(any_tables, sql)}
    estimates = rows_of(profiles.approx_distinct_counts(spark, any_tables))
    assert_rows_equal(
        [row[:3] for row in estimates],
        [(*key, counts[0]) for key, counts in exact_counts.items()],
    )
    for row in estimates:
        for estimate, exact in zip(row[3:], exact_counts[row[:2]][1:]):
            assert abs(estimate - exact) <= 0.05 * exact


def test_merged_sketches_count_shared_values_once(spark):
    df = spark.range(600_000).select(
        (F.col("id") % 7).alias("group"), (F.col("id") % 200_000).alias("value")
    )
    [(n_rows, estimate)] = rows_of(
        estimate_distinct(
            distinct_sketches(df, ["group"], ["value"]), [], {"n": "value"}
        )
    )
    assert n_rows == 600_000 and estimate == pytest.approx(200_000, rel=0.03)


def test_approx_quantiles_are_within_rank_error_bound(spark, any_tables):
    quantiles = rows_of(profiles.approx_column_quantiles(spark, any_tables))
    assert len({row[:2] for row in quantiles}) == len(quantiles) == 24
    for col_name, percentile, n_values, estimate in quantiles:
        values = [
            value
            for (value,) in _query_exact_rows(
                any_tables, f"SELECT {col_name} FROM flights WHERE {col_name} NOT NULL"
            )
        ]
        assert n_values == len(values) and estimate in (values or [None])
        assert (
            sum(value <= estimate for value in values)
            >= (percentile / 100 - 0.001) * n_values
        )
        assert (
            sum(value < estimate for value in values)
            <= (percentile / 100 + 0.001) * n_values
        )


def test_preview_returns_up_to_20_rows_and_truncates_long_strings(spark, any_tables):
    def truncate(value):
        return (
            f"{value[:17]}..." if isinstance(value, str) and len(value) > 20 else value
        )

    preview = rows_of(profiles.preview_rows(spark, any_tables))
    rows = _query_exact_rows(any_tables, "FROM flights")
    assert len(preview) == min(len(rows), 20) and _is_multiset_subset(
        preview, [tuple(map(truncate, row)) for row in rows]
    )


def test_ordered_preview_truncates_by_code_points(spark):
    df = table(
        spark, "n int, `a.b` string", [(3, "unseen"), (2, "😀" * 21), (1, "😀" * 20)]
    )
    assert_rows_equal(
        inspection.preview(df, rows=2, order_by=["n"]),
        [(1, "😀" * 20), (2, "😀" * 17 + "...")],
    )
