"""Check the physical plan properties that let queries scale to large and skewed data."""

import re

import pytest

from tests.building import get_physical_plan
from tierlake.plans import deliveries, inputs, profiles, reports
from tierlake.schemas import FLIGHT_REPORT_SCHEMA
from tierlake.sources.lines import parse_typed_records

READ_ONLY_QUERIES = [
    deliveries.delivery_diff,
    deliveries.header_drift_report,
    deliveries.raw_cell_type_census,
    deliveries.raw_file_report,
    profiles.column_completeness,
    profiles.column_correlations,
    profiles.column_histograms,
    profiles.coverage_gaps,
    profiles.describe_columns,
    profiles.frequent_values,
    profiles.partition_key_skew,
    profiles.year_drift,
    reports.aircraft_delay_chains,
    reports.approx_frequent_routes,
    reports.carrier_monthly_ranking,
    reports.delay_cause_rollup,
    reports.origin_rolling_delay,
    reports.route_delay_percentiles,
    reports.taxi_queue_peaks,
    reports.worst_delays_per_origin,
]


@pytest.mark.parametrize("query", READ_ONLY_QUERIES)
def test_plan_aggregates_before_first_shuffle_and_avoids_python_udfs(
    spark, small_tables, query
):
    plan = get_physical_plan(query(spark, small_tables))
    assert not re.search("Cartesian|NestedLoop|Python|InPandas", plan)
    for stage in plan.split("Exchange hashpartitioning")[1:]:
        assert "FileScan" not in stage or "partial_" in stage or "functions=[]" in stage


@pytest.mark.parametrize(
    "query",
    [
        profiles.frequent_values,
        profiles.sample_per_partition,
        reports.worst_delays_per_origin,
    ],
)
def test_top_n_queries_use_partial_window_group_limit(spark, small_tables, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(query(spark, small_tables))
    )


@pytest.mark.parametrize(
    "query, columns",
    [
        (profiles.approx_row_count, ""),
        (profiles.coverage_gaps, "fl_date:date,origin:string"),
        (reports.route_delay_percentiles, "origin:string,dest:string,arr_delay:int"),
    ],
)
def test_scan_prunes_unused_columns(spark, small_tables, query, columns):
    assert f"ReadSchema: struct<{columns}>" in get_physical_plan(
        query(spark, small_tables)
    )


def test_csv_is_parsed_once_without_shuffle_and_year_filter_is_pushed_down(
    spark, small_tables
):
    records = parse_typed_records(
        inputs.read_delivery_lines(spark, small_tables), FLIGHT_REPORT_SCHEMA
    )
    plan = get_physical_plan(records.where("flight_id > 0 AND origin != dest"))
    assert (
        plan.count("from_csv") == 1
        and "Exchange" not in plan
        and "EqualTo(load_year,2018)" in plan
    )
