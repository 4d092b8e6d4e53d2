import logging
from dataclasses import replace
from datetime import date, datetime, timezone
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.building import (
    list_parquet_files,
    list_subdirectories,
    stopped_at,
    table,
    write_file,
)
from tests.comparing import assert_rows_equal, connect, rows_of
from tierlake import Lake
from tierlake.jobs import loads
from tierlake.jobs.profiles import profile_partition
from tierlake.plans.deliveries import multi_year_backfill
from tierlake.plans.inputs_sql import DELIVERY_RECORDS
from tierlake.plans.loads import load_audit
from tierlake.sources.parquet import read_parquet, read_partition, write_parquet
from tierlake.sources.rewrite import read_for_rewrite

FLIGHTS = [
    "FL_DATE,CARRIER,FL_NUM,ORIGIN,DEP_DELAY",
    "2018-01-01,AA,101,ABR,-5.0",
    "2018-01-01,BB,202,ATL,12.0",
    "2018-01-02,AA,101,ABR,25.0",
    "2018-01-03,AA,103,ABR,",
    "2018-01-04,BB,206,,7.0",
]


@pytest.fixture
def delivered(lake) -> Lake:
    write_file(f"{lake.path('raw', 'flights', 2018)}/january.csv", *FLIGHTS)
    return lake


def test_csv_to_partition_profile_end_to_end(spark, delivered, caplog, capsys):
    audit_records = []
    with caplog.at_level(logging.INFO, "tierlake"):
        loads.refresh(
            spark,
            delivered,
            "flights",
            ["ORIGIN"],
            2018,
            on_finished=audit_records.append,
        )
    assert [(record.stage, record.rows_written) for record in audit_records] == [
        ("raw_to_silver", 5),
        ("silver_to_gold", 5),
    ]
    assert (
        caplog.text.count("FL_DATE: date")
        == caplog.text.count("started at")
        == caplog.text.count("ended at")
        == 2
    )
    gold_path = delivered.path("gold", "flights")
    assert list_subdirectories(gold_path) == {
        "ORIGIN=ABR",
        "ORIGIN=ATL",
        "ORIGIN=__HIVE_DEFAULT_PARTITION__",
    }
    assert_rows_equal(
        profile_partition(spark, delivered, "flights", {"ORIGIN": "ABR"}),
        [
            ("CARRIER", 3, None, None, None, None, "AA", "AA"),
            ("FL_NUM", 3, 305 / 3, (4 / 3) ** 0.5, 101.0, 103.0, None, None),
            ("DEP_DELAY", 2, 10.0, 450**0.5, -5.0, 25.0, None, None),
        ],
    )
    assert "2018-01-03" in capsys.readouterr().out
    assert ("count", "3", "3", "2") in rows_of(
        read_partition(spark, gold_path, {"ORIGIN": "ABR"}).describe()
    )


def test_reloading_year_overwrites_only_that_year(spark, delivered):
    write_file(delivered.path("raw", "2017.csv"), FLIGHTS[0], "2017-12-31,CC,1,ORD,0.5")
    loads.raw_to_silver(spark, delivered, "flights", 2017, source="2017.csv")
    files_2017 = list_parquet_files(delivered.path("silver", "flights", 2017))
    for _ in range(2):
        loads.raw_to_silver(spark, delivered, "flights", 2018)
    assert list_parquet_files(delivered.path("silver", "flights", 2017)) == files_2017
    assert_rows_equal(
        read_parquet(spark, delivered.path("silver", "flights"))
        .groupBy("load_year")
        .count(),
        [(2017, 1), (2018, 5)],
    )


@pytest.mark.parametrize("year_folder", ["load_year={year}", "{year}"])
def test_years_with_schema_drift_load_to_gold_without_data_loss(
    spark, lake, tables, year_folder
):
    lake = replace(lake, year_folder=year_folder)
    sql = "SELECT load_year, file_id, list(line ORDER BY line_no) FROM flight_lines GROUP BY ALL"
    for year, file_id, lines in connect(tables).sql(sql).fetchall():
        write_file(f"{lake.path('raw', 'flights', year)}/{file_id}.csv", *lines)
    for year in (2017, 2018, 2019):
        loads.raw_to_silver(spark, lake, "flights", year)
    loads.silver_to_gold(spark, lake, "flights", ["ORIGIN"])
    compared_cols = ["load_year", "origin", "dest", "tail_num", "remark", "gate"]
    expected = rows_of(multi_year_backfill(spark, tables).select(compared_cols))
    for zone in ("silver", "gold"):
        assert_rows_equal(
            read_parquet(spark, lake.path(zone, "flights")).select(compared_cols),
            expected,
        )
    silver_df = read_for_rewrite(spark, lake.path("silver", "flights"))
    assert_rows_equal(silver_df, read_parquet(spark, lake.path("gold", "flights")))


def test_gold_is_unchanged_when_yearly_schemas_are_incompatible(spark, delivered):
    loads.refresh(spark, delivered, "flights", ["ORIGIN"], 2018)
    files_before = list_parquet_files(delivered.gold)
    write_parquet(
        table(spark, "FL_NUM array<int>", [([1],)]),
        delivered.path("silver", "flights", 2019),
    )
    with pytest.raises(TypeError, match="FL_NUM"):
        loads.silver_to_gold(spark, delivered, "flights", ["ORIGIN"])
    assert list_parquet_files(delivered.gold) == files_before


def test_gold_is_unchanged_when_silver_stage_fails(spark, delivered):
    loads.refresh(spark, delivered, "flights", ["ORIGIN"], 2018)
    files_before = list_parquet_files(delivered.gold)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        loads.refresh(spark, delivered, "flights", ["ORIGIN"], 2019)
    assert list_parquet_files(delivered.gold) == files_before


def test_refresh_can_be_rerun_after_crash_between_stages(spark, delivered):
    with stopped_at(loads, "write_parquet", call=2):
        loads.refresh(spark, delivered, "flights", ["ORIGIN"], 2018)
    loads.refresh(spark, delivered, "flights", ["ORIGIN"], 2018)
    assert read_parquet(spark, delivered.path("gold", "flights")).count() == 5


def test_numeric_string_partition_values_stay_distinct(spark, lake):
    write_file(
        f"{lake.path('raw', 'flights')}/all.csv",
        "FL_DATE,ORIGIN",
        "2018-01-01,007",
        "2018-01-02,7",
    )
    loads.refresh(spark, lake, "flights", ["origin"])
    assert_rows_equal(
        read_parquet(spark, lake.path("gold", "flights")),
        [(date(2018, 1, 1), "007"), (date(2018, 1, 2), "7")],
    )
    assert (
        read_partition(spark, lake.path("gold", "flights"), {"origin": "007"}).count()
        == 1
    )


def test_load_rejects_overlapping_input_and_output_paths(spark, tmp_path):
    source_path = write_file(tmp_path / "flights" / "january.csv", *FLIGHTS)
    overlapping_lake = Lake(str(tmp_path), f"file://{tmp_path}", str(tmp_path / "gold"))
    with pytest.raises(ValueError, match="overlaps"):
        loads.raw_to_silver(
            spark, overlapping_lake, "flights", source="flights/january.csv"
        )
    assert Path(source_path).exists()


def test_land_to_raw_writes_typed_values_without_header_and_never_overwrites(
    spark, lake, tmp_path, capsys
):
    export_path = write_file(
        tmp_path / "export.csv", "desk,amount.paid,ref,REF,", "007,1.5e3, x ,TRUE,"
    )
    assert loads.land_to_raw(spark, lake, export_path, "claims").rows_written == 1
    assert "amount.paid" in capsys.readouterr().out
    with pytest.raises(FileExistsError):
        loads.land_to_raw(spark, lake, export_path, "claims")
    assert [
        part_file.read_text()
        for part_file in Path(lake.path("raw", "claims")).glob("*.csv")
    ] == ["7,1500.0,x,true,\n"]


@pytest.mark.parametrize("inputs", ["awkward_tables", "empty_tables"])
def test_load_audit_records_row_count_and_timing_per_stage(spark, request, inputs):
    tables_dir = request.getfixturevalue(inputs)
    test_started_at = datetime.now(timezone.utc).replace(tzinfo=None)
    audit_rows = rows_of(load_audit(spark, tables_dir))
    expected_sql = f"""SELECT 'raw_to_silver', count(*) FROM {DELIVERY_RECORDS}
                   UNION ALL SELECT 'silver_to_gold', count(*) FROM flights WHERE load_year = 2018"""
    assert_rows_equal(
        [row[:2] for row in audit_rows],
        connect(tables_dir).sql(expected_sql).fetchall(),
    )
    for _, _, started_at, ended_at, elapsed in audit_rows:
        assert test_started_at <= started_at <= ended_at
        assert elapsed == pytest.approx((ended_at - started_at).total_seconds())
