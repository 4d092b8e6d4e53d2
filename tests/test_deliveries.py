import pytest

from tests.building import (
    list_parquet_files,
    list_subdirectories,
    create_lines_df,
    stopped_at,
    table,
)
from tests.comparing import assert_rows_equal
from tierlake.jobs import deliveries
from tierlake.schemas import BIGINT, INT, TEXT, build_schema
from tierlake.sources import files, rewrite
from tierlake.sources.parquet import read_parquet, write_parquet

SCHEMA = build_schema(id=BIGINT, origin=TEXT, delay=INT)
HEADER = "ID,ORIGIN,DELAY"


def test_load_validated_routes_every_record_to_silver_or_quarantine(spark, lake):
    deliveries.load_validated(
        create_lines_df(spark, {9: [HEADER, "8,OLD,1", "9"]}), lake, "f", 2018, SCHEMA
    )
    lines_df = create_lines_df(
        spark,
        {
            1: [
                HEADER,
                '1,"A,B",',
                "",
                "2,ABR",
                "3,ABR,5,",
                "x,ABR,y",
                ",,y",
                ",,5",
                "4,,5",
            ]
        },
    )
    assert deliveries.load_validated(
        lines_df, lake, "f", 2018, SCHEMA, required=["origin", "id"]
    ) == (1, 6)
    assert_rows_equal(
        read_parquet(spark, lake.path("silver", "f", 2018)), [(1, "A,B", None)]
    )
    assert_rows_equal(
        read_parquet(spark, lake.quarantine("f", 2018)).drop("file_id"),
        [
            ("2,ABR", "too_few_cells", None),
            ("3,ABR,5,", "too_many_cells", None),
            ("x,ABR,y", "bad_value", "id"),
            (",,y", "bad_value", "delay"),
            (",,5", "missing_key", "id"),
            ("4,,5", "missing_key", "origin"),
        ],
    )


def test_resumed_backfill_loads_only_unfinished_years(spark, lake):
    lines_df = create_lines_df(spark, {1: ["ID,DELAY", "1,5"]}, 2017)
    lines_df = lines_df.union(
        create_lines_df(spark, {2: ["delay,x,origin,id", "6,?,ABR,2"]}, 2018)
    )
    with stopped_at(files, "mark_finished", call=2):
        deliveries.backfill_years(lines_df, lake, "f", SCHEMA)
    files_2017 = list_parquet_files(lake.path("silver", "f", 2017))
    assert deliveries.backfill_years(lines_df, lake, "f", SCHEMA) == [2018]
    assert deliveries.backfill_years(lines_df, lake, "f", SCHEMA) == []
    assert list_parquet_files(lake.path("silver", "f", 2017)) == files_2017
    assert_rows_equal(
        read_parquet(spark, lake.path("silver", "f")),
        [(1, None, 5, 2017), (2, "ABR", 6, 2018)],
    )


@pytest.mark.parametrize(
    "owner, step", [(deliveries, "write_parquet"), (files, "mark_finished")]
)
def test_no_file_is_loaded_twice_across_reruns_and_crashes(spark, lake, owner, step):
    first_file = [HEADER, "1,ABR,5", "1,ABR,5"]
    second_file = [HEADER, "2,ABR,6"]
    assert (
        deliveries.load_new_files(
            create_lines_df(spark, {1: first_file}), lake, "f", SCHEMA
        )
        == 1
    )
    incoming_df = create_lines_df(
        spark,
        {
            1: first_file,
            2: second_file,
            3: first_file,
            4: second_file,
            5: [*second_file, ""],
        },
    )
    with stopped_at(owner, step):
        deliveries.load_new_files(incoming_df, lake, "f", SCHEMA)
    assert deliveries.load_new_files(incoming_df, lake, "f", SCHEMA) == 4
    files_before = list_parquet_files(lake.silver)
    assert deliveries.load_new_files(incoming_df, lake, "f", SCHEMA) == 0
    assert list_parquet_files(lake.silver) == files_before
    assert_rows_equal(
        deliveries.read_ledger(spark, lake, "f").drop("digest"),
        [
            (1, "loaded", None, 2),
            (2, "loaded", None, 1),
            (3, "copy", 1, 0),
            (4, "copy", 2, 0),
            (5, "loaded", None, 1),
        ],
    )
    assert_rows_equal(
        read_parquet(spark, lake.path("silver", "f")).select("id", "file_id"),
        [(1, 1), (1, 1), (2, 2), (2, 5)],
    )


def test_upsert_moves_resent_flights_across_partitions_and_recovers_from_crash(
    spark, lake
):
    silver_path = lake.path("silver", "f")
    unchanged_rows = [
        (7, "OLD", 0, 2016),
        (None, "ABR", 3, 2018),
        (2, "ABR", 4, 2018),
        (2, "ABR", 4, 2018),
    ]
    existing_df = table(
        spark,
        "id bigint, origin string, delay int, load_year int",
        [*unchanged_rows, (1, "ABR", 1, 2017), (1, "ABR", 2, 2018)],
    )
    write_parquet(existing_df, silver_path, ["load_year"])
    files_2016 = list_parquet_files(lake.path("silver", "f", 2016))
    lines_df = create_lines_df(
        spark,
        {1: [HEADER, "3,NEW,8", "1,ABR,9", "1,ABR,10"], 2: [HEADER, "1,,", "?,ABR,1"]},
    )
    with stopped_at(rewrite, "_overwrite_with_nothing"):
        deliveries.upsert_delivery(lines_df, "may", lake, "f", 2018, SCHEMA, "id")
    deliveries.upsert_delivery(lines_df, "may", lake, "f", 2018, SCHEMA, "id")
    assert_rows_equal(
        read_parquet(spark, silver_path),
        [*unchanged_rows, (1, None, None, 2018), (3, "NEW", 8, 2018)],
    )
    assert "load_year=2017" not in list_subdirectories(silver_path)
    assert list_parquet_files(lake.path("silver", "f", 2016)) == files_2016

    deliveries.upsert_delivery(
        create_lines_df(spark, {3: [HEADER, ",ATL,"]}),
        "june",
        lake,
        "f",
        2018,
        SCHEMA,
        "id",
    )
    assert_rows_equal(
        read_parquet(spark, lake.quarantine("f_upserts")),
        [
            (2, 3, "?,ABR,1", "missing_key", "may"),
            (3, 2, ",ATL,", "missing_key", "june"),
        ],
    )


def test_load_latest_records_deduplicates_by_key_and_quarantines_incomplete_records(
    spark, lake
):
    lines_df = create_lines_df(
        spark, {1: ["1,A,9", "1,B,5", "2,A,", "3,,1"], 2: ["2,B,"]}
    )
    latest_df = deliveries.load_latest_records(
        lines_df,
        lake,
        "f",
        SCHEMA,
        ["id"],
        ["delay"],
        ["origin"],
        ["origin"],
        headed=False,
    )
    assert_rows_equal(latest_df, [(1, "A", 9), (2, "B", None)])
    assert list_subdirectories(lake.path("silver", "f")) == {"origin=A", "origin=B"}
    assert_rows_equal(
        read_parquet(spark, lake.quarantine("f")).select("line"), [("3,,1",)]
    )
