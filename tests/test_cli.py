import os
import shlex
from datetime import date, datetime

import pytest

from tests.building import list_parquet_files, table, write_file
from tests.comparing import assert_rows_equal
from tierlake import cli
from tierlake.jobs.audit import read_audit
from tierlake.jobs.deliveries import read_ledger
from tierlake.sources.parquet import read_parquet
from tierlake.sources.workspace import ScratchDir

SCHEMA = "--schema 'id bigint, origin string, day date'"
HEADER = "ID,ORIGIN,DAY"


@pytest.fixture
def tierlake(spark, lake, tmp_path, capsys):
    """Seed the lake with one raw file and provide a CLI runner that returns stdout with spaces removed."""
    write_file(
        f"{lake.path('raw', 'f', 2018)}/1.csv",
        HEADER,
        "1,ABR,2018-01-01",
        "2,ABR,2018-02-01",
        "3,007,2018-03-01",
    )

    def run_command(command: str) -> str:
        cli.run(
            spark,
            cli.parse_arguments(
                ["--root", str(tmp_path / "lake"), *shlex.split(command)]
            ),
        )
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_load_publish_and_explore_commands(spark, lake, tierlake, tmp_path):
    tierlake("raw-to-silver f --year 2018")
    tierlake("silver-to-gold f --year 2018 --partition-by ORIGIN")
    assert_rows_equal(
        read_audit(spark, lake).select("stage", "rows_written"),
        [("raw_to_silver", 3), ("silver_to_gold", 3)],
    )
    assert "|4|" in tierlake("count raw f --year 2018 --no-header --no-infer")
    assert "|2|2|" in tierlake("count gold f --partition ORIGIN=ABR --fraction 1")
    assert "|2|DAY|date|true|" in tierlake("columns silver f --year 2018")
    assert "|3|007|2018-03-01|" in tierlake("preview gold f")
    assert "|ID|3|2.0|1.0|" in tierlake("describe gold f")
    assert "|ID|2|1.5|" in tierlake("profile-partition f --partition ORIGIN=ABR")
    tierlake(f"export gold f {tmp_path}/export")
    tierlake(f"land {tmp_path}/export landed")
    assert "|3|" in tierlake("count raw landed --no-header")


def test_gold_maintenance_commands(spark, lake, tierlake, tmp_path):
    tierlake("refresh f --year 2018 --partition-by ORIGIN")
    change = (1, datetime(2019, 1, 1), "U", 3, "ABR")
    change_feed = table(
        spark,
        "change_id int, changed_at timestamp_ntz, op string, ID int, ORIGIN string",
        [change],
    )
    change_feed.write.parquet(f"{tmp_path}/feed")
    tierlake(
        f"merge-changes {tmp_path}/feed f --partition-by ORIGIN --key ID --values ORIGIN"
    )
    assert "|007|1|0|1|0|false|" in tierlake(
        "reconcile-zones f --year 2018 --partition-by ORIGIN"
    )
    tierlake("archive f --partition-by ORIGIN --day DAY --before 2018-02-01")
    tierlake("compact f --partition-by ORIGIN")
    assert_rows_equal(
        read_parquet(spark, lake.path("gold", "f")),
        [(2, "ABR", date(2018, 2, 1)), (3, "ABR", date(2018, 3, 1))],
    )


def test_file_validation_and_load_commands(spark, lake, tierlake):
    write_file(f"{lake.path('raw', 'f', 2019)}/1.csv", "origin,id", "ATL,4", "ORD")
    assert "|day|missing|" in tierlake(f"check-headers f {SCHEMA}")
    assert "|3|0|2|2|1|0|0|9|" in tierlake("check-files f --year 2019")
    tierlake(f"backfill f {SCHEMA}")
    tierlake(f"load-validated f --year 2018 {SCHEMA} --not-null id")
    write_file(lake.path("raw", "resent.csv"), HEADER, "1,JFK,")
    tierlake(f"upsert f --source resent.csv --year 2019 {SCHEMA} --key id")
    tierlake(f"backfill f {SCHEMA}")
    expected = [
        (2, "ABR", 2018),
        (3, "007", 2018),
        (4, "ATL", 2019),
        (None, "ORD", 2019),
        (1, "JFK", 2019),
    ]
    assert_rows_equal(
        read_parquet(spark, lake.path("silver", "f")).drop("day"), expected
    )


def test_load_new_is_idempotent_and_skips_duplicate_files(spark, lake, tierlake):
    tierlake(f"load-new f {SCHEMA}")
    for name in ("2 b.csv", "3.csv"):
        write_file(f"{lake.path('raw', 'f', 2018)}/{name}", HEADER, "4,ATL,")
    tierlake(f"load-new f {SCHEMA}")
    files_before_rerun = list_parquet_files(lake.silver)
    tierlake(f"load-new f {SCHEMA}")
    assert list_parquet_files(lake.silver) == files_before_rerun
    assert_rows_equal(
        read_ledger(spark, lake, "f").select("status", "rows_loaded"),
        [("loaded", 3), ("loaded", 1), ("copy", 0)],
    )


def test_rollback_restores_previous_release(lake, tierlake):
    write_file(f"{lake.path('raw', 'f', 2019)}/1.csv", HEADER, "4,ATL,")
    for year in (2018, 2019):
        tierlake(f"raw-to-silver f --year {year} {SCHEMA}")
        tierlake(f"release f --year {year} --partition-by origin")
    assert "|1|" in tierlake("count gold f")
    tierlake("roll-back f")
    assert "|3|" in tierlake("count gold f")


def test_reads_use_current_release_and_direct_writes_are_rejected(
    spark, lake, tierlake
):
    write_file(f"{lake.path('raw', 'f', 2019)}/1.csv", HEADER, "40,ABR,2019-01-01")
    tierlake("raw-to-silver f --year 2018")
    tierlake("refresh f --year 2019 --partition-by ORIGIN")
    tierlake("release f --year 2018 --partition-by ORIGIN")
    steps = [
        ("release f --year 2019 --partition-by ORIGIN", 2019, "1|40.0", "1|40.0"),
        ("roll-back f", 2018, "3|2.0", "2|1.5"),
    ]
    for command, year, table_stats, partition_stats in steps:
        tierlake(command)
        assert f"|ID|{table_stats}|" in tierlake("describe gold f")
        assert f"|ID|{partition_stats}|" in tierlake(
            "profile-partition f --partition ORIGIN=ABR"
        )
        assert "false" not in tierlake(
            f"reconcile-zones f --year {year} --partition-by ORIGIN"
        )
    release_files = list_parquet_files(lake.path("gold", "f"))
    for write_command in (
        "silver-to-gold",
        "compact",
        "archive --day DAY --before 2019-01-01",
        "stream-silver-to-gold",
    ):
        with pytest.raises(ValueError, match="published in releases"):
            tierlake(f"{write_command} f --partition-by ORIGIN")
    assert list_parquet_files(lake.path("gold", "f")) == release_files


@pytest.mark.parametrize("order, winner", [("name", "TEN"), ("time", "NINE")])
def test_upsert_keeps_record_from_latest_file(spark, lake, tierlake, order, winner):
    tierlake(f"backfill f {SCHEMA}")
    write_file(lake.path("raw", "resent/9.csv"), HEADER, "1,NINE,")
    os.utime(write_file(lake.path("raw", "resent/10.csv"), HEADER, "1,TEN,"), (1, 1))
    tierlake(f"upsert f --source resent --year 2018 {SCHEMA} --key id --order {order}")
    assert_rows_equal(
        read_parquet(spark, lake.path("silver", "f")).where("id = 1").select("origin"),
        [(winner,)],
    )


def test_positional_loads_reject_file_with_swapped_columns(lake, tierlake):
    write_file(f"{lake.path('raw', 'f', 2018)}/2.csv", "ORIGIN,ID,DAY", "ATL,4,")
    for load_command in ("load-validated f", "upsert f --source f --key id"):
        with pytest.raises(ValueError, match="2.csv has .* in another place"):
            tierlake(f"{load_command} --year 2018 {SCHEMA}")


def test_header_check_and_backfill_do_not_copy_records_to_scratch_dir(
    tierlake, monkeypatch
):
    row_counts, original_store = [], ScratchDir.store
    monkeypatch.setattr(
        ScratchDir,
        "store",
        lambda scratch_dir, df: row_counts.append(df.count())
        or original_store(scratch_dir, df),
    )
    tierlake(f"check-headers f {SCHEMA}")
    tierlake(f"backfill f {SCHEMA}")
    assert max(row_counts) == 1


def test_streaming_from_raw_to_gold(spark, lake, tierlake):
    tierlake(f"stream-raw-to-silver f {SCHEMA}")
    tierlake("stream-silver-to-gold f --partition-by origin")
    assert_rows_equal(
        read_parquet(spark, lake.path("gold", "f")).select("id", "origin"),
        [(1, "ABR"), (2, "ABR"), (3, "007")],
    )
    assert "|2|" in tierlake("count gold f --partition origin=ABR")


def test_named_query_writes_to_output_directory(
    spark, tierlake, empty_tables, tmp_path
):
    tierlake(f"--output {tmp_path}/out query row_count {empty_tables}")
    assert spark.read.parquet(f"{tmp_path}/out").count() == 4


def test_parses_zone_and_object_store_options():
    zone_options = (
        "--raw s3a://raw --silver s3a://silver --gold s3a://gold --plain-years"
    )
    args = cli.parse_arguments(
        f"{zone_options} --s3-endpoint store.test --s3-proxy proxy.test:9000 --s3-no-tls count gold f".split()
    )
    assert args.lake.path("silver", "f", 2018) == "s3a://silver/f/2018"
    store = cli.build_object_store(args)
    assert (store.endpoint, store.proxy_host, store.proxy_port, store.tls) == (
        "store.test",
        "proxy.test",
        9000,
        False,
    )
    for invalid_command in (
        "--raw s3a://raw count gold f",
        "--root lake count gold f --partition ABR",
    ):
        with pytest.raises(SystemExit):
            cli.parse_arguments(invalid_command.split())
