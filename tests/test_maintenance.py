import shutil
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.building import (
    list_parquet_files,
    list_subdirectories,
    records,
    stopped_at,
    table,
)
from tests.comparing import assert_rows_equal, rows_of
from tierlake.jobs import maintenance, monthly
from tierlake.jobs.gate import publish_passing_years
from tierlake.jobs.releases import ReleasedDataset, ReleaseRejected
from tierlake.jobs.silver import write_latest
from tierlake.operators.changes import ChangeFeed
from tierlake.operators.quality import RowRule
from tierlake.sources import files, rewrite
from tierlake.sources.parquet import read_parquet, write_parquet
from tierlake.sources.workspace import ScratchDir

COLUMNS = "id bigint, origin string, day date"
OLD, CUTOFF = date(2017, 1, 1), date(2017, 7, 1)
EXISTING_ROWS = [
    (1, "A/B", OLD),
    (1, "A/B", OLD),
    (2, "HUB", OLD),
    (3, "HUB", CUTOFF),
    (4, None, OLD),
    (5, "007", None),
]
CHANGE_FEED = ChangeFeed("id", ["origin"])

# Simulate crashes before the rewrite plan is written, before and between the overwrites, and before cleanup.
CRASH_POINTS = [
    (files, "write_json"),
    (rewrite, "_overwrite"),
    (rewrite, "_overwrite_with_nothing"),
    (ScratchDir, "remove"),
]


@pytest.fixture
def gold(spark, lake) -> str:
    write_parquet(
        table(spark, COLUMNS, EXISTING_ROWS), lake.path("gold", "f"), ["origin"]
    )
    return lake.path("gold", "f")


def _merge(spark, lake, *changes):
    rows = [(n, datetime(2018, 1, 1), *change) for n, change in enumerate(changes)]
    changes_df = table(
        spark,
        "change_id bigint, changed_at timestamp_ntz, id bigint, op string, origin string",
        rows,
    )
    maintenance.merge_changes(changes_df, CHANGE_FEED, lake, "f", ["origin"])


def test_replace_partitions_overwrites_only_incoming_partitions(spark, lake, gold):
    unaffected_files = list_parquet_files(gold) - list_parquet_files(
        f"{gold}/origin=HUB"
    )
    new_rows = [(8, "HUB", OLD), (9, "NEW", OLD)]
    assert maintenance.replace_partitions(
        table(spark, COLUMNS, new_rows), lake, "f", ["origin"]
    ) == {("HUB",), ("NEW",)}
    assert unaffected_files < list_parquet_files(gold)
    assert_rows_equal(
        read_parquet(spark, gold),
        [row for row in EXISTING_ROWS if row[1] != "HUB"] + new_rows,
    )


def test_merge_moves_rows_drops_empty_partitions_and_skips_unaffected_ones(
    spark, lake, gold
):
    unaffected_files = list_parquet_files(f"{gold}/origin=007")
    _merge(
        spark, lake, (1, "U", "HUB"), (4, "D", None), (6, "I", "NEW"), (7, "D", None)
    )
    assert_rows_equal(
        read_parquet(spark, gold),
        [
            (1, "HUB", OLD),
            (1, "HUB", OLD),
            *EXISTING_ROWS[2:4],
            EXISTING_ROWS[5],
            (6, "NEW", None),
        ],
    )
    assert list_subdirectories(gold) == {"origin=HUB", "origin=007", "origin=NEW"}
    assert list_parquet_files(f"{gold}/origin=007") == unaffected_files


def test_merge_can_delete_all_rows(spark, lake, gold):
    _merge(spark, lake, *[(n, "D", None) for n in range(1, 6)])
    assert list_subdirectories(gold) == set()
    assert_rows_equal(read_parquet(spark, gold), [])


@pytest.mark.parametrize("owner, step", CRASH_POINTS)
def test_merge_recovers_from_crash_without_losing_or_duplicating_rows(
    spark, lake, gold, owner, step
):
    with stopped_at(owner, step):
        _merge(spark, lake, (1, "U", "HUB"))
    _merge(spark, lake, (1, "U", "HUB"), (2, "D", None))
    assert_rows_equal(
        read_parquet(spark, gold),
        [(1, "HUB", OLD), (1, "HUB", OLD), *EXISTING_ROWS[3:]],
    )


def test_next_job_recovers_partially_overwritten_partition_exactly_once(
    spark, lake, gold
):
    with stopped_at(rewrite, "_overwrite"):
        _merge(spark, lake, (2, "D", None))
    # Simulate a crash during Spark's commit: the old partition directory is deleted but not yet replaced.
    shutil.rmtree(f"{gold}/origin=HUB")
    maintenance.compact(spark, lake, "f", ["origin"], 10)
    assert_rows_equal(
        read_parquet(spark, gold), [row for row in EXISTING_ROWS if row[0] != 2]
    )
    _merge(spark, lake, (3, "D", None))
    maintenance.compact(spark, lake, "f", ["origin"], 10)
    assert_rows_equal(
        read_parquet(spark, gold), [row for row in EXISTING_ROWS if row[1] != "HUB"]
    )


@pytest.mark.parametrize(
    "owner, step, call",
    [*[(*crash_point, 1) for crash_point in CRASH_POINTS], (rewrite, "_overwrite", 2)],
)
def test_archiving_recovers_from_crash_without_losing_or_duplicating_rows(
    spark, lake, gold, owner, step, call
):
    with stopped_at(owner, step, call):
        maintenance.archive_before(spark, lake, "f", ["origin"], "day", CUTOFF)
    assert {
        *rows_of(read_parquet(spark, gold)),
        *rows_of(maintenance.read_archive(spark, lake, "f")),
    } == set(EXISTING_ROWS)
    maintenance.archive_before(spark, lake, "f", ["origin"], "day", CUTOFF)
    assert_rows_equal(
        read_parquet(spark, gold), [row for row in EXISTING_ROWS if row[2] != OLD]
    )
    assert_rows_equal(
        maintenance.read_archive(spark, lake, "f"),
        [row for row in EXISTING_ROWS if row[2] == OLD],
    )


def test_archiving_is_idempotent_and_later_cutoff_appends_to_archive(spark, lake, gold):
    maintenance.archive_before(spark, lake, "f", ["origin"], "day", CUTOFF)
    assert list_subdirectories(gold) == {"origin=HUB", "origin=007"}
    files_before = list_parquet_files(lake.gold)
    maintenance.archive_before(spark, lake, "f", ["origin"], "day", CUTOFF)
    assert list_parquet_files(lake.gold) == files_before
    maintenance.archive_before(spark, lake, "f", ["origin"], "day", date(2018, 1, 1))
    assert_rows_equal(maintenance.read_archive(spark, lake, "f"), EXISTING_ROWS[:5])


def test_compaction_merges_small_files_and_splits_skewed_partition_of_identical_rows(
    spark, lake, gold
):
    unaffected_files = list_parquet_files(f"{gold}/origin=007")
    duplicates_df = spark.range(5000, numPartitions=10).select(
        F.lit(2).cast("bigint"), F.lit("HUB"), F.lit(OLD)
    )
    write_parquet(
        table(spark, COLUMNS, EXISTING_ROWS[:5]).union(duplicates_df),
        gold,
        ["origin"],
        mode="append",
        cluster=False,
    )
    rows_before = rows_of(read_parquet(spark, gold))
    assert maintenance.compact(spark, lake, "f", ["origin"], max_file_rows=2000) == 3
    file_stats = {
        row.origin: row
        for row in maintenance.get_partition_file_stats(
            read_parquet(spark, gold), ["origin"]
        ).collect()
    }
    assert (
        file_stats["HUB"].n_files in (3, 4) and file_stats["HUB"].max_file_rows <= 2000
    )
    assert file_stats["A/B"].n_files == file_stats[None].n_files == 1
    assert list_parquet_files(f"{gold}/origin=007") == unaffected_files
    assert_rows_equal(read_parquet(spark, gold), rows_before)
    assert maintenance.compact(spark, lake, "f", ["origin"], max_file_rows=2000) == 0


def test_compaction_of_external_dataset_preserves_numeric_string_partition_values(
    spark, lake
):
    path = lake.path("gold", "foreign")
    df = table(spark, "n int, code string", [(1, "007"), (2, "7")])
    for _ in range(2):
        df.write.mode("append").partitionBy("code").parquet(path)
    assert maintenance.compact(spark, lake, "foreign", ["code"], 10) == 2
    assert_rows_equal(read_parquet(spark, path, df.schema), df.union(df))


def test_compaction_keeps_original_files_on_row_count_mismatch(
    spark, lake, gold, monkeypatch
):
    write_parquet(table(spark, COLUMNS, EXISTING_ROWS), gold, ["origin"], mode="append")
    files_before = list_parquet_files(gold)
    original_stage = rewrite.RewriteTransaction.stage

    def stage_with_row_loss(self, df, *args, **kwargs):
        return original_stage(self, df.where("id > 1"), *args, **kwargs)

    monkeypatch.setattr(rewrite.RewriteTransaction, "stage", stage_with_row_loss)
    with pytest.raises(RuntimeError, match="row counts"):
        maintenance.compact(spark, lake, "f", ["origin"], 10)
    assert list_parquet_files(gold) == files_before


@pytest.mark.parametrize(
    "owner, step, call",
    [
        (monthly, "write_parquet", 2),
        (monthly, "write_parquet", 3),
        (files, "mark_finished", 1),
    ],
)
def test_late_arriving_record_is_added_to_its_month_exactly_once(
    spark, lake, owner, step, call
):
    december_flight = dict(origin="ABR", fl_date=date(2017, 12, 30))
    loads = {
        year: [dict(december_flight, dep_delay=delay, load_year=year)]
        for year, delay in [(2017, 10), (2018, 30)]
    }
    assert monthly.append_load(records(spark, loads[2017]), lake, "f", 2017)
    first_load_files = list_parquet_files(lake.path("gold", "f"))
    with stopped_at(owner, step, call):
        monthly.append_load(records(spark, loads[2018]), lake, "f", 2018)
    summary_df = monthly.append_new_loads(
        records(spark, loads[2017] + loads[2018]), lake, "f"
    )
    assert_rows_equal(summary_df, [("ABR", date(2017, 12, 1), 2, 2, 20.0, 30, 2)])
    assert first_load_files < list_parquet_files(lake.path("gold", "f"))
    assert read_parquet(spark, lake.path("gold", "f")).count() == 2
    assert not monthly.append_load(records(spark, loads[2018]), lake, "f", 2018)


def test_read_date_range_prunes_month_partitions(spark, lake):
    days = [
        date(2017, 10, 31),
        date(2017, 11, 14),
        date(2017, 11, 15),
        date(2018, 1, 1),
        date(2018, 2, 1),
        None,
    ]
    monthly.publish_by_month(
        table(spark, "day date", [[day] for day in days]), lake, "f", "day", "month"
    )
    result_df = monthly.read_date_range(
        spark, lake, "f", "day", "month", days[2], days[3]
    )
    assert_rows_equal(result_df, [(days[2], "2017-11"), (days[3], "2018-01")])
    assert len(result_df.inputFiles()) == 2


def test_quality_gate_publishes_passing_years_in_full_and_leaves_failing_years_unchanged(
    spark, lake
):
    def run_quality_gate(null_counts_by_year: dict[int, int]):
        rows = [
            (None if n < n_nulls else n, year)
            for year, n_nulls in null_counts_by_year.items()
            for n in range(20)
        ]
        return publish_passing_years(
            table(spark, "id int, load_year int", rows),
            lake,
            "f",
            [RowRule("has_id", F.isnull("id"))],
        )

    run_quality_gate({2017: 0, 2018: 0})
    assert_rows_equal(
        run_quality_gate({2017: 1, 2018: 2}),
        [(2017, "has_id", 20, 1, True, True), (2018, "has_id", 20, 2, False, False)],
    )
    published_counts_df = (
        read_parquet(spark, lake.path("gold", "f"))
        .groupBy("load_year")
        .agg(F.count("*"), F.count("id"))
    )
    assert_rows_equal(published_counts_df, [(2017, 20, 19), (2018, 20, 20)])


def test_write_latest_quarantines_records_with_null_key(spark, lake):
    reports_df = table(
        spark,
        COLUMNS,
        [(1, "A", CUTOFF), (1, "B", OLD), (1, "C", None), (None, "D", OLD)],
    )
    assert_rows_equal(
        write_latest(reports_df, lake, "latest", "id", "day"), [(1, "A", CUTOFF, 3)]
    )
    assert_rows_equal(
        read_parquet(spark, lake.quarantine("latest")), [(None, "D", OLD)]
    )


def test_releases_are_atomic_across_failures_and_rollbacks(spark, lake):
    dataset = ReleasedDataset(spark, lake, "f")
    versions = [table(spark, COLUMNS, EXISTING_ROWS[:n]) for n in (1, 3, 6)]
    dataset.publish(versions[0], ["origin"])
    first_snapshot_df = dataset.read()

    with pytest.raises(ReleaseRejected):
        dataset.publish(versions[1], ["origin"], check=lambda df: df.count() > 3)
    with pytest.raises(Exception, match="broken row"):
        dataset.publish(
            spark.range(1).select(F.raise_error("broken row").cast("int").alias("id"))
        )
    assert len(list_subdirectories(lake.path("gold", "f")) - {"releases"}) == 1
    with stopped_at(ReleasedDataset, "_release"):
        dataset.publish(versions[1], ["origin"])
    assert_rows_equal(dataset.read(), versions[0])

    for version in versions[1:]:
        dataset.publish(version, ["origin"])
        assert_rows_equal(dataset.read(), version)
    assert_rows_equal(first_snapshot_df, versions[0])
    for version in (versions[1], versions[0]):
        dataset.roll_back()
        assert_rows_equal(dataset.read(), version)
    with pytest.raises(ValueError, match="no earlier"):
        dataset.roll_back()


def test_archiving_handles_many_expired_partitions_in_one_run(spark, lake):
    rows = [(n, f"A{n}", OLD if n else CUTOFF) for n in range(41)]
    write_parquet(table(spark, COLUMNS, rows), lake.path("gold", "f"), ["origin"])
    maintenance.archive_before(spark, lake, "f", ["origin"], "day", CUTOFF)
    assert list_subdirectories(lake.path("gold", "f")) == {"origin=A0"}
    assert_rows_equal(maintenance.read_archive(spark, lake, "f"), rows[1:])
