"""Verify that streaming output is independent of arrival order, micro-batch boundaries and restarts."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tests.building import list_parquet_files, records, stopped_at, write_file
from tests.comparing import assert_matches_sql, assert_rows_equal
from tierlake.jobs import maintenance
from tierlake.plans import streams_sql
from tierlake.plans.upkeep import CORRECTIONS
from tierlake.schemas import (
    FLIGHT_CHANGES_SCHEMA,
    FLIGHT_DURATION_COLUMNS,
    FLIGHT_REPORT_SCHEMA,
    FLIGHTS_SCHEMA,
    INT,
    TEXT,
    build_schema,
)
from tierlake.sources import files, rewrite
from tierlake.sources.lines import parse_records
from tierlake.sources.parquet import read_parquet
from tierlake.sources.tables import TABLE_SCHEMAS, table_path
from tierlake.streaming import layers, loads, monitors
from tierlake.streaming.sinks import Destination, read_keyed_table
from tierlake.streaming.sources import read_csv_stream, read_parquet_stream


@dataclass(frozen=True)
class Job:
    table: str
    start: Callable[[DataFrame, Destination], StreamingQuery]
    sql: str
    stop: tuple | None = (rewrite, "_overwrite")
    read: Callable[[SparkSession, str], DataFrame] = read_keyed_table


def _load_silver(lines, to):
    parsed_df = parse_records(
        lines.where("load_year = 2018"), FLIGHT_REPORT_SCHEMA.names, keep=["file_id"]
    )
    return loads.load_silver(parsed_df, FLIGHT_REPORT_SCHEMA, to)


def _publish(rows, to):
    return loads.publish_distinct(rows, to, ["origin"])


def _apply_changes(changes, to):
    return loads.apply_changes(changes, CORRECTIONS, to, merge_every=2)


def _profile(rows, to):
    return monitors.track_profile(rows, to, "origin", FLIGHT_DURATION_COLUMNS)


JOBS = {
    "silver": Job(
        "flight_lines", _load_silver, streams_sql.STREAM_RAW_TO_SILVER, stop=None
    ),
    "gold": Job("flights", _publish, streams_sql.STREAM_SILVER_TO_GOLD, stop=None),
    "changes": Job(
        "flight_changes",
        _apply_changes,
        streams_sql.STREAM_APPLY_CHANGES,
        (files, "write_json", 2),
        layers.read_layers,
    ),
    "hourly": Job(
        "flights", monitors.track_hourly_delays, streams_sql.STREAM_HOURLY_DELAYS
    ),
    "profile": Job("flights", _profile, streams_sql.STREAM_RUNNING_PROFILE),
    "lag": Job(
        "flights", monitors.track_reporting_lag, streams_sql.STREAM_REPORTING_LAG
    ),
    "episodes": Job(
        "flights",
        monitors.track_disruptions,
        streams_sql.STREAM_DISRUPTION_EPISODES,
        read=monitors.read_disruptions,
    ),
}


def _delete_checkpoint_commit(sink: Destination, batch: int) -> None:
    """Simulate a crash after a batch is written to the sink but before it is committed to the checkpoint."""
    for commit_file in Path(sink.checkpoint, "commits").glob(f"*{batch}*"):
        commit_file.unlink()


@pytest.mark.parametrize("name", JOBS)
def test_output_is_unaffected_by_out_of_order_data_restarts_and_replays(
    spark, awkward_tables, tmp_path, name
):
    job = JOBS[name]
    sink = Destination.at(str(tmp_path / "out"))
    input_dir = tmp_path / "inbox"
    rows = pq.read_table(table_path(awkward_tables, job.table))
    shuffled_indices = Random(1).sample(range(len(rows)), len(rows))
    input_dir.mkdir()

    def write_input_file(part: int) -> None:
        pq.write_table(
            rows.take(shuffled_indices[part::3]), input_dir / f"{part}.parquet"
        )

    def run_stream() -> None:
        stream_df = read_parquet_stream(
            spark, str(input_dir), TABLE_SCHEMAS[job.table], files_per_batch=1
        )
        job.start(stream_df, sink).awaitTermination()

    write_input_file(0)
    write_input_file(1)
    if job.stop:
        with stopped_at(*job.stop):
            run_stream()
    run_stream()
    _delete_checkpoint_commit(sink, batch=1)
    write_input_file(2)
    run_stream()
    assert_matches_sql(job.read(spark, sink.path), job.sql, awkward_tables)


def _stream_rows(
    spark, tmp_path, start, rows, schema=FLIGHTS_SCHEMA, read=read_keyed_table
) -> DataFrame:
    input_dir = str(tmp_path / "inbox")
    sink = Destination.at(str(tmp_path / "out"))
    records(spark, rows, schema).write.mode("append").parquet(input_dir)
    start(read_parquet_stream(spark, input_dir, schema), sink).awaitTermination()
    return read(spark, sink.path)


def test_late_event_merges_two_episodes_and_rewrites_only_its_month(spark, tmp_path):
    times = [
        datetime(2018, 1, 31, 22, 30) + timedelta(hours=hours) for hours in (0, 2, 4)
    ]
    first_event, late_event, last_event = (
        dict(origin="ABR", sched_dep=time, cancelled=True) for time in times
    )
    run_batch = partial(
        _stream_rows,
        spark,
        tmp_path,
        monitors.track_disruptions,
        read=monitors.read_disruptions,
    )
    assert run_batch([first_event, last_event]).count() == 2
    january_files = list_parquet_files(str(tmp_path / "out" / "shard=2018-01-01"))
    assert_rows_equal(run_batch([late_event]), [("ABR", times[0], times[2], 3, 3)])
    assert january_files and january_files < list_parquet_files(str(tmp_path / "out"))


def test_only_newer_change_restores_deleted_flight(spark, tmp_path):
    history = [
        (1, "I", [1]),
        (3, "D", []),
        (2, "U", []),
        (4, "U", [4]),
        (6, "D", []),
        (5, "U", []),
        (7, "I", [7]),
    ]
    for day, op, expected_ids in history:
        change = dict(
            change_id=day, flight_id=7, op=op, changed_at=datetime(2018, 1, day)
        )
        stored_df = _stream_rows(
            spark,
            tmp_path,
            _apply_changes,
            [change],
            FLIGHT_CHANGES_SCHEMA,
            layers.read_layers,
        )
        assert [row.change_id for row in stored_df.collect()] == expected_ids


def test_cdc_batch_writes_only_changed_rows(spark, tmp_path):
    def upsert_flights(day: int, n_flights: int) -> DataFrame:
        change = dict(change_id=day, op="U", changed_at=datetime(2018, 1, day))
        changes = [change | {"flight_id": n} for n in range(n_flights)]
        return _stream_rows(
            spark,
            tmp_path,
            start_query,
            changes,
            FLIGHT_CHANGES_SCHEMA,
            layers.read_layers,
        )

    def start_query(changes, to):
        return loads.apply_changes(changes, CORRECTIONS, to)

    upsert_flights(1, 5000)
    base_files = list_parquet_files(str(tmp_path / "out"))
    assert_rows_equal(
        upsert_flights(2, 100).groupBy("change_id").count(), [(1, 4900), (2, 100)]
    )
    all_files = list_parquet_files(str(tmp_path / "out"))
    assert (
        base_files < all_files
        and sum(pq.read_metadata(path).num_rows for path in all_files - base_files)
        == 100
    )


def test_csv_stream_rejects_file_with_swapped_columns(spark, tmp_path):
    schema = build_schema(origin=TEXT, dest=TEXT)
    write_file(tmp_path / "raw" / "1.csv", "DEST,ORIGIN", "ABR,ATL")
    raw_df = read_csv_stream(spark, str(tmp_path / "raw"), schema.names)
    with pytest.raises(StreamingQueryException, match="1.csv"):
        loads.load_silver(
            raw_df, schema, Destination.at(str(tmp_path / "silver"))
        ).awaitTermination()


def test_batch_rewrites_only_affected_month_partitions(spark, tmp_path):
    january_flight = dict(origin="ABR", sched_dep=datetime(2018, 1, 31, 23, 59))
    _stream_rows(spark, tmp_path, monitors.track_hourly_delays, [january_flight])
    january_files = list_parquet_files(str(tmp_path / "out"))
    february_flight = {
        **january_flight,
        "sched_dep": january_flight["sched_dep"] + timedelta(minutes=1),
    }
    assert (
        _stream_rows(
            spark, tmp_path, monitors.track_hourly_delays, [february_flight]
        ).count()
        == 2
    )
    assert january_files < list_parquet_files(str(tmp_path / "out"))


def test_running_stream_ingests_new_csv_files_regardless_of_modification_time(
    spark, tmp_path
):
    schema = build_schema(origin=TEXT, delay=INT)
    silver_sink = Destination.at(str(tmp_path / "silver"), "100 milliseconds")
    first_path = write_file(
        tmp_path / "raw" / "1.csv", "ORIGIN,DELAY", "007,5", "", "ABR,NA"
    )
    query = loads.load_silver(
        read_csv_stream(spark, str(tmp_path / "raw"), schema.names), schema, silver_sink
    )
    try:
        query.processAllAvailable()
        staged_path = write_file(tmp_path / "upload.csv", "ORIGIN,DELAY", "ATL")
        os.utime(staged_path, (0, 0))
        second_path = Path(staged_path).rename(tmp_path / "raw" / "2.csv")
        query.processAllAvailable()
    finally:
        query.stop()
    expected = [
        ("007", 5, f"file:{first_path}"),
        ("ABR", None, f"file:{first_path}"),
        ("ATL", None, f"file:{second_path}"),
    ]
    assert_rows_equal(read_parquet(spark, silver_sink.path), expected)


def test_gold_stream_splits_new_hot_key_across_files_and_rejects_compaction(
    spark, lake, tmp_path
):
    origin = F.when(F.col("id") % 4 > 0, "HUB").otherwise(
        F.concat(F.lit("A"), F.col("id") % 20)
    )
    df = spark.range(400, numPartitions=1).withColumn("origin", origin)
    silver_path = str(tmp_path / "silver")
    df.limit(0).write.parquet(silver_path)
    gold_sink = Destination.at(lake.path("gold", "f"), "100 milliseconds")
    query = loads.publish_distinct(
        read_parquet_stream(spark, silver_path, df.schema), gold_sink, ["origin"]
    )
    try:
        query.processAllAvailable()
        df.write.mode("append").parquet(silver_path)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(read_parquet(spark, gold_sink.path), df)
    assert len(list_parquet_files(f"{gold_sink.path}/origin=HUB")) > 2
    assert len(list_parquet_files(f"{gold_sink.path}/origin=A0")) == 1
    with pytest.raises(ValueError, match="belongs to a stream"):
        maintenance.compact(spark, lake, "f", ["origin"], 1000)
