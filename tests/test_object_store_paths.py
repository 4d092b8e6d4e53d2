"""Test jobs on ``bucket://`` zones, mounted on local directories via Hadoop ViewFS so no object store is needed.

These tests verify that every step resolves the file system from its URI; they do not exercise the S3A connector.
"""

from datetime import date

import pytest

from tests.building import list_parquet_files, write_file
from tests.comparing import assert_matches_sql, assert_rows_equal
from tierlake import Lake
from tierlake.jobs import loads, maintenance
from tierlake.jobs.releases import ReleasedDataset
from tierlake.plans import storage, storage_sql, streams, streams_sql
from tierlake.sources import workspace
from tierlake.sources.parquet import read_parquet, read_partition


@pytest.fixture(scope="module")
def buckets(spark, tmp_path_factory):
    root_dir = tmp_path_factory.mktemp("buckets")
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set(
        "fs.bucket.impl", "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme"
    )
    for bucket in ("raw", "silver", "gold", "work"):
        (root_dir / bucket).mkdir()
        hadoop_conf.set(
            f"fs.viewfs.mounttable.{bucket}.link./lake", (root_dir / bucket).as_uri()
        )
    return root_dir


@pytest.fixture(autouse=True)
def shared_bucket(buckets, monkeypatch):
    monkeypatch.setattr(workspace, "shared_folder", lambda spark: "bucket://work/lake")


def test_load_archive_and_release_across_buckets(spark, buckets):
    lake = Lake("bucket://raw/lake", "bucket://silver/lake", "bucket://gold/lake")
    write_file(
        buckets / "raw" / "2018.csv", "DAY,ORIGIN", "2018-01-01,N/A", "2018-06-01,ABR"
    )
    loads.refresh(spark, lake, "f", ["ORIGIN"], 2018, source="2018.csv")
    assert_rows_equal(
        read_partition(spark, lake.path("gold", "f"), {"ORIGIN": "N/A"}),
        [(date(2018, 1, 1),)],
    )

    maintenance.archive_before(spark, lake, "f", ["ORIGIN"], "DAY", date(2018, 2, 1))
    assert len(list_parquet_files(str(buckets / "gold" / "f"))) == 1
    released = ReleasedDataset(spark, lake, "released")
    released.publish(read_parquet(spark, lake.path("gold", "f")), ["ORIGIN"])
    assert_rows_equal(released.read(), [(date(2018, 6, 1), "ABR")])


@pytest.mark.parametrize(
    "query, sql",
    [
        (storage.lake_zone_io, storage_sql.LAKE_ZONE_IO),
        (streams.stream_reporting_lag, streams_sql.STREAM_REPORTING_LAG),
    ],
    ids=["batch", "stream"],
)
def test_queries_run_in_shared_bucket(spark, awkward_tables, query, sql):
    result = query(spark, awkward_tables)
    assert all(path.startswith("bucket://work/") for path in result.inputFiles())
    assert_matches_sql(result, sql, awkward_tables)
