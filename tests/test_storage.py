from datetime import date
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.building import (
    list_parquet_files,
    list_subdirectories,
    get_physical_plan,
    session_settings,
    table,
)
from tests.comparing import assert_rows_equal
from tierlake import Lake, tune
from tierlake.functions.widening import merge_schemas
from tierlake.sources import files
from tierlake.sources.object_store import ObjectStore
from tierlake.sources.parquet import (
    publish,
    read_parquet,
    read_partition,
    write_parquet,
)
from tierlake.sources.partitions import partition_filter
from tierlake.sources.rewrite import read_for_rewrite
from tierlake.sources.spreading import repartition_small_input
from tierlake.sources.workspace import scratch, shared_folder

PARTITION_VALUES = [
    "ABR",
    "abr",
    " ABR",
    "ABR ",
    "007",
    "7",
    "A/B",
    "Q=Z",
    "Q%2F",
    "a*?[b]{c,d}",
    "}",
    "é:\\\"'#^",
    "..",
    "a\nb",
]


def test_zone_paths():
    lake = Lake("s3a://raw/", "s3a://silver", "s3a://gold")
    assert lake.path("raw", "2018.csv") == "s3a://raw/2018.csv"
    assert lake.path("silver", "delays", 2018) == "s3a://silver/delays/load_year=2018"
    assert (
        Lake("r", "s", "g", year_folder="{year}").path("silver", "delays", 2018)
        == "s/delays/2018"
    )


@pytest.mark.parametrize(
    "zone, dataset",
    [
        ("bronze", "x"),
        ("gold", ""),
        ("gold", "."),
        ("gold", "../silver"),
        ("gold", "/x"),
    ],
)
def test_path_rejects_unknown_zone_zone_root_and_traversal(zone, dataset):
    with pytest.raises(ValueError):
        Lake.under("/lake").path(zone, dataset)


def test_object_store_settings():
    # The credentials and hostnames are dummy values.
    environment = {
        "AWS_ACCESS_KEY_ID": "made-up-id",
        "AWS_SECRET_ACCESS_KEY": "made-up-secret",
    }
    config = ObjectStore.from_environment(
        environment,
        endpoint="store.test",
        proxy_host="proxy.test",
        proxy_port=9000,
        tls=False,
    )
    assert config.spark_settings() == {
        "spark.hadoop.fs.s3.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        "spark.hadoop.fs.s3a.endpoint": "store.test",
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": "false",
        "spark.hadoop.fs.s3a.proxy.host": "proxy.test",
        "spark.hadoop.fs.s3a.proxy.port": "9000",
        "spark.hadoop.fs.s3a.aws.credentials.provider": "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider",
        "spark.hadoop.fs.s3a.access.key": "made-up-id",
        "spark.hadoop.fs.s3a.secret.key": "made-up-secret",
    }
    assert "made-up" not in repr(config)
    with pytest.raises(ValueError, match="together"):
        ObjectStore.from_environment({"AWS_ACCESS_KEY_ID": "made-up-id"})


def test_object_store_defaults_to_tls_and_default_credential_provider():
    settings = ObjectStore.from_environment({}).spark_settings()
    assert settings["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "true"
    assert not [key for key in settings if "key" in key or "provider" in key]


def test_partition_values_round_trip_and_map_to_distinct_partitions(spark, tmp_path):
    path = str(tmp_path / "gold")
    rows = [(key, n) for n, key in enumerate(PARTITION_VALUES)]
    written_df = publish(
        table(spark, "`the.key` string, n int", [*rows, ("", -1), (None, -2)]),
        path,
        ["the.key"],
    )
    assert_rows_equal(written_df, [*rows, (None, -1), (None, -2)])
    for key, n in rows:
        partition_df = read_partition(spark, path, {"THE.KEY": key})
        assert len(partition_df.inputFiles()) == 1
        assert_rows_equal(partition_df, [(n,)])
    assert_rows_equal(
        read_partition(spark, path, {"the.key": None}, keep_keys=True),
        [(None, -1), (None, -2)],
    )
    assert_rows_equal(read_partition(spark, path, {"the.key": "missing"}), [])
    with pytest.raises(ValueError, match="no column"):
        read_partition(spark, path, {"other": "ABR"})


def test_read_partition_supports_externally_written_dataset(spark, tmp_path):
    path = str(tmp_path / "gold")
    table(spark, "ORIGIN string, n int", [("007", 1), ("010", 2)]).write.partitionBy(
        "ORIGIN"
    ).parquet(path)
    assert_rows_equal(read_parquet(spark, path), [(1, 7), (2, 10)])
    assert_rows_equal(
        read_partition(spark, path, {"ORIGIN": "007"}, keep_keys=True), [(1, "007")]
    )
    assert_rows_equal(read_partition(spark, path, {"ORIGIN": "ABR"}), [])


def test_overwrite_replaces_all_partitions_despite_dynamic_overwrite_mode(
    spark, tmp_path
):
    path = str(tmp_path / "gold")
    write_parquet(table(spark, "k string, n int", [("a", 1), ("b", 2)]), path, ["k"])
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        assert (
            write_parquet(table(spark, "k string, x double", [("a", 3.0)]), path, ["k"])
            == 1
        )
    assert list_subdirectories(path) == {"k=a"}
    assert_rows_equal(read_parquet(spark, path), [("a", 3.0)])


def test_partition_overwrite_rejects_schema_mismatch(spark, tmp_path):
    path = str(tmp_path / "gold")
    write_parquet(table(spark, "k string, n int", [("a", 1)]), path, ["k"])
    with pytest.raises(ValueError, match="n:double, n:int"):
        write_parquet(
            table(spark, "k string, n double", [("a", 1.5)]),
            path,
            ["k"],
            mode="overwrite_partitions",
        )
    assert_rows_equal(read_parquet(spark, path), [("a", 1)])


def test_task_retries_do_not_duplicate_rows_or_inflate_row_count(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this attempt is lost")

    df = spark.range(40, numPartitions=2).withColumn("k", F.col("id") % 3)
    flaky_df = df.mapInArrow(fail_first_attempt, df.schema)
    assert write_parquet(flaky_df, str(tmp_path / "gold"), ["k"], cluster=False) == 40
    assert_rows_equal(read_parquet(spark, str(tmp_path / "gold")), df)


def test_repartitions_small_input_but_skips_tiny_input(spark, tmp_path):
    tiny_df = publish(spark.range(10, numPartitions=1), str(tmp_path / "tiny"))
    small_df = publish(
        spark.range(300_000, numPartitions=1).select(F.xxhash64("id")),
        str(tmp_path / "modest 100%"),
    )
    assert repartition_small_input(tiny_df) is tiny_df
    assert (
        repartition_small_input(small_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_empty_partitioned_dataset_is_readable(spark, tmp_path):
    write_parquet(table(spark, "k string, n int", []), str(tmp_path / "gold"), ["k"])
    assert read_parquet(spark, str(tmp_path / "gold")).columns == ["k", "n"]


def test_write_splits_skewed_partition_without_fragmenting_small_partitions(
    spark, tmp_path
):
    path = str(tmp_path / "gold")
    key = F.when(F.col("id") % 3 == 0, "hub").otherwise(
        (F.col("id") % 40).cast("string")
    )
    df = spark.range(60_000, numPartitions=8).select(
        key.alias("k"), F.xxhash64("id").alias("payload")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "160k"}
    ):
        write_parquet(df, path, ["k"])
    assert len(list_parquet_files(f"{path}/k=hub")) > 1
    assert len(list_parquet_files(path)) < 2 * 41


def test_partition_filter_prunes_partitions(spark, tmp_path):
    rows = [(date(2018, 1, 1), "a", 1), (date(2018, 1, 1), None, 2), (None, "a", 3)]
    df = publish(
        table(spark, "day date, k string, n int", rows),
        str(tmp_path / "gold"),
        ["day", "k"],
    )
    pruned = df.where(
        partition_filter(["day", "k"], [("2018-01-01", None), (None, "a")])
    )
    assert_rows_equal(pruned, rows[1:])
    assert_rows_equal(
        read_partition(spark, str(tmp_path / "gold"), {"k": "a"}).select("n"),
        [(1,), (3,)],
    )
    assert "PartitionFilters: []" not in get_physical_plan(
        pruned
    ) and "DataFilters: []" in get_physical_plan(pruned)


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "note.json")
    files.write_json(spark, path, {"é": [1, None]})
    with pytest.raises(FileExistsError):
        files.write_json(spark, path, {})
    assert files.read_json(spark, path) == {"é": [1, None]}


def test_scratch_dir_is_created_under_checkpoint_dir_and_cleaned_up(spark):
    with scratch(spark, "test") as workspace:
        assert workspace.path.startswith(spark.conf.get("spark.checkpoint.dir"))
        stored_df, total = workspace.store_measured(spark.range(4), F.sum("id"))
        assert (stored_df.count(), total) == (4, 6)
    assert not files.exists(spark, workspace.path)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(yarn_session)


def test_tune_preserves_explicit_session_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "1m")
    assert tune(session).conf.get("spark.sql.files.openCostInBytes") == "1m"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_reads_and_writes_neither_change_nor_depend_on_session_settings(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "gold")
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", "true")
    monkeypatch.delattr(type(session.conf), "set")
    df = publish(
        table(session, "origin string, n int", [("007", 1)]),
        str(tmp_path / "own"),
        ["origin"],
    )
    df.write.partitionBy("origin").parquet(path)
    assert_rows_equal(read_for_rewrite(session, path), [(1, "007")])


@pytest.mark.parametrize(
    "types, common",
    [
        (["int", "bigint"], "bigint"),
        (["bigint", "decimal(21,0)", "int"], "decimal(21,0)"),
        (["int", "double"], "double"),
        (["int", "bigint", "double"], "string"),
        (["date", "timestamp_ntz"], "string"),
    ],
)
def test_merge_schemas_widens_types_losslessly(spark, types, common):
    assert merge_schemas(
        StructType.fromDDL(f"x {dtype}") for dtype in types
    ) == StructType.fromDDL(f"x {common}")
