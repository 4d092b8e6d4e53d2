"""Spark sessions for lake jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tierlake.sources.object_store import ObjectStore

Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression makes plans for wide tables slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

TUNING_SETTINGS = {
    # With the default of 4 MB per file, a few large files among many small ones are all packed into one task.
    "spark.sql.files.openCostInBytes": "128k",
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so such stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Use all cores even after a small shuffle: creating a file has a fixed cost regardless of row count.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    # Streams never drop late rows, so state is never evicted. Store it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "tierlake",
    store: ObjectStore | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a tuned session. The master and resources are configured through ``spark-submit``."""
    conf = {
        **DEFAULT_SETTINGS,
        **(store.spark_settings() if store else {}),
        **(settings or {}),
    }
    return tune(SparkSession.builder.appName(app_name).config(map=conf).getOrCreate())


def tune(spark: SparkSession) -> SparkSession:
    """Tune a session for skewed data and wide rows without overriding explicit settings.

    Jobs leave session settings unchanged, and their results do not depend on this tuning.
    """
    tuning_conf = dict(TUNING_SETTINGS)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        # In local mode, file listing is faster with one task per core than with one task per directory.
        tuning_conf["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = str(
            sc.defaultParallelism
        )
    for key, value in tuning_conf.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]], at_once: int = 6
) -> list[Result]:
    """Run up to ``at_once`` independent jobs concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
