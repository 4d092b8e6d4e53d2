"""File listing and small metadata file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession

_FINISHED = "_FINISHED"


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on a local or mounted disk."""
    return qualify_path(spark, path).startswith("file:")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def has_data_files(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory has any entry that Spark's readers do not skip as hidden."""
    fs, hadoop_path = locate(spark, f"{folder}/[!_.]*")
    return bool(fs.globStatus(hadoop_path))


def size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its percent-encoded URI as reported by Spark."""
    fs, hadoop_path = locate(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def read_first_line(spark: SparkSession, uri: str) -> str | None:
    """Read the first non-blank line of a plain or compressed text file, given its URI as reported by Spark."""
    fs, hadoop_path = locate(spark, unquote(uri))
    empty_hosts = spark.sparkContext._gateway.new_array(
        getattr(spark._jvm, "java.lang.String"), 0
    )
    file_split = _get_hadoop_class(spark, "mapred.FileSplit")(
        hadoop_path, 0, fs.getFileStatus(hadoop_path).getLen(), empty_hosts
    )
    reader = _get_hadoop_class(spark, "mapred.LineRecordReader")(
        spark._jsparkSession.sessionState().newHadoopConf(), file_split
    )
    try:
        offset = reader.createKey()
        line = reader.createValue()
        while reader.next(offset, line):
            if (text := line.toString()).strip(" \t"):
                return text
        return None
    finally:
        reader.close()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob."""
    fs, hadoop_path = locate(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_dirs_containing(
    spark: SparkSession, folder_pattern: str, file_name: str
) -> list[str]:
    """Return the sorted directories that match a glob and contain ``file_name``."""
    return [
        path.removesuffix(f"/{file_name}")
        for path in glob_paths(spark, f"{folder_pattern}/{file_name}")
    ]


def parquet_write_options(spark: SparkSession, path: str) -> dict[str, str]:
    """Return options that disable ``.crc`` files on local or mounted disks, since Parquet pages have checksums."""
    if not is_local(spark, path):
        return {}
    return {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise if the target equals, contains or is inside the source, since overwriting it would destroy the input."""
    source_prefix, target_prefix = (
        qualify_path(spark, path).rstrip("/") + "/" for path in (source, target)
    )
    if source_prefix.startswith(target_prefix) or target_prefix.startswith(
        source_prefix
    ):
        raise ValueError(f"the target {target} overlaps the source {source}")


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a small JSON file. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = locate(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = locate(spark, f"{path.rsplit('/', 1)[0]}/.draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Write a completion marker to a directory. Unlike ``_SUCCESS``, it does not depend on the committer."""
    fs, hadoop_path = locate(spark, f"{folder}/{_FINISHED}")
    fs.create(hadoop_path).close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{_FINISHED}")


def list_completed_dirs(spark: SparkSession, folder_pattern: str) -> list[str]:
    return list_dirs_containing(spark, folder_pattern, _FINISHED)


def _get_hadoop_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{class_name}")
