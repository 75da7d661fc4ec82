"""File system utilities for any URI Spark can read: HDFS, object stores and local paths."""

from __future__ import annotations

import json
from contextlib import closing
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

FINISHED_MARKER = "_SUCCESS"


def join_uri(folder: str, *segments: str) -> str:
    """Append path segments to the ``folder`` URI."""
    return "/".join([folder.rstrip("/"), *segments])


def resolve(spark: SparkSession, uri: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for a URI."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(path)


def qualify_uri(spark: SparkSession, uri: str) -> str:
    """Return the fully qualified form of ``uri``, with a scheme and absolute path."""
    return resolve(spark, uri)[1].toString()


def absolute_path(spark: SparkSession, uri: str) -> str:
    """Return the absolute path of ``uri``, without the scheme or host."""
    return resolve(spark, uri)[1].toUri().getPath()


def exists(spark: SparkSession, uri: str) -> bool:
    file_system, path = resolve(spark, uri)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly inside ``folder``, or an empty list if it does not exist."""
    file_system, path = resolve(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def find_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Recursively list the relative paths of files whose names match a glob, including hidden files."""
    hadoop = spark._jvm.org.apache.hadoop
    file_system, root = resolve(spark, folder)
    glob_filter = hadoop.fs.GlobFilter(pattern)
    prefix = join_uri(root.toString(), "")
    relative_paths = []
    listing = file_system.listFiles(root, True)
    while listing.hasNext():
        if glob_filter.accept(path := listing.next().getPath()):
            relative_paths.append(path.toString().removeprefix(prefix))
    return relative_paths


def total_bytes(spark: SparkSession, uri: str) -> int:
    file_system, path = resolve(spark, uri)
    return file_system.getContentSummary(path).getLength()


def get_file_signature(spark: SparkSession, uri: str) -> list[int]:
    """Return the size and latest modification time of a file or folder, or an empty list if it does not exist."""
    file_system, path = resolve(spark, uri)
    if not file_system.exists(path):
        return []
    modification_times = [
        status.getModificationTime() for status in file_system.listStatus(path)
    ]
    return [total_bytes(spark, uri), max(modification_times, default=0)]


def rename(spark: SparkSession, source: str, target: str) -> None:
    file_system, path = resolve(spark, target)
    file_system.mkdirs(path.getParent())
    if not file_system.rename(resolve(spark, source)[1], path):
        raise OSError(f"Could not rename {source} to {target}")


def create_marker(spark: SparkSession, uri: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, path = resolve(spark, uri)
    file_system.create(path, False).close()


def write_json(spark: SparkSession, uri: str, value: Any) -> None:
    """Write a small JSON file, such as settings or a report."""
    file_system, path = resolve(spark, uri)
    with closing(file_system.create(path, True)) as stream:
        stream.write(bytearray(json.dumps(value, indent=2).encode()))


def read_json(spark: SparkSession, uri: str) -> Any:
    file_system, path = resolve(spark, uri)
    with closing(file_system.open(path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def build_overwrite_writer(rows: DataFrame, target: str) -> DataFrameWriter:
    """Return a writer that overwrites any previous output at ``target``.

    Raises ``FileExistsError`` if the target holds anything but Spark output, so a mistyped path causes no data loss.
    """
    spark = rows.sparkSession
    if not exists(spark, join_uri(target, FINISHED_MARKER)):
        unexpected = [
            name
            for name in list_names(spark, target)
            if not name.startswith(("part-", "_temporary"))
        ]
        if unexpected:
            raise FileExistsError(
                f"{target} is not an earlier output, so it is not replaced: found {unexpected[0]}"
            )
    return rows.write.mode("overwrite").option("path", target)


def require_no_source_overwrite(
    spark: SparkSession, target: str, *sources: str
) -> None:
    """Raise ``ValueError`` if ``target`` equals or contains any of the source paths."""
    target_prefix = join_uri(qualify_uri(spark, target), "")
    for source in sources:
        if join_uri(qualify_uri(spark, source), "").startswith(target_prefix):
            raise ValueError(f"Writing {target} would replace its own input {source}")
