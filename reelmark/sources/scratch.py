"""Intermediate tables, stored in the shared folder configured by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelmark.sources import storage

_run_folders: dict[tuple[str, str], str] = {}
_run_folders_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_row_counts: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local mode falls back to the system temp folder."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share")


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path ending in ``name``. It is deleted when its scope ends or the application exits."""
    return storage.join_uri(
        _scope_folder.get() or _get_run_folder(spark), f"{uuid.uuid4().hex[:12]}-{name}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created inside the block on exit, so they do not accumulate in long-running jobs."""
    folder = scratch_path(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, path = storage.resolve(spark, folder)
        file_system.delete(path, True)


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back with ``read_session``, which defaults to the session of ``df``.

    Unlike a cache, the table survives executor loss, so paid model calls are not repeated and
    generated IDs stay stable. It also gives the planner accurate size statistics inside loops.
    """
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    table = (read_session or df.sparkSession).read.schema(df.schema).parquet(path)
    _table_folders[table] = path
    return table


def materialize_bucketed(
    df: DataFrame, key: str, num_buckets: int, folder: str
) -> DataFrame:
    """Write ``df`` as a bucketed table under ``folder`` so that joins on ``key`` do not shuffle it.

    Partition ``df`` by ``key`` into ``num_buckets`` partitions first to get one file per bucket. Bucketed
    writes require a catalog table; dropping that table leaves the files and the returned DataFrame intact.
    """
    spark = df.sparkSession
    name = f"reelmark_{uuid.uuid4().hex}"
    file_system, path = storage.resolve(spark, storage.join_uri(folder, name))
    df.write.bucketBy(num_buckets, key).saveAsTable(
        name, "parquet", path=file_system.makeQualified(path).toString()
    )
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and collect the named aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_cols)), observation.get


def materialize_with_count(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and cache its row count for ``known_row_count``."""
    table, metrics = materialize_with_metrics(df, written=F.count("*"))
    _row_counts[table] = metrics["written"]
    return table


def known_row_count(table: DataFrame) -> int | None:
    return _row_counts.get(table)


def release(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by ``materialize``. The tables must not be read afterwards."""
    for table in tables:
        file_system, path = storage.resolve(
            table.sparkSession, _table_folders.pop(table)
        )
        file_system.delete(path, True)


def _get_run_folder(spark: SparkSession) -> str:
    """Return this application's scratch folder, created on first use and deleted when the JVM exits."""
    root = checkpoint_root(spark)
    run_key = spark.sparkContext.applicationId, root
    with _run_folders_lock:
        if run_key not in _run_folders:
            folder = storage.join_uri(root, f"reelmark-{uuid.uuid4().hex}")
            file_system, path = storage.resolve(spark, folder)
            file_system.mkdirs(path)
            file_system.deleteOnExit(path)
            _run_folders[run_key] = folder
        return _run_folders[run_key]
