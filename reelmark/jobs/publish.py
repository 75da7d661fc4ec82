"""Publish datasets as CSV under a bucket or any other location that Spark can write to."""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reelmark.sources import storage
from reelmark.sources.delimited import read_csv_export, read_delimited, write_csv
from reelmark.sources.literals import create_small_dataframe
from reelmark.sources.schemas import LONG, STRING, build_schema

log = logging.getLogger(__name__)

PUBLISHED = "published"
SKIPPED = "skipped"
FAILED = "failed"
MANIFEST_SCHEMA = build_schema(
    dataset=STRING, status=STRING, target_name=STRING, row_count=LONG, uri=STRING
)


class PublishResult(NamedTuple):
    row_count: int
    uri: str


def publish_dataset(
    spark: SparkSession, source: str, location: str, name: str | None = None
) -> PublishResult:
    """Overwrite ``<location>/<name>.csv`` with a Parquet, CSV or TSV dataset, and count the rows written.

    ``name`` defaults to the source's base name. Executors write the part files directly to the target.
    """
    if not storage.exists(spark, source):
        raise FileNotFoundError(f"There is no dataset at {source}")
    file_name = posixpath.basename(source.rstrip("/"))
    target = storage.qualify_uri(
        spark, storage.join_uri(location, _target_name(name or file_name.split(".")[0]))
    )
    storage.require_no_source_overwrite(spark, target, source)
    if file_name.endswith(".parquet"):
        df = spark.read.parquet(source)
    else:
        df = read_delimited(spark, source, build_schema(), multiline=None)
    write_csv(df, target)
    return PublishResult(read_csv_export(spark, target, df.schema).count(), target)


def publish_datasets(
    spark: SparkSession, sources: Mapping[str, str], location: str
) -> DataFrame:
    """Publish each named source in turn and return a manifest. Missing or failed sources do not abort the run."""
    manifest = []
    for name, source in sources.items():
        try:
            status, result = PUBLISHED, publish_dataset(spark, source, location, name)
        except FileNotFoundError as error:
            log.warning("Skipping %s: %s", name, error)
            status, result = SKIPPED, (None, None)
        except Exception as error:
            log.error("Could not publish %s: %s", name, error)
            status, result = FAILED, (None, None)
        manifest.append((name, status, _target_name(name), *result))
    return create_small_dataframe(spark, manifest, MANIFEST_SCHEMA)


def _target_name(name: str) -> str:
    return f"{name}.csv"
