"""Ingest the raw, gzipped TSV dumps into column-pruned datasets for downstream jobs.

A dump may be a single file or a directory of part files with the same name. Gzip is not splittable, so a
large dump should be supplied as many parts, each read by its own task. If the parts are still large, their
rows are rebalanced across tasks before writing.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmark.operators.quality import profile_columns
from reelmark.operators.ranking import parse_titles
from reelmark.sources import schemas, storage
from reelmark.sources.delimited import select_columns, read_delimited, write_csv

log = logging.getLogger(__name__)

LARGE_PART_BYTES = 64 << 20


@dataclass(frozen=True)
class Dataset:
    """A dataset definition: its name, source dump and the schema of the columns to keep."""

    name: str
    dump: str
    schema: StructType

    def path_in(self, data_dir: str) -> str:
        return storage.join_uri(data_dir, f"{self.name}.csv")


TITLES = Dataset("basic_titles", "title.basics.tsv.gz", schemas.BASIC_TITLES)
RATINGS = Dataset("ratings", "title.ratings.tsv.gz", schemas.TITLE_RATINGS)
CREW = Dataset("crew", "title.principals.tsv.gz", schemas.CREW)
DATASETS = (TITLES, RATINGS, CREW)


def ingest_datasets(
    spark: SparkSession,
    dumps_dir: str,
    target: str,
    datasets: Sequence[Dataset] = DATASETS,
) -> None:
    """Overwrite each dataset under ``target`` with the selected columns of its dump, stopping at the first failure.

    Values pass through as strings, so invalid values are written unchanged. A line whose field
    count differs from the header's fails the job.
    """
    for dataset in datasets:
        raw_df = _read_dump(
            spark,
            storage.join_uri(dumps_dir, dataset.dump),
            schemas.to_string_schema(dataset.schema),
        )
        write_csv(select_columns(raw_df, dataset.schema.names), dataset.path_in(target))
        log.info("Ingested %s into %s", dataset.dump, dataset.path_in(target))


def profile_datasets(
    spark: SparkSession, data_dir: str, datasets: Sequence[Dataset] = DATASETS
) -> DataFrame:
    """Profile the ingested datasets, returning one row of counts per dataset and column."""
    profiles = []
    for dataset in datasets:
        df = read_delimited(spark, dataset.path_in(data_dir), dataset.schema)
        profiles.append(
            profile_columns(df).select(F.lit(dataset.name).alias("dataset"), "*")
        )
    return reduce(DataFrame.union, profiles)


def ingest_titles(spark: SparkSession, dump_path: str, target: str) -> DataFrame:
    """Overwrite ``target`` with the title dump as a typed Parquet dataset, and return it."""
    storage.require_no_source_overwrite(spark, target, dump_path)
    storage.build_overwrite_writer(
        parse_titles(_read_dump(spark, dump_path, TITLES.schema)), target
    ).format("parquet").save()
    return spark.read.schema(schemas.TYPED_TITLES).parquet(target)


def _read_dump(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    df = read_delimited(spark, path, schema)
    has_large_parts = storage.total_bytes(spark, path) > LARGE_PART_BYTES * len(
        df.inputFiles()
    )
    return (
        df.hint("rebalance")
        if has_large_parts and path.rstrip("/").endswith(".gz")
        else df
    )
