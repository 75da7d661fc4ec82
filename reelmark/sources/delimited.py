"""CSV and TSV files with a header row, uncompressed or gzipped.

The CSV dialect doubles embedded quotes, writes null as an empty field and an empty string as ``""``.
This is lossless except in single-column files, where readers would skip a null as a blank line,
so both values are written as ``""`` and read as null. The TSV dialect matches the source dumps:
fields are unquoted and ``\\N`` represents null.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from reelmark.functions.text import MISSING_MARKER
from reelmark.sources import schemas, storage

_CSV = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Spark reads a field as null if it is empty and unquoted, or equal to nullValue. A sentinel with
# Unicode non-characters never matches real data, so "" is preserved as an empty string.
_CSV_READ = {**_CSV, "nullValue": "\ufdd0null\ufdd0"}
_TSV_READ = {"sep": "\t", "quote": "", "nullValue": MISSING_MARKER}


class MissingColumnsError(ValueError):
    """Raised when a file or table is missing required columns."""


def snake_case(name: str) -> str:
    """Convert camelCase to snake_case, e.g. ``primaryTitle`` to ``primary_title``."""
    return re.sub(r"(?<=[a-z0-9])([A-Z])", r"_\1", name).lower()


def require_columns(
    available: Sequence[str], required: Sequence[str], source: str
) -> None:
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(f"{source} has no column {', '.join(missing)}")


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns``, preserving the column order of ``df`` rather than the requested order."""
    require_columns(df.columns, columns, "The input")
    return df.select([name for name in df.columns if name in columns])


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required: Sequence[str] | None = None,
    multiline: bool | None = False,
) -> DataFrame:
    """Read a file or folder of part files as TSV if ``path`` ends in .tsv or .tsv.gz, otherwise as CSV.

    Columns are matched to ``schema`` by name, in camelCase or snake_case, and returned in file order.
    The ``required`` columns, by default all schema columns, must be present; undeclared columns are
    read as strings. All part files must have the same header. A row with the wrong number of fields,
    or with a type mismatch in a column that is used, fails the job.

    ``multiline`` allows line breaks inside quotes, but limits parallelism to one task per file. If it
    is None, a parallel scan first detects whether any quoted value spans lines.
    """
    header = _build_reader(spark, path).csv(path).columns
    names = [snake_case(name) for name in header]
    require_columns(names, schema.names if required is None else required, path)
    read_schema = StructType(
        [
            StructField(
                raw_name,
                schema[name].dataType if name in schema.names else schemas.STRING,
            )
            for raw_name, name in zip(header, names)
        ]
    )
    if multiline is None:
        multiline = not _is_tsv(path) and _has_unbalanced_quotes(spark.read.text(path))
    # The parser only validates rows that it reads in full and that no filter discards first, so disable
    # column pruning and add a nondeterministic, always-true filter to block predicate pushdown.
    reader = _build_reader(spark, path).options(mode="FAILFAST", columnPruning=False)
    return (
        reader.csv(path, read_schema, multiLine=multiline)
        .filter(F.spark_partition_id() >= 0)
        .toDF(*names)
    )


def read_csv_export(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = True
) -> DataFrame:
    """Read the output of ``write_csv``, failing on any row that does not match ``schema``."""
    reader = spark.read.options(header=True, enforceSchema=False, **_CSV_READ)
    if len(schema) == 1:
        reader = reader.option("nullValue", "")
    return reader.csv(path, schema, multiLine=multiline, lineSep="\n", mode="FAILFAST")


def read_inferred(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a delimited file with schema inference, which requires an extra pass over the data."""
    df = _build_reader(spark, path).csv(path, inferSchema=True, multiLine=multiline)
    return df.toDF(*map(snake_case, df.columns))


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite the folder at ``path`` with CSV part files, each with a header row.

    ``single_file`` is for small exports: the rows are still computed in parallel, but one task
    writes them all.
    """
    output_df = df.repartition(1) if single_file else df
    options = {
        **_CSV,
        "header": True,
        "lineSep": "\n",
        "quoteAll": len(df.columns) == 1,
    }
    storage.build_overwrite_writer(output_df, path).format("csv").options(
        **options
    ).save()


def _is_tsv(path: str) -> bool:
    return path.rstrip("/").endswith((".tsv", ".tsv.gz"))


def _has_unbalanced_quotes(lines: DataFrame) -> bool:
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    return lines.agg(F.bool_or(quote_count % 2 == 1)).first()[0] is True


def _build_reader(spark: SparkSession, path: str):
    return spark.read.options(
        header=True, enforceSchema=False, **(_TSV_READ if _is_tsv(path) else _CSV_READ)
    )
