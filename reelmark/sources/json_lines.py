"""Read and write JSON Lines files. Keys are camelCase in files and snake_case in tables."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from reelmark.functions.text import parse_year
from reelmark.sources import storage

# Variant fields preserve the JSON type, so a number is not coerced into a title string.
_TAGGED_MOVIE = (
    "struct<lineId: string, tconst: variant, primaryTitle: variant, startYear: string,"
    " weightedRating: variant, summary: variant>"
)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def camel_case(name: str) -> str:
    """Convert snake_case to camelCase, e.g. ``primary_title`` to ``primaryTitle``."""
    return re.sub(r"_([a-z])", lambda match: match.group(1).upper(), name)


def with_camel_case_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*map(camel_case, df.columns))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Overwrite the folder at ``path`` with one JSON object per row, including null fields."""
    storage.build_overwrite_writer(with_camel_case_columns(df), path).format(
        "json"
    ).option("ignoreNullFields", False).save()


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines files, failing on any line that is malformed or does not match ``schema``."""
    json_schema = StructType(
        [StructField(camel_case(field.name), field.dataType) for field in schema]
    )
    return spark.read.json(
        path, json_schema, mode="FAILFAST", recursiveFileLookup=True
    ).toDF(*schema.names)


def select_text_lines(text_df: DataFrame) -> DataFrame:
    """Select ``file_uri``, ``split_start`` and ``line_text`` from a batch or streaming text scan."""
    return text_df.select(
        F.col("_metadata.file_path").alias("file_uri"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )


def parse_tagged_movies(lines: DataFrame) -> DataFrame:
    """Parse each ``line_text`` as a tagged movie and append its fields, dropping blank lines.

    ``is_corrupt`` flags a line that is not exactly one JSON object; its fields are null. A value
    of the wrong type becomes null without affecting the other columns.
    """
    # Spark's parser ignores content after the first JSON value. Wrapping the line in a two-element array
    # exposes that content. The second element is a sentinel with the line's hash, which the line cannot forge.
    line_hash = F.xxhash64("line_text").cast("string")
    wrapped = F.concat(
        F.lit("["), "line_text", F.lit(',{"lineId":"'), line_hash, F.lit('"}]')
    )
    parsed = F.from_json(wrapped, f"array<{_TAGGED_MOVIE}>", _STRICT_JSON)

    def extract_single_object(items: Column) -> Column:
        return F.when(
            (F.size(items) == 2) & (F.get(items, 1)["lineId"] == line_hash),
            F.get(items, 0),
        )

    return (
        lines.filter(F.col("line_text").rlike(r"[^ \t]"))
        # Using explode ensures each line is parsed once, rather than again in every pushed-down filter.
        .withColumn(
            "movie", F.explode(F.transform(F.array(parsed), extract_single_object))
        ).select(
            *lines.columns,
            F.col("movie").isNull().alias("is_corrupt"),
            F.col("movie.lineId").try_cast("long").alias("line_id"),
            _variant_to_string("movie.tconst").alias("tconst"),
            _variant_to_string("movie.primaryTitle").alias("primary_title"),
            parse_year("movie.startYear").alias("start_year"),
            _variant_to_double("movie.weightedRating").alias("weighted_rating"),
            _variant_to_string("movie.summary").alias("summary"),
        )
    )


def _variant_to_string(variant_col: str) -> Column:
    return F.when(
        F.schema_of_variant(variant_col) == "STRING",
        F.col(variant_col).try_cast("string"),
    )


def _variant_to_double(variant_col: str) -> Column:
    is_number = F.schema_of_variant(variant_col).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, F.col(variant_col).try_cast("double"))
