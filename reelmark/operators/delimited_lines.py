"""Validate and parse raw lines from delimited files that each have their own header.

Input rows contain ``file_path``, ``line_text`` and their file's header. Lines are processed
independently and combined per file by partial aggregation, so files can be of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmark.functions.columns import collection_literal
from reelmark.functions.text import missing_to_null
from reelmark.operators.joins import lookup
from reelmark.operators.ranking import parse_titles
from reelmark.sources.scratch import materialize

# Required headers of a title file, mapped to their output column names.
TITLE_HEADERS = {
    "tconst": "tconst",
    "titleType": "title_type",
    "primaryTitle": "primary_title",
    "startYear": "start_year",
    "genres": "genres",
}
GOOD = "good"
SKIPPED = "skipped"
BROKEN_QUOTING = "broken_quoting"
FIELD_COUNT = "field_count"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_CSV_LINE = rf"\A(?:{_CSV_FIELD})(?:,(?:{_CSV_FIELD}))*+\z"
_NARROWEST_TYPE_FIRST = ("integer", "double", "string")


def with_header_fields(headers: DataFrame) -> DataFrame:
    """Split each file's ``header_text`` into the array ``header``."""
    return headers.withColumn(
        "header", F.coalesce(_fields("header_text"), F.split("header_text", ","))
    )


def attach_headers(numbered_lines: DataFrame) -> DataFrame:
    """Join each CSV or TSV line in a ``(file_path, line_no, line_text)`` table to its file's header."""
    lines = numbered_lines.filter(F.col("file_path").rlike(r"\.[ct]sv(\.gz)?\z"))
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_path", F.col("line_text").alias("header_text")
    )
    return lookup(
        lines.drop("line_no"), materialize(with_header_fields(headers)), "file_path"
    )


def classify(lines: DataFrame) -> DataFrame:
    """Add each line's ``fields`` and ``verdict``. Empty lines and headers, including repeats, are marked skipped."""
    line = F.col("line_text")
    verdict = (
        F.when((line == "") | (line == F.col("header_text")), SKIPPED)
        .when(F.col("fields").isNull(), BROKEN_QUOTING)
        .when(F.size("fields") != F.size("header"), FIELD_COUNT)
        .otherwise(GOOD)
    )
    # The explode blocks predicate pushdown, so each line is split once rather than again in every filter.
    return lines.withColumn(
        "fields", F.explode(F.array(_fields("line_text")))
    ).withColumn("verdict", verdict)


def bad_lines(classified: DataFrame) -> DataFrame:
    return classified.filter(_is_malformed()).select(
        "file_path", F.col("verdict").alias("reason"), "line_text"
    )


def titles(classified: DataFrame) -> DataFrame:
    """Parse valid lines into typed title rows. Columns missing from a file are null."""
    columns = [
        F.get("fields", F.array_position("header", header).cast("int") - 1).alias(name)
        for header, name in TITLE_HEADERS.items()
    ]
    return parse_titles(
        classified.filter(F.col("verdict") == GOOD).select("file_path", *columns),
        "file_path",
    )


def build_file_reports(classified: DataFrame) -> DataFrame:
    """Report each file's missing columns, its valid, malformed and skipped line counts, and whether it is loadable."""
    missing_columns = F.array_except(
        collection_literal(list(TITLE_HEADERS), "array<string>"), "header"
    )
    counts = classified.groupBy("file_path", "header").agg(
        F.count_if(F.col("verdict") == GOOD).alias("good_lines"),
        F.count_if(_is_malformed()).alias("bad_lines"),
        (F.count_if(F.col("verdict") == SKIPPED) - 1).alias("skipped_lines"),
    )
    return counts.select(
        "file_path",
        F.size("header").alias("header_fields"),
        F.array_join(missing_columns, ",").alias("missing_columns"),
        "good_lines",
        "bad_lines",
        "skipped_lines",
        ((F.size(missing_columns) == 0) & (F.col("good_lines") > 0)).alias(
            "is_loadable"
        ),
    )


def infer_file_column_types(classified: DataFrame) -> DataFrame:
    """Infer, per file and column, the narrowest type that fits all non-missing values on valid lines."""
    cells = classified.select(
        "file_path",
        "verdict",
        "fields",
        F.posexplode("header").alias("position", "column_name"),
    )
    value = F.col("value")
    type_index = (
        F.when(value.rlike(r"\A-?[0-9]+\z"), 0)
        .when(value.rlike(r"\A-?[0-9]+\.[0-9]+\z"), 1)
        .when(value.isNotNull(), 2)
    )
    widest_type = F.get(
        collection_literal(_NARROWEST_TYPE_FIRST, "array<string>"), F.max(type_index)
    )
    return (
        cells.withColumn(
            "value",
            F.when(
                F.col("verdict") == GOOD,
                missing_to_null(F.get("fields", F.col("position"))),
            ),
        )
        .groupBy("file_path", (F.col("position") + 1).alias("column_no"), "column_name")
        .agg(
            F.coalesce(widest_type, F.lit("string")).alias("inferred_type"),
            F.count(value).alias("present_count"),
        )
    )


def _is_malformed() -> Column:
    return F.col("verdict").isin(BROKEN_QUOTING, FIELD_COUNT)


def _fields(column: str) -> Column:
    """Split a line as CSV or TSV based on its file extension, returning null if its quoting is malformed."""
    line = F.col(column)
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD}),")
    )
    return (
        F.when(
            F.col("file_path").endswith(".tsv")
            | F.col("file_path").endswith(".tsv.gz"),
            F.split(line, "\t"),
        )
        .when(~line.contains('"'), F.split(line, ","))
        .when(line.rlike(_CSV_LINE), F.transform(raw_fields, _unquote))
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
