"""Validation of incoming files and source dumps, plus dataset exports."""

from __future__ import annotations

import re
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelmark.functions.text import MISSING_MARKER, parse_year
from reelmark.jobs.export import (
    ANSWER_COLUMNS,
    export_answers,
    export_csv,
    export_filtered,
)
from reelmark.jobs.publish import publish_dataset, publish_datasets
from reelmark.operators import delimited_lines, quality
from reelmark.operators.filters import filter_then_select
from reelmark.plans import sql
from reelmark.plans.ranking import TOP_RATED_BY_GENRE_SQL, top_rated_by_genre
from reelmark.sources import schemas
from reelmark.sources.delimited import select_columns, read_csv_export
from reelmark.sources.json_lines import read_json_lines, write_json_lines
from reelmark.sources.scratch import scratch_path
from reelmark.sources.warehouse import Warehouse

_CSV_FIELD = '"(?:[^"]|"")*"|[^",]*'
LANDED_FIELDS_SQL = rf"""
WITH lines AS (
    SELECT *, CASE WHEN regexp_matches(file_path, '\.tsv(\.gz)?$') THEN string_split(line_text, chr(9))
                   WHEN regexp_full_match(line_text || ',', '(?:(?:{_CSV_FIELD}),)*') THEN list_transform(
                       regexp_extract_all(line_text || ',', '({_CSV_FIELD}),', 1),
                       lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END)
              END AS fields
    FROM landed_lines WHERE regexp_matches(file_path, '\.[ct]sv(\.gz)?$'))
SELECT file_path, head.fields AS header, line.fields,
       CASE WHEN line.line_no = 1 THEN 'header' WHEN line.line_text IN ('', head.line_text) THEN 'skipped'
            WHEN len(line.fields) = len(head.fields) THEN 'good' ELSE 'bad' END AS verdict
FROM lines line JOIN lines head USING (file_path) WHERE head.line_no = 1"""


def validate_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing columns and malformed lines in each landed delimited file before it is loaded."""
    return delimited_lines.build_file_reports(_classified_lines(spark, folder))


VALIDATE_LANDED_FILES_SQL = f"""
SELECT file_path, len(header)::INT AS header_fields,
       {sql.join_with_commas('''list_filter(['tconst', 'titleType', 'primaryTitle', 'startYear', 'genres'],
                                  lambda name: NOT list_contains(header, name))''')} AS missing_columns,
       count(*) FILTER (verdict = 'good') AS good_lines, count(*) FILTER (verdict = 'bad') AS bad_lines,
       count(*) FILTER (verdict = 'skipped') AS skipped_lines,
       list_has_all(header, ['tconst', 'titleType', 'primaryTitle', 'startYear', 'genres']) AND good_lines > 0
           AS is_loadable
FROM ({LANDED_FIELDS_SQL}) GROUP BY file_path, header"""


def infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column types of each landed delimited file to detect schema drift."""
    return delimited_lines.infer_file_column_types(_classified_lines(spark, folder))


INFER_COLUMN_TYPES_SQL = rf"""
WITH cells AS (
    SELECT file_path, column_no::INT AS column_no, header[column_no] AS column_name,
           CASE WHEN verdict = 'good' THEN {sql.null_if_missing('fields[column_no]')} END AS value
    FROM (SELECT *, generate_subscripts(header, 1) AS column_no FROM ({LANDED_FIELDS_SQL})))
SELECT file_path, column_no, column_name,
       CASE WHEN bool_and(regexp_full_match(value, '-?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(value) AS present_count
FROM cells GROUP BY ALL"""


def audit_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Check the titles, ratings and credits dumps for orphaned, missing, duplicate and invalid data."""
    tables = Warehouse(spark, folder)
    return quality.audit_dumps(tables.titles, tables.ratings, tables.credits)


AUDIT_DUMPS_SQL = " UNION ALL ".join(
    f"SELECT '{check_name}' AS check_name, count(*) AS checked_rows, count(*) FILTER ({fail_condition}) AS failed_rows FROM {table}"
    for check_name, table, fail_condition in [
        (
            "title_missing",
            "title_basics",
            f"{sql.null_if_missing('primary_title')} IS NULL",
        ),
        (
            "year_missing",
            "title_basics",
            f"{sql.null_if_missing('start_year')} IS NULL",
        ),
        (
            "year_malformed",
            "title_basics",
            f"NOT regexp_full_match({sql.null_if_missing('start_year')}, '[0-9]{{4}}')",
        ),
        (
            "title_unrated",
            "title_basics",
            "tconst NOT IN (SELECT tconst FROM title_ratings)",
        ),
        (
            "title_uncredited",
            "title_basics",
            "tconst NOT IN (SELECT tconst FROM title_credits)",
        ),
        (
            "rating_orphan",
            "title_ratings",
            "tconst NOT IN (SELECT tconst FROM title_basics)",
        ),
        (
            "rating_incomplete",
            "title_ratings",
            "average_rating IS NULL OR num_votes IS NULL",
        ),
        (
            "credit_orphan",
            "title_credits",
            "tconst NOT IN (SELECT tconst FROM title_basics)",
        ),
        (
            "credit_repeat",
            "(SELECT row_number() OVER (PARTITION BY tconst, ordering) AS n FROM title_credits)",
            "n > 1",
        ),
    ]
)


def title_names(spark: SparkSession, folder: str) -> DataFrame:
    """Select the ID, name and year of every title, preserving the source column order."""
    return select_columns(
        Warehouse(spark, folder).titles, ["start_year", "primary_title", "tconst"]
    )


TITLE_NAMES_SQL = "SELECT tconst, primary_title, start_year FROM title_basics"


def ended_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return titles with an end year, using a Column predicate on a column excluded from the output."""
    has_ended = parse_year("end_year").isNotNull()
    return filter_then_select(
        Warehouse(spark, folder).titles,
        has_ended,
        ["start_year", "primary_title", "tconst"],
    )


ENDED_TITLES_SQL = f"""
SELECT start_year, primary_title, tconst FROM title_basics WHERE {sql.year('end_year')} IS NOT NULL"""


def non_ascii_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return titles whose original name contains non-ASCII characters, using a Python row predicate."""
    titles = Warehouse(spark, folder).titles
    return filter_then_select(
        titles,
        lambda row: not row["original_title"].isascii(),
        ["tconst", "primary_title"],
    )


NON_ASCII_TITLES_SQL = """
SELECT tconst, primary_title FROM title_basics WHERE strlen(original_title) > length(original_title)"""


def filter_titles_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export to CSV the feature-length, non-adult titles whose primary and original names differ."""
    columns = ["primary_title", "start_year", "tconst"]
    return export_filtered(
        Warehouse(spark, folder).titles,
        _is_retitled_feature_film,
        columns,
        scratch_path(spark, "titles.csv"),
    )


FILTER_TITLES_EXPORT_SQL = f"""
SELECT primary_title, {sql.null_if_missing('start_year')} AS start_year, tconst FROM title_basics
WHERE is_adult = '0' AND regexp_full_match(runtime_minutes, '[0-9]{{1,4}}') AND TRY_CAST(runtime_minutes AS INT) >= 60
  AND {sql.null_if_missing('original_title')} <> {sql.null_if_missing('primary_title')}"""


def export_answers_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the answer log to CSV and read it back, preserving line breaks, quotes and nulls."""
    return export_answers(
        Warehouse(spark, folder).answers, scratch_path(spark, "answers.csv")
    )


EXPORT_ANSWERS_CSV_SQL = f"SELECT {', '.join(ANSWER_COLUMNS)} FROM model_answers"


def export_catalog_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the catalog to CSV and read it back."""
    return export_csv(
        Warehouse(spark, folder).catalog, scratch_path(spark, "catalog.csv")
    )


EXPORT_CATALOG_CSV_SQL = "SELECT * FROM movie_catalog"


def export_genre_chart_file(spark: SparkSession, folder: str) -> DataFrame:
    """Export the top ten movies per genre to a single CSV file and read it back."""
    return export_csv(
        top_rated_by_genre(spark, folder),
        scratch_path(spark, "genre_chart.csv"),
        single_file=True,
    )


EXPORT_GENRE_CHART_FILE_SQL = TOP_RATED_BY_GENRE_SQL


def export_tagged_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Export the tagged movies to JSON Lines and read them back."""
    output_path = scratch_path(spark, "tagged.json")
    write_json_lines(Warehouse(spark, folder).tagged, output_path)
    return read_json_lines(spark, output_path, schemas.TAGGED_MOVIES)


EXPORT_TAGGED_JSON_LINES_SQL = "SELECT * FROM tagged_movies"


def published_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the ratings and read them back from the returned URI."""
    publication = publish_dataset(
        spark,
        Warehouse(spark, folder).path("title_ratings"),
        scratch_path(spark, "bucket"),
    )
    return read_csv_export(spark, publication.uri, schemas.TITLE_RATINGS)


PUBLISHED_RATINGS_SQL = "SELECT * FROM title_ratings"


def publish_search_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the catalog, vocabulary and synonyms for a search front end and return the manifest."""
    tables = Warehouse(spark, folder)
    source_paths = {name: tables.path(name) for name in _SEARCH_TABLES}
    return publish_datasets(spark, source_paths, scratch_path(spark, "bucket")).drop(
        "uri"
    )


_SEARCH_TABLES = ("movie_catalog", "tag_vocabulary", "tag_synonyms")
PUBLISH_SEARCH_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, 'published' AS status, '{name}.csv' AS target_name, count(*) AS row_count FROM {name}"
    for name in _SEARCH_TABLES
)


def _classified_lines(spark: SparkSession, folder: str) -> DataFrame:
    return delimited_lines.classify(
        delimited_lines.attach_headers(Warehouse(spark, folder).table("landed_lines"))
    )


def _is_retitled_feature_film(row: dict[str, Any]) -> bool:
    distinct_titles = {row["primary_title"], row["original_title"]} - {
        None,
        "",
        MISSING_MARKER,
    }
    runtime_match = re.fullmatch("[0-9]{1,4}", row["runtime_minutes"] or "")
    return (
        row["is_adult"] == "0"
        and runtime_match is not None
        and int(runtime_match.group()) >= 60
        and len(distinct_titles) == 2
    )
