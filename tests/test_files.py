"""Tests for file readers and writers. All malformed records are synthetic."""

import csv
import json
import random
from datetime import datetime, timezone
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from reelmark.jobs.export import export_csv, export_filtered
from reelmark.operators.filters import filter_then_select
from reelmark.sources import schemas
from reelmark.sources.delimited import (
    MissingColumnsError,
    select_columns,
    read_delimited,
    read_inferred,
)
from reelmark.sources.json_lines import write_json_lines
from tests.awkward_tables import generate_edge_case_tables, write_lines
from tests.comparison import assert_same_rows

TITLE_SCHEMA = schemas.build_schema(tconst=schemas.STRING, primary_title=schemas.STRING)


@pytest.fixture
def drop_folder(tmp_path):
    landing_dir = tmp_path / "drop folder"
    for path, lines in groupby(
        sorted(generate_edge_case_tables()["landed_lines"]), lambda line: line[0]
    ):
        write_lines(landing_dir / path, [text for _, _, text in lines])
    return str(landing_dir)


def test_reads_gzipped_tsv_with_no_quoting_and_custom_null_marker(spark, tmp_path):
    tsv_path = write_lines(
        tmp_path / "t.tsv.gz",
        [
            "primaryTitle\tstartYear\ttconst",
            '"Lone\t\\N\ttt1',
            "NA\t\ttt2",
            " a\\ \t1894\ttt3",
        ],
    )
    df = read_delimited(spark, tsv_path, TITLE_SCHEMA)
    assert df.columns == ["primary_title", "start_year", "tconst"]
    assert_same_rows(
        df, [('"Lone', None, "tt1"), ("NA", None, "tt2"), (" a\\ ", "1894", "tt3")]
    )


def test_rejects_file_missing_required_column(spark, tmp_path):
    with pytest.raises(MissingColumnsError, match="primary_title"):
        read_delimited(
            spark,
            write_lines(tmp_path / "t.csv", ["tconst,genres", "tt1,War"]),
            TITLE_SCHEMA,
        )


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    write_lines(tmp_path / "a.csv", ["tconst,primaryTitle", "tt1,A"])
    write_lines(tmp_path / "b.csv", ["primaryTitle,tconst", "B,tt2"])
    with pytest.raises(Exception, match="header does not conform"):
        read_delimited(spark, str(tmp_path), TITLE_SCHEMA).collect()


def test_read_inferred_infers_column_types(spark, tmp_path):
    df = read_inferred(
        spark,
        write_lines(
            tmp_path / "t.csv", ["startYear,score,genres", '1894,7.5,"A,B"', ",8,C"]
        ),
    )
    assert df.dtypes == [
        ("start_year", "int"),
        ("score", "double"),
        ("genres", "string"),
    ]


def test_csv_export_round_trips_arbitrary_text(table, tmp_path):
    rng = random.Random(1)
    fragments = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "é",
        "\x00",
        "#",
        chr(0xFEFF),
        "\\N",
        "NA",
        "null",
    ]
    timestamp = datetime(2025, 3, 3, 1, 2, 3, 456789, timezone.utc)

    def random_text():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(fragments, k=rng.randint(0, 5)))
        )

    rows = [(random_text(), timestamp, random_text()) for _ in range(3000)] + [
        ("x" * 100_000, None, None)
    ]
    output_path = str(tmp_path / "export.csv")
    export_csv(
        table("a string, at timestamp, b string", [("stale", None, None)]), output_path
    )
    assert_same_rows(
        export_csv(table("a string, at timestamp, b string", rows), output_path), rows
    )


def test_single_column_export_preserves_all_rows(table, tmp_path):
    rows = [("a",), (None,), (" ",)]
    assert_same_rows(export_csv(table("x string", rows), str(tmp_path)), rows)


def test_single_file_export_writes_standard_csv(table, tmp_path):
    export_csv(
        table("a string, b int", [('He said "hi, you"', 1), (" x\ny", 2)]),
        str(tmp_path),
        single_file=True,
    )
    (part_file,) = tmp_path.glob("part-*")
    with part_file.open(newline="") as csv_file:
        header, *rows = csv.reader(csv_file)
    assert (header, sorted(rows)) == (
        ["a", "b"],
        [[" x\ny", "2"], ['He said "hi, you"', "1"]],
    )


def test_export_does_not_overwrite_unrelated_files(table, tmp_path):
    notes_path = write_lines(tmp_path / "notes.txt", ["keep me"])
    for output_path in (notes_path, str(tmp_path)):
        with pytest.raises(FileExistsError):
            export_csv(table(TITLE_SCHEMA, []), output_path)
    assert (tmp_path / "notes.txt").read_text() == "keep me\n"


def test_json_lines_use_camel_case_keys_and_preserve_nulls(table, tmp_path):
    write_json_lines(table(TITLE_SCHEMA, [("tt1", None)]), str(tmp_path))
    assert json.loads(
        "".join(part_file.read_text() for part_file in tmp_path.glob("part-*"))
    ) == {"tconst": "tt1", "primaryTitle": None}


def test_projection_uses_source_column_order_and_filter_uses_requested_order(table):
    df = table(
        "tconst string, kind string, year int",
        [("tt1", "short", 1894), ("tt2", "movie", 1892), ("tt3", None, None)],
    )
    assert select_columns(df, ["year", "tconst"]).columns == ["tconst", "year"]
    for predicate in (
        F.col("kind") == "short",
        lambda row: row["kind"].startswith("s"),
        lambda row: row["year"] > 1893,
    ):
        assert_same_rows(
            filter_then_select(df, predicate, ["year", "tconst"]), [(1894, "tt1")]
        )


def test_filter_propagates_missing_column_and_predicate_errors(table, tmp_path):
    df = table(TITLE_SCHEMA, [("tt1", None)])
    with pytest.raises(MissingColumnsError):
        export_filtered(df, lambda row: True, ["title"], str(tmp_path))
    with pytest.raises(Exception, match="TypeError"):
        filter_then_select(df, lambda row: row["tconst"] > 5, ["tconst"]).collect()


@pytest.mark.parametrize(
    "line", ["tt2\t1.0\t9\t30000", "tt2\t9.0", "tt2\t9.0\t20000.0"]
)
def test_read_fails_on_wrong_field_count_or_type(spark, tmp_path, line):
    tsv_path = write_lines(
        tmp_path / "t.tsv", ["tconst\taverageRating\tnumVotes", "tt1\t8.0\t30000", line]
    )
    ratings_df = read_delimited(spark, tsv_path, schemas.TITLE_RATINGS)
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        ratings_df.filter("average_rating > 7").select("num_votes").collect()


def test_csv_is_split_into_partitions_unless_multiline(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    lines = ["tconst,primaryTitle", *['tt1,"A, ""B"""'] * 500]
    single_line_df = read_delimited(
        spark, write_lines(tmp_path / "plain.csv", lines), TITLE_SCHEMA, multiline=None
    )
    assert single_line_df.select(F.spark_partition_id()).distinct().count() > 4
    multiline_df = read_delimited(
        spark,
        write_lines(tmp_path / "t.csv", [*lines, 'tt2,"A', 'B"']),
        TITLE_SCHEMA,
        multiline=None,
    )
    assert_same_rows(multiline_df.distinct(), [("tt1", 'A, "B"'), ("tt2", "A\nB")])


def test_predicate_error_caused_by_null_drops_only_that_row(table):
    df = table(TITLE_SCHEMA, [("tt1", None), ("tt2", "1999")])
    predicates = [
        lambda row: datetime.strptime(row["primary_title"], "%Y"),
        lambda row: {"1999": 1}[row["primary_title"]],
    ]
    for predicate in predicates:
        assert_same_rows(filter_then_select(df, predicate, ["tconst"]), [("tt2",)])
    with pytest.raises(Exception, match="KeyError"):
        filter_then_select(
            df, lambda row: row["primary_title"] or row["mistyped"], ["tconst"]
        ).collect()
