"""Test reports and searches against hand-calculated results on a small synthetic warehouse."""

from datetime import timedelta
from decimal import Decimal
from math import log2

import pytest

from reelmark.functions.default_tags import DEFAULT_VOCABULARY
from reelmark.models.offline import hashing_embedder
from reelmark.operators.search_quality import compare_methods
from reelmark.sources.schemas import TABLES
from tests.awkward_tables import START, write_tables
from tests.comparison import assert_same_rows

A, B, C, D = DEFAULT_VOCABULARY.tags[:4]
SUNDAY, MONDAY = START, START + timedelta(hours=3)
EMBED = hashing_embedder().connect()


def rows(table_name, columns, values):
    """Build rows matching the table schema, filling unspecified columns with nulls."""
    return [
        tuple(
            map(
                dict(zip(columns.split(), row, strict=True)).get,
                TABLES[table_name].names,
            )
        )
        for row in values
    ]


TABLE_DATA = {
    "title_basics": (
        "tconst title_type primary_title start_year genres",
        [
            ("t1", "movie", "One", "1994", "Drama, War,Drama"),
            ("t2", "movie", "Two", "1999", "Drama"),
            ("t3", "movie", "\\N", "19??", None),
            ("t4", "", "Four", "", None),
        ],
    ),
    "title_ratings": (
        "tconst average_rating num_votes",
        [
            ("t1", 9.0, 30_000),
            ("t2", 8.0, 70_000),
            ("t3", 7.0, None),
            ("t9", 9.0, 50_000),
        ],
    ),
    "title_credits": (
        "tconst ordering nconst category",
        [
            *[("t1", 1, "n9", "actor")] * 2,
            ("t1", 2, "n1", "actress"),
            ("t1", 3, "n2", "director"),
            ("t2", 1, "n2", "director"),
            ("t9", 1, "n2", "director"),
            ("t9", 2, "n3", "director"),
        ],
    ),
    "rating_updates": (
        "update_id tconst num_votes withdrawn changed_at",
        [
            (1, "t1", 30_500, False, SUNDAY),
            (2, "t1", 30_100, False, SUNDAY),
            (3, "t1", 30_150, False, MONDAY),
            (4, "t2", 69_000, False, MONDAY),
            (5, "t3", 60, False, MONDAY),
            (6, "t3", 999, True, MONDAY),
        ],
    ),
    "movie_catalog": (
        "movie_id title release_year rating tag_mask",
        [
            (1, "One", 1994, Decimal("8.95"), DEFAULT_VOCABULARY.mask_of([A, B, C])),
            (2, "Two", 1999, Decimal(7), DEFAULT_VOCABULARY.mask_of([A, B])),
            (3, "Other", 2000, Decimal(9), DEFAULT_VOCABULARY.mask_of([A, B])),
            (4, "Lone", 2000, Decimal(5), DEFAULT_VOCABULARY.mask_of([D])),
        ],
    ),
    "movie_vectors": (
        "point_id collection_name movie_id embedding",
        [
            (point_id, "movies", movie_id, EMBED(C))
            for point_id, movie_id in enumerate([2, 2, 99, 1], 1)
        ],
    ),
    "search_requests": (
        "request_id visitor_id query_tags max_hits query_text query_vector",
        [
            *[(1, 7, [A, C], 2, C, EMBED(C))] * 2,
            (2, 7, [B], None, "?", None),
            (3, None, [" Grim"], 1, None, None),
        ],
    ),
    "model_answers": (
        "answer_id title release_year final_answer latency_ms answered_at",
        [
            (1, "One", 1994, f"{A}, {B}", 1_000, START),
            (2, "One", 1994, A, 6_200, START),
        ],
    ),
    "tagged_movies": (
        "line_id primary_title start_year",
        [
            (1, "One", "1994"),
            (2, "X", "2000"),
            (3, "X", "2000"),
            (4, "X", "1999"),
            (5, None, None),
        ],
    ),
}
IDEAL_DCG = 2 + 1 / log2(3) + 1 / 2


@pytest.fixture(scope="module")
def warehouse(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tiny"),
        {name: rows(name, *spec) for name, spec in TABLE_DATA.items()},
    )


def test_compare_methods_averages_metrics_per_method(table):
    score_rows = [("tags", 5, 0.5), ("tags", 0, 0.0), ("vector", 1, None)]
    scores_df = table("method string, hit_count int, ndcg double", score_rows)
    assert_same_rows(
        compare_methods(scores_df), [("tags", 2, 0.25, 0.5), ("vector", 1, None, 0.0)]
    )
