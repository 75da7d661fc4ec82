import pytest

from reelmark.functions.ratings import TopRatedThresholds
from reelmark.jobs.ratings import RatingsStore
from reelmark.operators.ranking import rank_movies
from reelmark.operators.rating_changes import build_rating_periods
from reelmark.plans.ratings import MERGE_RATING_UPDATES_SQL, RATING_HISTORY_SQL
from reelmark.sources import schemas
from reelmark.sources.warehouse import Warehouse
from tests.awkward_tables import generate_edge_case_tables
from tests.comparison import assert_matches_sql, assert_same_rows


@pytest.fixture
def dumps(table):
    rating_rows = [
        ("A", 8.0, 30_000),
        ("B", 9.0, 40_000),
        ("C", 7.0, 50_000),
        ("D", 9.0, 10_000),
        ("E", None, 50_000),
    ]
    return (
        table(
            schemas.BASIC_TITLES,
            [(tconst, "movie", tconst, "2001", None) for tconst in "ABCDEF"],
        ),
        table(schemas.TITLE_RATINGS, rating_rows),
        table(schemas.CREW, [("A", "nm1", "actor", None, None)] * 3),
    )


@pytest.mark.parametrize(
    ("mean_per_title", "first", "second"), [(False, 8.0625, 8.85), (True, 8.125, 8.9)]
)
def test_prior_mean_is_weighted_by_credits_unless_mean_per_title(
    dumps, mean_per_title, first, second
):
    ranked_df = rank_movies(*dumps, mean_per_title=mean_per_title).select(
        "tconst", "nconst", "weighted_rating"
    )
    assert_same_rows(ranked_df, [("A", "nm1", first)] * 3 + [("B", None, second)])


def test_ranking_is_empty_when_no_movie_meets_thresholds(dumps):
    ranked_df = rank_movies(*dumps, TopRatedThresholds(min_rating=9.5))
    assert ranked_df.isEmpty() and ranked_df.columns == schemas.RANKED_MOVIES.names


def test_merge_is_idempotent_and_handles_out_of_order_updates(
    spark, table, awkward_warehouse, tmp_path
):
    updates = sorted(
        generate_edge_case_tables()["rating_updates"],
        key=lambda update: update[5],
        reverse=True,
    )
    store = RatingsStore(spark, str(tmp_path)).create(
        Warehouse(spark, awkward_warehouse).ratings
    )
    for batch in (updates[:120], updates[120:], updates[60:200]):
        store.merge(table(schemas.RATING_UPDATES, batch))
    assert_matches_sql(store.read(), MERGE_RATING_UPDATES_SQL, awkward_warehouse)


@pytest.mark.parametrize("slot_seconds", [7_000, 10**9])
def test_rating_history_is_independent_of_time_bucket_size(
    spark, awkward_warehouse, slot_seconds
):
    periods_df = build_rating_periods(
        Warehouse(spark, awkward_warehouse).updates, slot_seconds
    )
    assert_matches_sql(periods_df, RATING_HISTORY_SQL, awkward_warehouse)
