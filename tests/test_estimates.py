"""Check that sketch estimates stay within their documented error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from reelmark.plans import sql
from reelmark.plans.ranking import approx_vote_quantiles
from reelmark.plans.search import approx_popular_searches
from tests.comparison import fetch_sql_rows


@pytest.fixture(params=["awkward", "sf0.1"])
def folder(request, data_root, awkward_warehouse):
    return (
        awkward_warehouse
        if request.param == "awkward"
        else str(data_root / request.param)
    )


def test_approx_vote_quantiles_are_within_error_bounds(spark, folder):
    exact_sql = f"""
        SELECT coalesce({sql.null_if_missing('title_type')}, 'unknown'), list(num_votes ORDER BY num_votes)
        FROM title_basics JOIN title_ratings USING (tconst) WHERE num_votes IS NOT NULL GROUP BY 1"""
    votes = dict(fetch_sql_rows(exact_sql, folder))
    rows = approx_vote_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == [
        (title_type, pct)
        for title_type in sorted(votes)
        for pct in (50, 75, 90, 95, 99)
    ]
    for title_type, pct, num_titles, value in rows:
        min_rank = bisect_left(votes[title_type], value) + 1
        max_rank = bisect_right(votes[title_type], value)
        tolerance = 0.001 * num_titles + 1
        assert (
            num_titles == len(votes[title_type])
            and min_rank <= max_rank
            and min_rank - tolerance <= num_titles * pct / 100 <= max_rank + tolerance
        )


def test_approx_popular_searches_are_within_error_bounds(spark, folder):
    exact_sql = f"SELECT {sql.mask('query_tags')} AS mask, count(*) FROM {sql.REQUESTS}, {sql.WORD_LISTS} GROUP BY 1"
    exact_counts = {
        mask: count for mask, count in fetch_sql_rows(exact_sql, folder) if mask
    }
    total = sum(exact_counts.values())
    approx_counts = dict(approx_popular_searches(spark, folder).collect())
    assert {
        mask for mask, count in exact_counts.items() if count >= 0.005 * total
    } <= set(approx_counts)
    assert all(
        exact_counts[mask] >= 0.004 * total
        and abs(count - exact_counts[mask]) <= 0.001 * total
        for mask, count in approx_counts.items()
    )
