"""Test both tag overlap methods, separately and combined, against a brute-force Python reference."""

import random
from decimal import Decimal

import pytest

from reelmark.functions.default_tags import DEFAULT_VOCABULARY as VOCABULARY
from reelmark.operators import tag_overlap
from reelmark.operators.tag_overlap import (
    SubsetIndexCache,
    SubsetLimits,
    find_top_matches,
    count_matches,
)
from reelmark.operators.tag_search import search
from reelmark.sources.schemas import MOVIE_CATALOG
from tests.comparison import assert_same_rows, physical_plan

METHODS = {
    "usual": SubsetLimits(),
    "single_tags": SubsetLimits(tags=0),
    "subsets": SubsetLimits(depth=1000),
    "mixed": SubsetLimits(tags=4, depth=5),
}
BITS = [0, 1, 2, 3, 7, 20, 31, 32, 33, 50, 51, 62]
WEIGHTS = [0.7 + bit % 3 for bit in range(63)]

rng = random.Random(3)


def random_mask():
    return sum(
        1 << bit for bit in rng.sample(BITS, rng.choice([0, 1, 1, 2, 3, 4, 5, 8]))
    )


MOVIES = [
    (i, "Title", i, Decimal(rng.choice([7, 8, 9])), random_mask()) for i in range(250)
]
SEARCHES = {(random_mask(), rng.choice([0, 1, 3, 5, 20, 400])) for _ in range(120)} | {
    (1 << 40, 5)
}


@pytest.mark.parametrize("weights", [None, WEIGHTS], ids=["counted", "weighted"])
@pytest.mark.parametrize("method", METHODS)
def test_top_matches(table, method, weights):
    def compute_score(overlap_mask):
        return (
            sum(weights[bit] for bit in BITS if overlap_mask >> bit & 1)
            if weights
            else overlap_mask.bit_count()
        )

    expected = []
    for query, depth in SEARCHES:
        scored = [
            (compute_score(mask & query), rating, movie_id)
            for movie_id, _, _, rating, mask in MOVIES
            if mask & query
        ]
        scored.sort(key=lambda hit: (-round(hit[0], 9), -hit[1], hit[2]))
        expected += [
            (query, depth, rank, hit[2], hit[0])
            for rank, hit in enumerate(scored[:depth], 1)
        ]
    searches = table("query_mask long, depth int", SEARCHES)
    assert_same_rows(
        find_top_matches(
            searches, table(MOVIE_CATALOG, MOVIES), weights, METHODS[method]
        ),
        expected,
    )


@pytest.mark.parametrize("method", METHODS)
def test_match_counts(table, method):
    queries = {query for query, _ in SEARCHES}
    expected = []
    for query in queries:
        if overlaps := [mask & query for *_, mask in MOVIES if mask & query]:
            expected.append(
                (
                    query,
                    len(overlaps),
                    overlaps.count(query),
                    max(map(int.bit_count, overlaps)),
                )
            )
    masks = table("query_mask long", zip(queries))
    assert_same_rows(
        count_matches(masks, table(MOVIE_CATALOG, MOVIES), METHODS[method]), expected
    )


def test_any_mask_width_uses_equi_joins_without_python_udfs(table):
    all_tags_mask = (1 << 63) - 1
    catalog = table(
        MOVIE_CATALOG,
        [(1, "All", 1, Decimal(7), all_tags_mask), (2, "Two", 2, Decimal(8), 0b11)],
    )
    hits = find_top_matches(
        table("query_mask long, depth int", [(all_tags_mask, 5), (0b1, 5)]), catalog
    )
    assert_same_rows(
        hits,
        [
            (all_tags_mask, 5, 1, 1, 63),
            (all_tags_mask, 5, 2, 2, 2),
            (0b1, 5, 1, 2, 1),
            (0b1, 5, 2, 1, 1),
        ],
    )
    assert not any(
        operator in physical_plan(hits)
        for operator in ("Arrow", "Python", "NestedLoop", "Cartesian")
    )


def test_each_join_side_is_shuffled_by_subset_once(table):
    hits = find_top_matches(
        table("query_mask long, depth int", [(0b111, 5)]), table(MOVIE_CATALOG, MOVIES)
    )
    shuffles = [
        line for line in physical_plan(hits).splitlines() if "hashpartitioning(" in line
    ]
    assert sum("subset" in line for line in shuffles) == 2


@pytest.mark.parametrize(
    "method, weights", [("usual", WEIGHTS), ("mixed", None)], ids=["weighted", "mixed"]
)
def test_cached_index_supports_varying_search_depths(spark, table, method, weights):
    index_cache = SubsetIndexCache(spark)
    catalog = table(MOVIE_CATALOG, MOVIES)
    limits = METHODS[method]
    for max_depth in (3, 400, 1):
        searches = table("query_mask long, depth int", SEARCHES).filter(
            f"depth <= {max_depth}"
        )
        expected = find_top_matches(
            searches, catalog, weights, METHODS["single_tags"]
        ).collect()
        assert_same_rows(
            find_top_matches(searches, catalog, weights, limits, index_cache), expected
        )
    assert all(table_info.isTemporary for table_info in spark.catalog.listTables())


@pytest.mark.parametrize(
    "query, join", [(0b11, "ShuffledHashJoin"), (0b1111111, "SortMergeJoin")]
)
def test_cached_index_is_partitioned_by_size_and_not_reshuffled(
    spark, table, monkeypatch, query, join
):
    monkeypatch.setattr(tag_overlap, "_SUBSETS_PER_TASK", 10)
    catalog = table(MOVIE_CATALOG, [(1, "Six", 1, Decimal(7), 0b111111)])
    hits = find_top_matches(
        table("query_mask long, depth int", [(query, 5)]),
        catalog,
        store=SubsetIndexCache(spark),
    )
    plan = physical_plan(hits)
    shuffles = [line for line in plan.splitlines() if "hashpartitioning(subset" in line]
    assert len(shuffles) == plan.count(join) == 2 and all(
        ", 7)" in shuffle for shuffle in shuffles
    )
    assert_same_rows(hits, [(query, 5, 1, 1, min(query.bit_count(), 6))])


def test_single_search_ranks_small_catalog_with_aqe_disabled(table, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    catalog = table(MOVIE_CATALOG, [(i, "Title", i, Decimal(i), 1) for i in range(4)])
    hits = search(catalog, VOCABULARY, VOCABULARY.tags[-1:]).select(
        "hit_rank", "movie_id"
    )
    assert_same_rows(hits, [(1, 3), (2, 2), (3, 1), (4, 0)])


def test_unknown_tags_return_hits_only_when_min_match_is_zero(table):
    catalog = table(MOVIE_CATALOG, MOVIES)
    assert search(catalog, VOCABULARY, ["nonlinear", None]).isEmpty()
    top_rated = [(movie_id, 0) for movie_id, _, _, rating, _ in MOVIES if rating == 9][
        :3
    ]
    assert_same_rows(
        search(catalog, VOCABULARY, ["nonlinear"], 3, min_match=0).select(
            "movie_id", "match_count"
        ),
        top_rated,
    )
