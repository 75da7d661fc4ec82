"""Compute exact tag overlap between many query masks and a catalog, using equi-joins inside the JVM.

The overlap of a query and a movie is a subset of both masks. Enumerating the subsets of every mask turns
the search into a join whose cost is linear in both tables, at any size.

A mask of n tags has 2^n subsets, so the rare masks with very many tags fall back to a join on single
tags, as do searches for very many hits. The fallback produces a row per pair that shares a tag.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelmark.functions.scores import score_sort_key
from reelmark.functions.tags import MAX_TAGS, extract_set_bits, tag_count
from reelmark.operators.ordering import top_n_per_key
from reelmark.operators.partitions import spread, get_task_count
from reelmark.sources.scratch import materialize_bucketed, scratch_path

SEARCH_KEY = ["query_mask", "depth"]
_CANDIDATE = [*SEARCH_KEY, "movie_id", "rating", "shared"]
_FIRST_HALF_TAGS = 4
# A task sorts this many subsets in about 130 MB.
_SUBSETS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class SubsetLimits:
    """Maximum tags per mask and hits per search for the subset join. These limits never affect results."""

    tags: int = 16
    depth: int = 100


DEFAULT_LIMITS = SubsetLimits()


class SubsetIndexCache:
    """Caches the subset index in scratch space across ``find_top_matches`` calls with the same catalog and limits.

    The index is built to the first call's depth. If a later call needs more, it is rebuilt once at the maximum depth.
    """

    def __init__(self, spark: SparkSession):
        self._folder = scratch_path(spark, "subsets")
        self._index: DataFrame | None = None
        self._depth = 0

    def index(
        self, movies: DataFrame, depth: int, tasks: int, limits: SubsetLimits
    ) -> DataFrame:
        if depth > self._depth:
            build_depth = limits.depth if self._depth else depth
            self._index = materialize_bucketed(
                _build_subset_index(movies, build_depth, tasks),
                "subset",
                tasks,
                self._folder,
            )
            self._depth = build_depth
        return self._index.filter(F.col("place") <= depth)


def find_top_matches(
    searches: DataFrame,
    catalog: DataFrame,
    bit_weights: Sequence[float] | None = None,
    limits: SubsetLimits = DEFAULT_LIMITS,
    store: SubsetIndexCache | None = None,
) -> DataFrame:
    """Return the top ``depth`` movies, with ``hit_rank`` and ``score``, per distinct ``query_mask`` and ``depth``.

    The score is the number of shared tags, or the sum of their positive ``bit_weights`` (lowest bit
    first). Ties are broken by higher rating, then lower id. Movies with no shared tags are excluded.
    If ``store`` is given, the catalog's index is reused from earlier calls.
    """
    queries = searches.select(SEARCH_KEY).filter(
        (F.col("query_mask") != 0) & (F.col("depth") > 0)
    )
    movies = catalog.filter(F.col("tag_mask") != 0).select(
        "movie_id", F.col("rating").cast("double"), "tag_mask"
    )
    stats = _collect_workload_stats(queries, movies, limits)
    depth = max(stats.usual_depths, default=1)
    tasks = max(
        get_task_count(searches.sparkSession),
        math.ceil((stats.movie_subsets or 0) / _SUBSETS_PER_TASK),
    )

    def match_by_subsets(
        regular_queries: DataFrame, regular_movies: DataFrame
    ) -> DataFrame:
        if store is None:
            return _select_candidates(
                _join_subsets(
                    regular_queries, _build_subset_index(regular_movies, depth, tasks)
                )
            )
        # A sort-merge join would re-sort the cached index, so use a shuffle hash join if the queries fit in memory.
        use_hash_join = (stats.query_subsets or 0) <= tasks * _SUBSETS_PER_TASK
        index = store.index(regular_movies, depth, tasks, limits)
        score = score_sort_key(_score("subset", bit_weights))
        cutoff_entries = index.filter(F.col("place").isin(stats.usual_depths))
        bounded_queries = _with_score_lower_bound(
            regular_queries, cutoff_entries, score, use_hash_join
        )
        return _select_candidates(
            _join_subsets(bounded_queries, index, use_hash_join).filter(
                score >= F.col("least_score")
            )
        )

    candidates = _compute_overlaps(
        queries.distinct(),
        movies,
        stats,
        limits,
        match_by_subsets,
        lambda pairs: pairs[_CANDIDATE],
    )
    scored = candidates.withColumn("score", _score("shared", bit_weights))
    order = [score_sort_key("score").desc(), F.desc("rating"), "movie_id"]
    ranked = top_n_per_key(scored, SEARCH_KEY, order, stats.depth or 1, "hit_rank")
    return ranked.filter(F.col("hit_rank") <= F.col("depth")).select(
        *SEARCH_KEY, "hit_rank", "movie_id", "score"
    )


def count_matches(
    masks: DataFrame, catalog: DataFrame, limits: SubsetLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return ``movies_any``, ``movies_all`` and ``best_match`` per matched ``query_mask``. Masks must be unique."""

    def count_pairs(pairs: DataFrame) -> DataFrame:
        full_match_count = F.when(
            F.col("shared") == F.col("query_mask"), F.col("movies")
        ).otherwise(0)
        return pairs.select(
            "query_mask", "movies", full_match_count, tag_count("shared")
        )

    queries = masks.filter(F.col("query_mask") != 0).select(
        "query_mask", F.lit(1).alias("depth")
    )
    movies = (
        catalog.filter(F.col("tag_mask") != 0)
        .groupBy("tag_mask")
        .agg(F.count("*").alias("movies"))
    )
    return (
        _compute_overlaps(
            queries,
            movies,
            _collect_workload_stats(queries, catalog, limits),
            limits,
            _count_by_subsets,
            count_pairs,
        )
        .groupBy("query_mask")
        .agg(
            F.sum("movies_any").alias("movies_any"),
            F.sum("movies_all").alias("movies_all"),
            F.max("best_match").alias("best_match"),
        )
    )


def _is_query_within_limits(limits: SubsetLimits) -> Column:
    return (tag_count("query_mask") <= limits.tags) & (F.col("depth") <= limits.depth)


def _is_movie_within_limits(limits: SubsetLimits) -> Column:
    return tag_count("tag_mask") <= limits.tags


def _collect_workload_stats(
    queries: DataFrame, movies: DataFrame, limits: SubsetLimits
) -> Row:
    """Collect the search depths, the subset counts, and whether any query or movie exceeds the limits."""
    combined = queries.unionByName(movies.select("tag_mask"), allowMissingColumns=True)
    return combined.agg(
        F.max("depth").alias("depth"),
        F.collect_set(F.when(_is_query_within_limits(limits), F.col("depth"))).alias(
            "usual_depths"
        ),
        F.sum(
            F.when(_is_query_within_limits(limits), F.pow(2.0, tag_count("query_mask")))
        ).alias("query_subsets"),
        F.sum(
            F.when(_is_movie_within_limits(limits), F.pow(2.0, tag_count("tag_mask")))
        ).alias("movie_subsets"),
        F.bool_or(~_is_query_within_limits(limits)).alias("has_odd_queries"),
        F.bool_or(~_is_movie_within_limits(limits)).alias("has_odd_movies"),
    ).first()


def _compute_overlaps(
    queries: DataFrame,
    movies: DataFrame,
    stats: Row,
    limits: SubsetLimits,
    match_by_subsets: Callable[[DataFrame, DataFrame], DataFrame],
    transform_pairs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Process each query-movie pair once: by subset join if both are within the limits, otherwise by tag join."""
    regular_queries = queries.filter(_is_query_within_limits(limits))
    parts = [
        match_by_subsets(
            regular_queries, movies.filter(_is_movie_within_limits(limits))
        )
    ]
    if stats.has_odd_movies:
        oversized_movies = movies.filter(~_is_movie_within_limits(limits))
        parts.append(
            transform_pairs(
                _join_on_shared_tag(
                    oversized_movies, "tag_mask", regular_queries, "query_mask"
                )
            )
        )
    if stats.has_odd_queries:
        oversized_queries = queries.filter(~_is_query_within_limits(limits))
        parts.append(
            transform_pairs(
                _join_on_shared_tag(oversized_queries, "query_mask", movies, "tag_mask")
            )
        )
    return reduce(DataFrame.union, parts)


def _join_on_shared_tag(
    small_df: DataFrame, small_mask: str, large_df: DataFrame, large_mask: str
) -> DataFrame:
    """Join each overlapping pair once, on its lowest ``shared`` bit. Every tag is a hot key, so all are salted."""
    num_salts = get_task_count(large_df.sparkSession)

    def explode_and_salt(rows: DataFrame, mask: str, salt: Column) -> DataFrame:
        return spread(
            rows.withColumn("bit", F.explode(extract_set_bits(mask))).withColumn(
                "salt", salt
            ),
            "bit",
            "salt",
        )

    replicated = explode_and_salt(
        small_df, small_mask, F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    salted = explode_and_salt(
        large_df, large_mask, F.pmod(F.hash(*large_df.columns), F.lit(num_salts))
    )
    shared = F.col(small_mask).bitwiseAND(F.col(large_mask))
    pairs = salted.join(replicated.hint("merge"), ["bit", "salt"])
    return pairs.filter(F.col("bit") == shared.bitwiseAND(-shared)).withColumn(
        "shared", shared
    )


def _score(mask: str, bit_weights: Sequence[float] | None) -> Column:
    if bit_weights is None:
        return F.bit_count(mask).cast("long")
    return F.expr(
        " + ".join(
            f"getbit({mask}, {bit}) * {weight!r}D"
            for bit, weight in enumerate(bit_weights)
        )
    )


def _with_subsets(rows: DataFrame, mask: str, tasks: int | None = None) -> DataFrame:
    """Explode each mask into one row per non-empty ``subset``. Only each half's subsets are built as arrays."""

    def enumerate_subsets(start: int, length: int) -> Column:
        merge_expr = (
            "(found, bit) -> concat(found, transform(found, subset -> subset | bit))"
        )
        return F.expr(
            f"aggregate(slice(bits, {start}, {length}), array(0L), {merge_expr})"
        )

    halves = {
        "high": enumerate_subsets(1, _FIRST_HALF_TAGS),
        "low": enumerate_subsets(_FIRST_HALF_TAGS + 1, MAX_TAGS),
    }
    return (
        rows.repartition(
            tasks or get_task_count(rows.sparkSession), F.xxhash64(*rows.columns)
        )
        .withColumn("bits", extract_set_bits(mask))
        .withColumns(halves)
        .withColumn("high", F.explode_outer("high"))
        .withColumn("low", F.explode_outer("low"))
        .selectExpr(*rows.columns, "high | low AS subset")
        .filter("subset <> 0")
    )


def _join_subsets(
    queries: DataFrame, subset_table: DataFrame, use_hash_join: bool = False
) -> DataFrame:
    """Force a shuffle join on ``subset``. Spark sizes an exploded table like its input and might broadcast it.

    ``subset_table`` keeps its existing partitioning. No subset can skew the join, since the queries are
    distinct: many masks can only share a subset by having additional tags, each of which doubles their rows.
    """
    return (
        _with_subsets(queries, "query_mask")
        .hint("shuffle_hash" if use_hash_join else "merge")
        .join(subset_table, "subset")
    )


def _build_subset_index(movies: DataFrame, depth: int, tasks: int) -> DataFrame:
    """Index the ``depth`` top-rated movies per ``subset``, with their rank as ``place``, in ``tasks`` partitions.

    Each mask is first limited to ``depth`` movies to prevent skew on any subset. After that, subsets
    rarely repeat within a task, so they are sorted only once, after the shuffle.
    """
    order = [F.desc("rating"), "movie_id"]
    candidates = top_n_per_key(movies, ["tag_mask"], order, depth, "place").drop(
        "place"
    )
    subsets = _with_subsets(candidates, "tag_mask", tasks).repartition(tasks, "subset")
    return top_n_per_key(subsets, ["subset"], order, depth, "place")


def _with_score_lower_bound(
    queries: DataFrame, index: DataFrame, score: Column, use_hash_join: bool
) -> DataFrame:
    """Add ``least_score``, a lower bound for each query's hits: the score of its best subset with ``depth`` movies."""
    # A plain equality would become a second join key, and make Spark shuffle the index.
    subsets_at_depth = _join_subsets(queries, index, use_hash_join).filter(
        "place - depth = 0"
    )
    bounds = subsets_at_depth.select(*SEARCH_KEY, score.alias("least_score")).union(
        queries.select(*SEARCH_KEY, F.lit(0))
    )
    return bounds.groupBy(SEARCH_KEY).agg(F.max("least_score").alias("least_score"))


def _select_candidates(joined: DataFrame) -> DataFrame:
    """Select candidate hits from the join of the query subsets and the index.

    A hit is always indexed under the tags it shares with the query, because every movie that outranks
    it there shares at least those tags and so outranks it in the result too. Its matches on smaller
    subsets are filtered out, so there are no duplicates.
    """
    return (
        joined.filter("place <= depth AND query_mask & tag_mask = subset")
        .withColumnRenamed("subset", "shared")
        .select(_CANDIDATE)
    )


def _count_by_subsets(queries: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the inclusion-exclusion terms for coverage from the movie count of each subset."""
    subset_counts = (
        _with_subsets(movies, "tag_mask")
        .groupBy("subset")
        .agg(F.sum("movies").alias("movies"))
    )
    subset_size = tag_count("subset")
    movie_count = F.col("movies")
    return _join_subsets(queries, subset_counts).select(
        "query_mask",
        F.when(subset_size % 2 == 1, movie_count)
        .otherwise(-movie_count)
        .alias("movies_any"),
        F.when(F.col("subset") == F.col("query_mask"), movie_count)
        .otherwise(0)
        .alias("movies_all"),
        subset_size.alias("best_match"),
    )
