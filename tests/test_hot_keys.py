"""Data skew tests: a hot key with a third of the rows must not be processed by a single task."""

import pytest
from pyspark.sql import functions as F

from reelmark.operators.credits import find_repeat_collaborations
from reelmark.operators.hits import render_pages, exclude_self_matches
from reelmark.operators.joins import find_hot_keys, lookup
from reelmark.operators.ordering import number_rows_per_key, number_rows, top_n_per_key
from reelmark.operators.ranking import rank_movies
from reelmark.operators.tagging import tag_rows
from reelmark.operators.vector_search import join_hits_to_requests
from reelmark.plans.ranking import top_rated_movies
from reelmark.plans.search import search_by_tags
from reelmark.sources import schemas
from tests.comparison import assert_same_rows, assert_same_table, physical_plan

ROWS = 90_000


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame skewed on ``key``, with the session's size thresholds scaled down to match."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 3000)
    return spark.range(ROWS, numPartitions=12).withColumn("key", key.cast("string"))


def largest_task_share(df):
    partition_sizes = (
        df.select(F.spark_partition_id().alias("task"), *df.columns)
        .toArrow()["task"]
        .value_counts()
    )
    row_counts = partition_sizes.field("counts").to_pylist()
    assert sum(row_counts) == ROWS
    return max(row_counts) / ROWS


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_splits_skewed_partition_unlike_plain_join(skewed, how):
    totals_df = (
        skewed.groupBy("key").agg(F.sum("id").alias("total")).filter(F.col("total") > 0)
    )
    assert largest_task_share(skewed.join(totals_df, "key", how)) >= 1 / 3
    assert largest_task_share(lookup(skewed, totals_df, "key", how)) < 0.1


def test_lookup_matches_null_join_keys(table):
    df = table("key int", [(None,), (0,), (1,)])
    names_df = table("key int, name string", [(None, "none"), (1, "one")])
    assert_same_rows(
        lookup(df, names_df, "key", "left"), [(None, "none"), (0, None), (1, "one")]
    )


@pytest.fixture
def without_adaptive_help(configure):
    configure({"spark.sql.adaptive.enabled": "false"})


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_distributes_sampled_hot_key_without_changing_results(
    table, skewed, without_adaptive_help, how
):
    hot_keys = find_hot_keys(skewed, "key")
    assert len(hot_keys) == 1
    lookup_df = table(
        "key string, note int", [("0", 1), ("0", 2), ("1", 3), ("unused", 4)]
    )
    assert_same_table(
        lookup(skewed, lookup_df, "key", how, hot_keys).toArrow(),
        lookup(skewed, lookup_df, "key", how).toArrow(),
    )
    keys_df = (
        table("key string", [("unused",)])
        if how == "left_anti"
        else skewed.select("key").distinct()
    )
    assert largest_task_share(lookup(skewed, keys_df, "key", how, hot_keys)) < 0.1


def test_tagging_distributes_hot_title_across_partitions(
    skewed, without_adaptive_help, tagger
):
    ranked_df = skewed.select(
        "id",
        F.col("key").alias("primary_title"),
        F.lit(None).cast("int").alias("start_year"),
    )
    tagged_df = tag_rows(ranked_df, tagger)
    assert (
        largest_task_share(tagged_df) < 0.1
        and tagged_df.filter("NOT failed").count() == ROWS
    )


def test_ranking_distributes_hot_title_across_partitions(skewed, without_adaptive_help):
    def project_to_schema(df, schema, **columns):
        return df.select(
            [
                columns.get(field.name, F.lit(None))
                .cast(field.dataType)
                .alias(field.name)
                for field in schema
            ]
        )

    movies_df = skewed.select("key").distinct()
    tconst = F.col("key")
    ranked_df = rank_movies(
        project_to_schema(
            movies_df, schemas.BASIC_TITLES, tconst=tconst, title_type=F.lit("movie")
        ),
        project_to_schema(
            movies_df,
            schemas.TITLE_RATINGS,
            tconst=tconst,
            average_rating=F.lit(8),
            num_votes=F.lit(20_000),
        ),
        project_to_schema(skewed, schemas.CREW, tconst=tconst, nconst=F.col("id")),
    )
    assert largest_task_share(ranked_df) < 0.1


def test_hot_query_results_are_distributed_across_partitions(
    skewed, without_adaptive_help
):
    requests_df = skewed.toDF("request_id", "query_key")
    hit_columns = {"hit_rank": F.lit(1), "score": F.lit(0.5), "payload": F.lit("text")}
    hits_df = requests_df.select("query_key").distinct().withColumns(hit_columns)
    assert largest_task_share(join_hits_to_requests(hits_df, requests_df)) < 0.1
    assert largest_task_share(render_pages(requests_df, hits_df, "query_key")) < 0.1
    filtered_df = exclude_self_matches(
        requests_df,
        hits_df.withColumn("request_id", F.lit(-1)),
        "query_key",
        "request_id",
        1,
    )
    assert largest_task_share(filtered_df) < 0.1


def test_top_n_per_key_applies_limit_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in physical_plan(
        top_n_per_key(skewed, ["key"], ["id"], 3, "place")
    )


def test_row_numbering_avoids_window_functions(skewed):
    numbered_df, row_count = number_rows(skewed, [F.desc("id")], "number", start=2**40)
    assert (
        row_count == ROWS
        and numbered_df.filter(
            F.col("number") + F.col("id") != 2**40 + ROWS - 1
        ).isEmpty()
    )
    hot_key_df = number_rows_per_key(skewed, ["key"], ["id"], "number").filter(
        F.col("key") == "0"
    )
    assert "Window" not in physical_plan(hot_key_df)
    assert hot_key_df.filter(F.col("number") == F.col("id") / 3 + 1).count() == ROWS / 3


def test_repeat_collaborations_avoid_join_explosion_on_hot_title(spark, table):
    """Joining all pairs would produce 400 million rows. Each director has one repeat collaborator."""
    credits_df = spark.range(40_000).select(
        F.col("id").cast("string").alias("nconst"),
        F.when(F.col("id") % 2 == 0, "director").otherwise("actor").alias("category"),
        F.explode(
            F.array(F.lit("crowd"), F.floor(F.col("id") / 2).cast("string"))
        ).alias("tconst"),
    )
    titles_df = credits_df.select(
        "tconst", F.lit("movie").alias("title_type")
    ).distinct()
    pairs_df = find_repeat_collaborations(
        titles_df, table(schemas.TITLE_RATINGS, [("crowd", 8.0, 20_000)]), credits_df
    )
    assert_same_rows(
        pairs_df, [(str(i), str(i + 1), 2, 1, 8.0) for i in range(0, 40_000, 2)]
    )


def test_filters_are_pushed_down_to_parquet_scans(spark, configure, awkward_warehouse):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = physical_plan(top_rated_movies(spark, awkward_warehouse))
    assert all(
        predicate in plan
        for predicate in ("EqualTo(title_type,movie)", "GreaterThan(num_votes,10000)")
    )
    assert "original_title" not in plan


def test_single_search_avoids_shuffle(spark, awkward_warehouse):
    plan = physical_plan(search_by_tags(spark, awkward_warehouse))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
