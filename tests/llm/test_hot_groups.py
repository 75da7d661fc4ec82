"""Check that salting hot keys preserves results when a third of the rows are exact or near duplicates of one row."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmark.llm.frames import split_groups_by_weight
from reelmark.llm.grid_join import link_near_vectors
from reelmark.llm.jaccard_join import SimilarityConfig, group_near_duplicates
from reelmark.llm.substring_dedup import remove_duplicate_substrings
from reelmark.operators import joins
from tests.llm import test_grid_join, test_jaccard_join, test_substring_dedup


@pytest.fixture(autouse=True)
def scaled_down_limits(monkeypatch, configure):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def texts(words):
    base_words = words(60)
    near_duplicates = [
        base_words[:position] + words(1) + base_words[position:]
        for position in range(0, 60, 2)
    ]
    return [
        " ".join(text)
        for text in [
            *[base_words] * 30,
            *near_duplicates,
            *(words(40) for _ in range(120)),
        ]
    ]


def test_hot_group_is_split_evenly(spark):
    group_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    salted_df, parts_df = split_groups_by_weight(
        spark.range(30_000).withColumns({"home": group_key, "weight": F.lit(1)}),
        "home",
        500,
    )
    size_stats = (
        salted_df.groupBy("home", "part")
        .count()
        .agg(F.count("*"), F.sum("count"), F.max("count"))
        .first()
    )
    assert size_stats[:2] == (parts_df.count(), 30_000) and size_stats[2] < 600


def test_substring_dedup_with_skewed_keys(documents, texts):
    result_df = remove_duplicate_substrings(documents(texts), bucket_bytes=1_500)
    assert test_substring_dedup.outcomes(result_df) == list(
        test_substring_dedup.brute_force(texts, 200)
    )


def test_near_duplicate_documents_with_skewed_keys(documents, texts):
    similarity = SimilarityConfig(4, 0.9, block_tokens=2_000)
    actual = test_jaccard_join.outcomes(
        group_near_duplicates(documents(texts), similarity)
    )
    assert actual == test_jaccard_join.brute_force(dict(enumerate(texts)), similarity)


def test_near_duplicate_vectors_with_skewed_keys(table):
    vectors = np.random.default_rng(4).normal(size=(120, 4))
    vectors[::3] = vectors[0]
    result_df = link_near_vectors(
        table(test_grid_join.SCHEMA, list(enumerate(vectors.tolist())))
    )
    assert sorted(
        test_grid_join.collect_results(result_df)
    ) == test_grid_join.brute_force(vectors, 0.95)
