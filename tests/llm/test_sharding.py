import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from reelmark.llm import queries, sharding
from reelmark.llm.sharding import (
    draw_hypergeometric,
    sample_transfer_counts,
    shuffle_into_shards,
    write_shards,
)


def assert_exact_shards(rows, num_shards):
    expected_positions = [
        (index % num_shards, index // num_shards) for index in range(len(rows))
    ]
    assert sorted((row.shard, row.slot) for row in rows) == sorted(expected_positions)


def test_transfer_matrix_preserves_marginals_above_one_billion_rows():
    source_sizes = np.array([0, 7, 3, 10, 1]) * 10**9
    target_sizes = np.array([7, 7, 7]) * 10**9
    matrix = np.array(
        [
            sample_transfer_counts(source, source_sizes, target_sizes, seed=1)
            for source in range(len(source_sizes))
        ]
    )
    assert (
        matrix.sum(axis=1).tolist() == source_sizes.tolist()
        and matrix.sum(axis=0).tolist() == target_sizes.tolist()
    )


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(2)
    counts = Counter(
        draw_hypergeometric(rng, np.array([2, 3]), 2)[0] for _ in range(5_000)
    )
    assert np.allclose(
        [counts[outcome] / 5_000 for outcome in range(3)], [0.3, 0.6, 0.1], atol=0.025
    )


def test_permutations_are_uniformly_distributed():
    source_positions = pa.StructArray.from_arrays(
        [[0, 0, 1, 2], [0, 1, 0, 0]], ["source", "rank"]
    )
    permutation_counts = Counter()
    for seed in range(2_400):
        sort_keys = sharding._make_target_assigner(np.array([2, 1, 1]), 2, seed)(
            source_positions
        ).flatten()
        permutation_counts[tuple(np.lexsort(sort_keys[::-1]))] += 1
    # The 99.9th percentile of the chi-squared distribution with 23 degrees of freedom is 49.7.
    assert (
        len(permutation_counts) == 24
        and sum((count - 100) ** 2 / 100 for count in permutation_counts.values())
        < 49.7
    )


def test_shard_assignment_depends_on_seed_not_partitioning(documents):
    docs_df = documents(["same"] * 200 + [str(number) for number in range(303)])
    baseline, repartitioned, reseeded = (
        sorted(shuffle_into_shards(df, 7, seed, rows_per_partition=20).collect())
        for df, seed in [(docs_df, 1), (docs_df.repartition(9), 1), (docs_df, 2)]
    )
    assert_exact_shards(baseline, 7)
    assert [row.doc_id for row in baseline] == list(
        range(503)
    ) and baseline == repartitioned != reseeded


def test_handles_edge_case_rows_and_column_collisions(table):
    rows = [
        (None, None, None, 1, 2),
        (1, "", {"a": 1}, 1, 2),
        *[(2, "x" * 500_000, {}, 1, 2)] * 3,
    ]
    docs_df = table(
        "doc_id long, text string, `a.b` map<string, int>, shard int, _ticket int", rows
    )
    sharded_rows = shuffle_into_shards(docs_df, 40).collect()
    assert_exact_shards(sharded_rows, 40)
    assert Counter((row.doc_id, row["_ticket"]) for row in sharded_rows) == {
        (None, 2): 1,
        (1, 2): 1,
        (2, 2): 3,
    }


def test_handles_empty_table(documents):
    assert shuffle_into_shards(documents([]), 3).collect() == []


def test_written_shards_contain_all_texts(spark, documents, tmp_path):
    write_shards(documents("abcdefg"), str(tmp_path / "shards"), 3)
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert_exact_shards(rows, 3)
    assert sorted(row.text for row in rows) == list("abcdefg")


def test_query_lists_every_document(spark, sample, sample_documents):
    rows = queries.document_shards(spark, sample).collect()
    assert_exact_shards(rows, 40)
    encoded = {row["doc_id"]: row["text"].encode() for row in sample_documents}
    expected = {
        (doc_id, len(data) + 16, zlib.crc32(data), "rows")
        for doc_id, data in encoded.items()
    }
    assert {tuple(row[:4]) for row in rows} == expected
