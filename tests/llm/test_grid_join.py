from collections import Counter

import numpy as np
import pytest

from reelmark.llm import grid_join, queries
from reelmark.llm.grid_join import link_near_vectors
from tests.llm.graphs import find_connected_components

SCHEMA = "vec_id long, embedding array<double>"


def brute_force(vectors, min_cosine):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), root, root == vec_id)
        for vec_id, root in roots.items()
    ]


def collect_results(result_df):
    return [
        tuple(row)
        for row in result_df.select(
            "vec_id", "n_links", "component_id", "kept"
        ).collect()
    ]


@pytest.mark.parametrize(
    ("components", "min_cosine", "block_rows"), [(3, 0.997, 40), (24, 0.95, 600)]
)
def test_links_match_brute_force(table, components, min_cosine, block_rows):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, components))
    dense_cluster = vectors[0] + rng.normal(0, 0.2, (300, components))
    vectors = rng.permutation(
        np.vstack([vectors, dense_cluster, vectors[:20], 5 * vectors[:20]])
    )
    result_df = link_near_vectors(
        table(SCHEMA, list(enumerate(vectors.tolist()))),
        min_cosine,
        block_rows=block_rows,
    )
    assert sorted(collect_results(result_df)) == brute_force(vectors, min_cosine)


def test_distant_blocks_are_never_joined(table):
    blocks_df = table(
        "block long, point array<double>",
        [(block, [0.4 * block, 0.0]) for block in range(20)],
    )
    pairs = {
        tuple(pair)
        for pair in grid_join._find_candidate_block_pairs(
            blocks_df, 20, reach=0.5
        ).collect()
    }
    assert pairs == {
        (left, right) for left in range(20) for right in (left, left + 1) if right < 20
    }


def test_block_size_scales_with_row_count_up_to_byte_limit():
    assert [
        grid_join._choose_block_size(count, 64, tasks=8)
        for count in (0, 50_000, 200_000)
    ] == [4_096, 10_000, 40_000]
    for dimensions in (64, 4_096):
        block_bytes = (
            8 * dimensions * grid_join._choose_block_size(10**10, dimensions, tasks=8)
        )
        assert grid_join.BLOCK_BYTES / 2 < block_bytes <= grid_join.BLOCK_BYTES


@pytest.mark.parametrize("components", [5, 32, 80])
def test_sketches_give_upper_bound_on_cosine_similarity(components):
    rng = np.random.default_rng(4)
    axes = np.linalg.qr(rng.normal(size=(32, 12))).Q
    vectors = rng.normal(size=(20, components)).repeat(10, axis=0) + rng.normal(
        0, 0.2, (200, components)
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    sketches = grid_join._compute_sketches(unit_vectors, axes)
    assert (
        sketches @ sketches.T
        >= unit_vectors @ unit_vectors.T - grid_join._SKETCH_MARGIN
    ).all()
    assert (sketches @ sketches.T < grid_join.MIN_COSINE).mean() > 0.8


def test_handles_edge_case_vectors_ids_and_column_collisions(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [
        *enumerate(invalid_vectors + invalid_vectors),
        (None, [1.0, 0.0]),
        (30, [1.0, 0.0, 0.0]),
    ]
    rows += [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, -0.0]),
        (22, [1e-300, 0.0]),
    ]
    vectors_df = table(f"{SCHEMA}, id int, kept int", [(*row, 7, 8) for row in rows])
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), None, 30]]
    expected += [(vec_id, 3, 20, vec_id == 20) for vec_id in (20, 20, 21, 22)]
    assert Counter(
        collect_results(link_near_vectors(vectors_df).filter("id = 7"))
    ) == Counter(expected)


def test_handles_empty_table(table):
    assert link_near_vectors(table(SCHEMA, [])).count() == 0


def test_query_matches_brute_force(spark, sample):
    vectors = [
        row.embedding
        for row in queries.read_table(spark, sample, "embeddings")
        .orderBy("vec_id")
        .collect()
    ]
    assert sorted(
        collect_results(queries.near_duplicate_embeddings(spark, sample))
    ) == brute_force(np.array(vectors), 0.95)
