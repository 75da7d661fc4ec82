import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from reelmark.jobs.embed import embed_collection
from reelmark.models.base import Model
from reelmark.operators import vector_index, vector_search
from reelmark.operators.embedding import MalformedVectorError
from reelmark.operators.hits import render_pages
from reelmark.operators.tiles import TileLimits
from reelmark.operators.vector_index import IndexSettings
from reelmark.plans import vectors as plans
from reelmark.sources.schemas import MOVIE_VECTORS
from reelmark.sources.warehouse import Warehouse
from tests.awkward_tables import generate_edge_case_tables
from tests.comparison import assert_matches_sql, assert_same_rows, fetch_sql_rows

SMALL_TILES = TileLimits(max_queries=5, max_items=8, min_pairs=1)
REQUEST_SCHEMA = "request_id long, query_text string, collection_name string"
UNIT_VECTOR = [1.0] + [0.0] * 31


def unit(vector):
    vector = np.asarray(vector, np.float64)
    return vector / np.linalg.norm(vector) if vector.any() else None


def hashed(text):
    buckets = [
        zlib.crc32(word.lower().encode()) % 32
        for word in re.findall("[A-Za-z-]+", text or "")
    ]
    return unit(np.bincount(buckets, minlength=32))


def load_collections(warehouse_dir):
    collections = defaultdict(dict)
    for point_id, name, embedding in fetch_sql_rows(
        "SELECT point_id, collection_name, embedding FROM movie_vectors", warehouse_dir
    ):
        if any(embedding):
            collections[name][point_id] = unit(embedding)
    return collections


def check_hits_and_compute_recall(hits, similarities):
    """Validate the count, ranks and scores of approximate hits, and return recall@5 against exact cosine similarity."""
    hits_by_query = defaultdict(list)
    for query_id, rank, point_id, score in sorted(map(tuple, hits.collect())):
        assert rank == len(hits_by_query[query_id]) + 1 and score == pytest.approx(
            similarities[query_id][point_id], abs=1e-9
        )
        hits_by_query[query_id].append((point_id, score))
    in_top_k = []
    for query_id, candidates in similarities.items():
        top_scores = sorted(candidates.values(), reverse=True)[:5]
        scores = list(dict(hits_by_query[query_id]).values())
        assert len(scores) == len(hits_by_query[query_id]) == len(top_scores) and all(
            np.diff(scores) < 1e-9
        )
        in_top_k += [score >= top_scores[-1] - 1e-6 for score in scores]
    return np.mean(in_top_k)


def test_exact_search_is_independent_of_tile_size(spark, awkward_warehouse):
    tables = Warehouse(spark, awkward_warehouse)
    searches = vector_search.prepare_vector_searches(tables.requests)
    points = vector_search.get_searchable_points(tables.points)
    hits = vector_search.find_nearest_neighbors(
        vector_search.deduplicate_queries(searches), points, 5, SMALL_TILES
    )
    expected_sql = f"SELECT * EXCLUDE (title) FROM ({plans.SEARCH_BY_VECTOR_SQL})"
    assert_matches_sql(
        vector_search.join_hits_to_requests(hits, searches),
        expected_sql,
        awkward_warehouse,
    )


def test_text_search_matches_brute_force(spark, awkward_warehouse):
    collections = load_collections(awkward_warehouse)
    expected = []
    requests_sql = "SELECT DISTINCT request_id, query_text, collection_name FROM search_requests WHERE query_text IS NOT NULL"
    for request_id, text, name in fetch_sql_rows(requests_sql, awkward_warehouse):
        points = (
            collections[(name or "").strip() or "movies"]
            if hashed(text) is not None
            else {}
        )
        scored = [
            (point_id, float(point @ hashed(text)))
            for point_id, point in points.items()
        ]
        top_hits = sorted(scored, key=lambda hit: (-round(hit[1], 9), hit[0]))[:5]
        no_hit_rows = [
            (request_id, 0, "no_hits" if text.strip() else "blank", None, None)
        ]
        expected += [
            (request_id, rank, "hit", *hit) for rank, hit in enumerate(top_hits, 1)
        ] or no_hit_rows
    assert_same_rows(
        plans.semantic_search_from_text(spark, awkward_warehouse), expected
    )


def test_embeddings_match_reference_feature_hashing(spark, awkward_warehouse):
    def get_nonzero_components(texts):
        vectors = {
            key: hashed(text) for key, text in texts.items() if hashed(text) is not None
        }
        return [
            (key, index, float(value))
            for key, vector in vectors.items()
            for index, value in enumerate(vector)
            if value
        ]

    tables = generate_edge_case_tables()
    contents = {
        point_id: payload["content"]
        for point_id, *_, payload in tables["movie_vectors"]
        if payload
    }
    assert_same_rows(
        plans.embed_movie_texts(spark, awkward_warehouse),
        get_nonzero_components(contents),
    )
    query_texts = {request[4]: request[4] for request in tables["search_requests"]}
    assert_same_rows(
        plans.embed_request_texts(spark, awkward_warehouse),
        get_nonzero_components(query_texts),
    )


def test_embedding_failures_are_isolated_per_request(table, calls):
    vectors = {"good": UNIT_VECTOR, "short": [1.0], "wordless": None}
    embedder = calls.around(Model("lookup", lambda: vectors.__getitem__))
    requests = table(
        REQUEST_SCHEMA,
        [
            (request_id, text, None)
            for request_id, text in enumerate(
                ["good", "short", "other", "wordless", " "]
            )
        ],
    )
    points = table(
        MOVIE_VECTORS,
        [
            (
                1,
                "movies",
                1,
                UNIT_VECTOR,
                {"title": "A", "release_year": None, "content": "x" * 201},
            )
        ],
    )

    statuses = vector_search.search_texts(requests, points, embedder).select(
        "request_id", "status"
    )
    assert_same_rows(
        statuses, list(enumerate(["hit", "failed", "failed", "no_hits", "blank"]))
    )
    assert sorted(calls.take()) == ["good", "other", "short", "wordless"]

    hit = f"**1. Match (Score: 1.0000)**\n   title: A\n   release_year: None\n   content: {'x' * 200}...\n"
    assert_same_rows(
        vector_search.text_search_pages(requests, points, embedder),
        [
            (0, 1, f"🔍 **Search Results:**\n\n{hit}"),
            (1, 0, "❌ Error: MalformedVectorError"),
            (2, 0, "❌ Error: KeyError"),
            (3, 0, "No similar documents found."),
            (4, 0, "❌ Please enter a search query."),
        ],
    )


def test_non_struct_payload_renders_as_single_line(table):
    hits = table(
        "id int, hit_rank int, score double, payload string", [(1, 1, 0.5, "plain")]
    )
    assert (
        render_pages(table("id int", [(1,)]), hits, "id")
        .first()
        .page.endswith("0.5000)**\n   Content: plain\n")
    )


def test_dimension_mismatch_fails_the_embedding_job(table, tmp_path):
    points = table(
        MOVIE_VECTORS,
        [
            (
                1,
                "movies",
                1,
                UNIT_VECTOR,
                {"title": "A", "release_year": 1, "content": "text"},
            )
        ],
    )
    with pytest.raises(MalformedVectorError):
        embed_collection(
            points,
            str(tmp_path / "new"),
            "new",
            Model("narrow", lambda: lambda text: [1.0]),
        )
    assert not (tmp_path / "new").exists()


@pytest.mark.parametrize("warehouse", ["awkward", "sf0.1"])
def test_approximate_search_meets_recall_target(
    spark, data_root, awkward_warehouse, warehouse
):
    warehouse_dir = (
        awkward_warehouse if warehouse == "awkward" else str(data_root / warehouse)
    )
    collections = load_collections(warehouse_dir)
    similarities = {}
    for request_id, vector, name in fetch_sql_rows(
        "SELECT request_id, query_vector, collection_name FROM search_requests",
        warehouse_dir,
    ):
        vector = np.array(vector or [], np.float64)
        if len(vector) == 32 and np.isfinite(vector).all() and vector.any():
            points = collections[(name or "").strip() or "movies"]
            similarities[request_id] = dict(
                zip(points, np.reshape(list(points.values()), (-1, 32)) @ unit(vector))
            )
    assert (
        check_hits_and_compute_recall(
            plans.approx_search_by_vector(spark, warehouse_dir), similarities
        )
        >= 0.93
    )


def test_neighbours_meet_recall_target_on_unclustered_data_with_duplicates(table):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1500, 32)).astype(np.float32)
    vectors[::3] = vectors[0]
    collection_names = ["alone", "pair", "pair"] + ["movies"] * 1497
    unit_vectors = np.array([unit(vector) for vector in vectors])
    similarities = {
        query_id: {
            point_id: score
            for point_id, score in enumerate(row)
            if point_id != query_id
            and collection_names[point_id] == collection_names[query_id]
        }
        for query_id, row in enumerate((unit_vectors @ unit_vectors.T).tolist())
    }
    points = table(
        MOVIE_VECTORS,
        [
            (point_id, collection_names[point_id], None, vector.tolist(), None)
            for point_id, vector in enumerate(vectors)
        ],
    )
    settings = IndexSettings(
        shard_points=200, tiles=TileLimits(max_queries=400, max_items=150)
    )
    assert (
        check_hits_and_compute_recall(
            vector_index.neighbours(points, settings=settings), similarities
        )
        >= 0.93
    )
