"""Streaming recovery tests: crash each stream after a batch is written but before it is committed, then restart it.

This is the worst-case failure point, because the batch is replayed against tables that already contain it.
"""

import json
from datetime import timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from reelmark.functions.tags import Vocabulary
from reelmark.jobs.catalog import Catalog
from reelmark.jobs.collection import SyncedCollection
from reelmark.jobs.ratings import RatingsStore
from reelmark.models.offline import hashing_embedder
from reelmark.operators import tag_overlap
from reelmark.operators.tagging import NO_SUMMARY
from reelmark.sources import schemas
from reelmark.sources.json_lines import read_json_lines
from reelmark.streaming import catalog, collection, model_health, ratings, searches
from reelmark.streaming.runner import (
    StreamConfig,
    read_text_stream,
    read_parquet_stream,
)
from tests.awkward_tables import START
from tests.comparison import assert_same_rows

VOCABULARY = Vocabulary(("a", "b", "c", "d", "e"))


class CrashAfterWriting(StreamConfig):
    def for_each_batch(self, stream, process_batch, **options):
        def process_then_crash(batch_df, batch_label):
            process_batch(batch_df, batch_label)
            raise InterruptedError("crashed on purpose")

        return super().for_each_batch(stream, process_then_crash, **options)


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def land(landing):
    """Return a function that writes rows to a new landing file: Parquet if given a schema, otherwise JSON Lines."""

    def write(schema, rows):
        path = landing / f"file-{len(list(landing.iterdir()))}"
        if schema:
            pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)
        else:
            path.write_text("".join(json.dumps(row) + "\n" for row in rows))

    return write


@pytest.fixture
def run_with_crash(spark, landing, land, tmp_path):
    def run(start_query, schema, rows_before_crash, rows_after_crash):
        def read_source():
            return (
                read_parquet_stream(spark, str(landing), schema)
                if schema
                else read_text_stream(spark, str(landing))
            )

        checkpoint = str(tmp_path / "checkpoint")
        land(schema, rows_before_crash)
        with pytest.raises(StreamingQueryException, match="crashed on purpose"):
            start_query(read_source(), CrashAfterWriting(checkpoint)).awaitTermination()
        land(schema, rows_after_crash)
        start_query(read_source(), StreamConfig(checkpoint)).awaitTermination()

    return run


def at(minutes, microseconds=0):
    return START + timedelta(minutes=minutes, microseconds=microseconds)


def make_request(request_id, requested_at, tags, logged_at=None, visitor_id=7):
    timestamps = {"requested_at": requested_at, "logged_at": logged_at or requested_at}
    return {
        "request_id": request_id,
        "visitor_id": visitor_id,
        "query_tags": tags,
        **timestamps,
    }


def test_catalog_load(spark, run_with_crash, tmp_path):
    def make_line(line_id, title, summary):
        return {
            "lineId": line_id,
            "primaryTitle": title,
            "startYear": 2001,
            "weightedRating": 8,
            "summary": summary,
        }

    catalog_store = Catalog.create(spark, str(tmp_path / "catalog"), VOCABULARY)
    quarantine_path = str(tmp_path / "refused")
    run_with_crash(
        lambda lines, config: catalog.load_catalog_stream(
            lines, catalog_store, quarantine_path, config
        ),
        None,
        [make_line(2, "A", "a"), make_line(1, "A", "e"), make_line(3, "B", None)],
        [make_line(4, "A", "b"), make_line(5, "B", "d"), make_line(6, None, "a")],
    )
    assert_same_rows(
        catalog_store.read().select("movie_id", "title", "tag_mask"),
        [(1, "A", 1), (2, "B", 2)],
    )
    assert_same_rows(
        spark.read.parquet(quarantine_path).select("line_id", "refusal"),
        [(3, "no_summary"), (6, "no_title")],
    )


def test_committed_batches_are_not_retagged(
    spark, table, landing, land, tagger, calls, tmp_path
):
    ratings_df = table(
        schemas.TITLE_RATINGS,
        [(tconst, 8.0, 20_000) for tconst in ("X", "New", "Held", "Later")],
    )
    catalog_df = table(schemas.MOVIE_CATALOG, [(1, "Held", 2000, Decimal(8), 1)])
    output_path = str(tmp_path / "tagged")
    config = StreamConfig(str(tmp_path / "checkpoint"))
    for names, expected_calls in [(["X", "New", "Held", "Unrated"], 3), (["Later"], 2)]:
        titles = [
            {
                "tconst": name,
                "title_type": "movie",
                "primary_title": name,
                "start_year": "2000",
            }
            for name in names
        ]
        land(schemas.TITLE_BASICS, titles)
        stream_df = read_parquet_stream(spark, str(landing), schemas.TITLE_BASICS)
        catalog.tag_new_movies(
            stream_df, ratings_df, catalog_df, tagger, output_path, config
        ).awaitTermination()
        assert len(calls.take()) == expected_calls
    tagged_df = read_json_lines(spark, output_path, catalog.NEWLY_TAGGED)
    assert_same_rows(
        tagged_df.select("title", tagged_df["summary"] == NO_SUMMARY),
        [("X", True), ("New", False), ("Later", False)],
    )


def test_each_search_is_served_exactly_once(spark, table, run_with_crash, tmp_path):
    movies = table(
        schemas.MOVIE_CATALOG,
        [(1, "A", 2000, Decimal(8), 0b11000), (2, "B", 2000, Decimal(9), 0b10000)],
    )
    hits = searches.hits_table(spark, str(tmp_path / "hits"))
    duplicate_request = make_request(1, at(0), ["a", "b"])
    run_with_crash(
        lambda requests, config: searches.serve_tag_searches(
            requests, movies, VOCABULARY, hits, config
        ),
        schemas.SEARCH_REQUESTS,
        [duplicate_request, duplicate_request],
        [
            duplicate_request,
            make_request(2, at(-9000), ["b"]),
            make_request(3, at(1), ["z"]),
        ],
    )
    assert_same_rows(hits.read(), [(1, 1, 1, 2), (1, 2, 2, 1), (2, 1, 1, 1)])


def test_catalog_index_is_reused_across_batches(
    spark, table, landing, land, tmp_path, monkeypatch
):
    expanded_cols = []
    original_with_subsets = tag_overlap._with_subsets

    def with_subsets_spy(df, mask_col, *args):
        expanded_cols.append(mask_col)
        return original_with_subsets(df, mask_col, *args)

    monkeypatch.setattr(tag_overlap, "_with_subsets", with_subsets_spy)
    movies = table(
        schemas.MOVIE_CATALOG,
        [(1, "A", 2000, Decimal(8), 0b11000), (2, "B", 2000, Decimal(9), 0b10000)],
    )
    hits = searches.hits_table(spark, str(tmp_path / "hits"))
    for request_id, tags in enumerate([["a", "b"], ["b"], ["a"]], 1):
        land(schemas.SEARCH_REQUESTS, [make_request(request_id, at(request_id), tags)])
    requests = read_parquet_stream(
        spark, str(landing), schemas.SEARCH_REQUESTS, files_per_batch=1
    )
    config = StreamConfig(str(tmp_path / "checkpoint"))
    searches.serve_tag_searches(
        requests, movies, VOCABULARY, hits, config
    ).awaitTermination()
    assert_same_rows(
        hits.read(),
        [(1, 1, 1, 2), (1, 2, 2, 1), (2, 1, 1, 1), (3, 1, 2, 1), (3, 2, 1, 1)],
    )
    # Each batch expands its queries into subsets twice: once to compute score bounds and once to find hits.
    assert (expanded_cols.count("query_mask"), expanded_cols.count("tag_mask")) == (
        6,
        1,
    )


def test_late_update_does_not_overwrite_newer_update(
    spark, table, run_with_crash, tmp_path
):
    def make_update(update_id, tconst, rating, minutes):
        rating_fields = {
            "average_rating": rating,
            "num_votes": 30_000,
            "withdrawn": rating is None,
        }
        return {
            "update_id": update_id,
            "tconst": tconst,
            "changed_at": at(minutes),
            **rating_fields,
        }

    titles = table(
        schemas.BASIC_TITLES,
        [(tconst, "movie", None, None, None) for tconst in "ABCDE"],
    )
    store = RatingsStore(spark, str(tmp_path / "ratings"))
    store.create(
        table(schemas.TITLE_RATINGS, [(tconst, 8.0, 30_000) for tconst in "ABCE"])
    )
    top_rated = ratings.top_rated_table(spark, str(tmp_path / "top"))
    run_with_crash(
        lambda updates, config: ratings.maintain_top_rated(
            updates, titles, store, top_rated, config
        ),
        schemas.RATING_UPDATES,
        [make_update(1, "A", None, 10), make_update(2, "B", 9.0, 10)],
        [
            make_update(3, "A", 9.9, 5),
            make_update(4, "B", 2.0, 5),
            make_update(5, "C", 7.0, 5),
            make_update(6, "D", 10.0, 5),
        ],
    )
    assert_same_rows(
        top_rated.read().drop("num_votes"),
        [("B", 9.0, 9.0), ("D", 10.0, 9.75), ("E", 8.0, 8.25)],
    )


def test_demand_quarantines_late_and_null_timestamp_requests(
    spark, run_with_crash, tmp_path
):
    demand = searches.demand_table(spark, str(tmp_path / "demand"))
    quarantine = searches.quarantine_table(spark, str(tmp_path / "aside"))
    on_time = make_request(1, at(0), ["a", "a", " b", None], at(60))
    late = make_request(2, at(0), ["a"], at(60, 1))
    run_with_crash(
        lambda requests, config: searches.count_tag_demand(
            requests, VOCABULARY, demand, quarantine, config
        ),
        schemas.SEARCH_REQUESTS,
        [on_time, late],
        [
            on_time,
            late,
            make_request(3, at(59), ["a"], at(61)),
            make_request(4, at(62), ["b"]),
            make_request(5, None, ["a"], at(63)),
        ],
    )
    assert_same_rows(demand.read(), [(at(0), "a", 2), (at(60), "b", 1)])
    assert_same_rows(quarantine.read().select("request_id"), [(2,), (5,)])


def test_demand_includes_file_arriving_six_days_late(spark, landing, land, tmp_path):
    demand = searches.demand_table(spark, str(tmp_path / "demand"))
    quarantine = searches.quarantine_table(spark, str(tmp_path / "aside"))
    six_days_later = at(6 * 24 * 60)
    config = StreamConfig(str(tmp_path / "checkpoint"))
    for request_id, event_time in enumerate([six_days_later, six_days_later, at(0)]):
        land(schemas.SEARCH_REQUESTS, [make_request(request_id, event_time, ["a"])])
        stream_df = read_parquet_stream(spark, str(landing), schemas.SEARCH_REQUESTS)
        searches.count_tag_demand(
            stream_df, VOCABULARY, demand, quarantine, config
        ).awaitTermination()
    assert_same_rows(demand.read(), [(at(0), "a", 1), (six_days_later, "a", 2)])


def test_collection_syncs_catalog_changes(
    spark, table, calls, run_with_crash, tmp_path
):
    def make_change(
        change_id, movie_id, title, minutes, tag_mask=0b10000, deleted=False
    ):
        movie = {
            "movie_id": movie_id,
            "title": title,
            "release_year": 1999,
            "tag_mask": tag_mask,
        }
        return {
            "change_id": change_id,
            "deleted": deleted,
            "changed_at": at(minutes),
            **movie,
        }

    def make_point(point_id, movie_id, embedding=(1.0,) * 32, name="movies"):
        return (
            point_id,
            name,
            movie_id,
            embedding,
            {"title": "Outdated", "release_year": 1, "content": "written"},
        )

    movies = table(
        schemas.MOVIE_CATALOG, [(i, "Old", 2000, Decimal(8), i) for i in (1, 2, 3, 4)]
    )
    points = [
        make_point(10, 1),
        make_point(11, 1),
        make_point(12, 1, (0.0,) * 32),
        make_point(13, 2, name="other"),
        make_point(14, 2),
    ]
    synced_collection = SyncedCollection(
        spark,
        str(tmp_path / "collection"),
        VOCABULARY,
        calls.around(hashing_embedder()),
    )
    synced_collection.create(
        movies,
        table(
            schemas.MOVIE_VECTORS, [*points, make_point(15, None), make_point(16, 5)]
        ),
    )
    run_with_crash(
        lambda changes, config: collection.sync_collection(
            changes, synced_collection, config
        ),
        schemas.CATALOG_CHANGES,
        [
            make_change(1, 1, "Renamed", 10),
            make_change(2, 2, None, 10, deleted=True),
            make_change(3, 5, "Fresh", 10),
        ],
        [
            make_change(4, 1, "Too late", 5),
            make_change(5, 2, "Stays gone", 20),
            make_change(6, 3, "Old", 20, tag_mask=3),
            make_change(7, 4, "1984", 20, tag_mask=None),
            make_change(8, 5, None, 20),
        ],
    )
    assert_same_rows(
        synced_collection.read().select("point_id", "movie_id", "is_new", "payload.*"),
        [
            (11, 1, False, "Renamed", 1999, "written"),
            (13, 2, False, "Outdated", 1, "written"),
            (17, 3, True, "Old", 1999, "Old d e"),
            (19, 5, True, None, 1999, "a"),
        ],
    )
    assert sorted(calls.take()) == ["1984", "Fresh a", "Old c", "Old d e", "a"]
    assert synced_collection.read().where(
        "point_id = 19"
    ).first().embedding == hashing_embedder().connect()("a")


def test_late_answers_update_their_event_time_window(spark, run_with_crash, tmp_path):
    def make_answer(answer_id, minutes, final_answer, latency_ms):
        result_fields = {"final_answer": final_answer, "latency_ms": latency_ms}
        return {
            "answer_id": answer_id,
            "model_name": "small",
            "answered_at": at(minutes),
            **result_fields,
        }

    health = model_health.health_table(spark, str(tmp_path / "health"))
    valid_answer = make_answer(1, 5, "a, b, c, d, e", 100)
    run_with_crash(
        lambda answers, config: model_health.monitor_model_health(
            answers, VOCABULARY, health, config
        ),
        schemas.MODEL_ANSWERS,
        [valid_answer, make_answer(2, 60_000, None, None)],
        [valid_answer, make_answer(3, 59, "a, b", 300)],
    )
    assert_same_rows(
        health.read(),
        [
            ("small", at(0), 2, 0, 1, 200.0, 300),
            ("small", at(60_000), 1, 1, 0, None, None),
        ],
    )


def test_late_request_merges_adjacent_sessions(spark, run_with_crash, tmp_path):
    sessions = searches.session_table(spark, str(tmp_path / "sessions"))
    separate_session_requests = [
        make_request(1, at(0), ["a"]),
        make_request(2, at(60), ["a", "b"]),
        make_request(3, at(90, 1), None),
    ]
    incomplete_requests = [
        make_request(7, at(5), [], visitor_id=None),
        make_request(8, None, [], at(5)),
    ]
    run_with_crash(
        lambda requests, config: searches.sessionize_requests(
            requests, VOCABULARY, sessions, config
        ),
        schemas.SEARCH_REQUESTS,
        [*separate_session_requests, make_request(4, at(20), [], visitor_id=8)],
        [
            separate_session_requests[0],
            make_request(5, at(30), ["c"]),
            make_request(6, at(1), ["z"], visitor_id=8),
            *incomplete_requests,
        ],
    )
    expected = [
        (7, at(0), at(60), 3, 3),
        (7, at(90, 1), at(90, 1), 1, 0),
        (8, at(1), at(20), 2, 0),
    ]
    assert_same_rows(sessions.read().drop("tag_mask"), expected)


def test_stream_with_new_checkpoint_is_not_treated_as_replay(
    spark, landing, land, tmp_path
):
    sessions = searches.session_table(spark, str(tmp_path / "sessions"))
    for i in range(2):
        land(schemas.SEARCH_REQUESTS, [make_request(i, at(i), [])])
        stream_df = read_parquet_stream(
            spark, f"{landing}/file-{i}*", schemas.SEARCH_REQUESTS
        )
        config = StreamConfig(str(tmp_path / f"checkpoint-{i}"))
        searches.sessionize_requests(
            stream_df, VOCABULARY, sessions, config
        ).awaitTermination()
    assert_same_rows(sessions.read().select("requests"), [(2,)])
