"""Test that models beat their baselines on held-out data, can be reloaded, and handle very small datasets."""

import json
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmark.functions.default_tags import DEFAULT_VOCABULARY
from reelmark.learning import (
    clustering,
    rating_model,
    request_tagger,
    stray_words,
    vector_tagger,
)
from reelmark.plans import sql
from reelmark.sources import schemas
from reelmark.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows, fetch_sql_rows


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Warehouse(spark, str(data_root / "sf0.1"))


@pytest.fixture
def awkward(spark, awkward_warehouse):
    return Warehouse(spark, awkward_warehouse)


def ranked_tags(predictions_df, count):
    """Return two dicts mapping each key to its tags in rank order and to its third-column value."""
    tags_by_key = defaultdict(list)
    metadata_by_key = {}
    for key, rank, metadata_by_key[key], tag in sorted(predictions_df.collect()):
        tags_by_key[key].append(tag)
        assert rank == len(tags_by_key[key])
    assert all(len(set(tags)) == len(tags) == count for tags in tags_by_key.values())
    return tags_by_key, metadata_by_key


def assert_beats_frequency_baseline(result, labels, margin):
    tags, splits = ranked_tags(result.predictions, 5)
    assert {key for key, split in splits.items() if split != "unlabelled"} == set(
        labels
    )
    test_keys = [key for key, split in splits.items() if split == "test"]
    top_tags = Counter(
        tag for key, split in splits.items() if split == "train" for tag in labels[key]
    ).most_common(5)
    precision = np.mean([tag in labels[key] for key in test_keys for tag in tags[key]])
    baseline_precision = np.mean(
        [tag in labels[key] for key in test_keys for tag, _ in top_tags]
    )
    assert precision > baseline_precision + margin
    assert result.report == pytest.approx(
        {
            "test_rows": len(test_keys),
            "precision": precision,
            "baseline_precision": baseline_precision,
        }
    )
    return tags


def test_vector_tagger_beats_baseline_and_reloads(spark, tables, tmp_path):
    labels_sql = f"""
        SELECT point_id, list(tag) FROM movie_vectors JOIN {sql.MOVIE_TAGS} USING (movie_id)
        WHERE list_max(embedding) <> 0 OR list_min(embedding) <> 0 GROUP BY 1"""
    result = vector_tagger.learn(
        tables.points, tables.catalog, tables.vocabulary, str(tmp_path)
    )
    tags = assert_beats_frequency_baseline(
        result, dict(fetch_sql_rows(labels_sql, tables.folder)), 0.15
    )
    assert json.loads((tmp_path / "report.json").read_text()) == result.report
    loaded_model = vector_tagger.VectorTagger.load(spark, str(tmp_path))
    point_df = tables.points.where(F.col("point_id") == min(tags))
    assert (
        point_df.select(loaded_model.predict("embedding")).first()[0] == tags[min(tags)]
    )


def test_request_tagger_beats_baseline_and_reloads(spark, table, tables, tmp_path):
    labels_sql = f"""
        SELECT query_text, list(DISTINCT tag) FROM search_requests JOIN tag_vocabulary ON list_contains(query_tags, tag)
        WHERE {sql.strip('query_text')} <> '' GROUP BY 1"""
    result = request_tagger.learn(tables.requests, tables.vocabulary, str(tmp_path))
    assert_beats_frequency_baseline(
        result, dict(fetch_sql_rows(labels_sql, tables.folder)), 0.3
    )
    loaded_model = request_tagger.RequestTagger.load(spark, str(tmp_path))
    predictions = dict(
        loaded_model.predict(
            table("query_text string", [("Something EERIE",), ("qqq",), ("🍿",)])
        ).collect()
    )
    assert (
        predictions["Something EERIE"][0] == "eerie"
        and predictions["qqq"] == predictions["🍿"]
    )


def test_oov_words_map_to_known_synonyms(tables, tmp_path):
    result = stray_words.learn(
        tables.answers, tables.vocabulary, tables.table("tag_synonyms"), str(tmp_path)
    )
    tags, answer_counts = ranked_tags(result.predictions, 3)
    oov_counts_sql = f"""
        SELECT word, count(*) FROM (SELECT unnest({sql.item_set('first_answer')}) AS word FROM {sql.ANSWERS})
        WHERE word NOT IN (SELECT tag FROM tag_vocabulary) GROUP BY 1 HAVING count(*) >= 2"""
    assert answer_counts == dict(fetch_sql_rows(oov_counts_sql, tables.folder))
    known_synonyms = {
        word: tag
        for word, tag in tables.synonyms.items()
        if tag in tables.vocabulary.tags
    }
    matches = [
        tag in tags[word]
        for word, tag in known_synonyms.items()
        if answer_counts.get(word, 0) >= 20
    ]
    assert len(matches) >= 10 and np.mean(matches) >= 0.8
    assert result.report == pytest.approx(
        {"test_words": len(matches), "matched_share": np.mean(matches)}
    )


def test_rating_model_beats_mean_baseline_and_reloads(spark, table, tables, tmp_path):
    result = rating_model.train_model(
        tables.titles, tables.ratings, tables.credits, str(tmp_path)
    )
    pdf = result.predictions.toArrow().to_pandas()
    train_pdf = pdf[pdf.data_split == "train"]
    test_pdf = pdf[pdf.data_split == "test"]
    rmse = np.sqrt(np.mean((test_pdf.predicted_rating - test_pdf.average_rating) ** 2))
    baseline_rmse = np.sqrt(
        np.mean((train_pdf.average_rating.mean() - test_pdf.average_rating) ** 2)
    )
    assert rmse <= 0.9 * baseline_rmse and test_pdf.tconst.str.endswith("0").all()
    assert (
        len(pdf) == tables.titles.count() and pdf.predicted_rating.between(1, 10).all()
    )
    assert result.report == pytest.approx(
        {"test_rows": len(test_pdf), "rmse": rmse, "baseline_rmse": baseline_rmse}
    )
    unseen_title_df = table(schemas.TITLE_BASICS, [("tt0", *[None] * 8)])
    loaded_model = rating_model.RatingModel.load(spark, str(tmp_path))
    assert (
        1
        <= loaded_model.predict(unseen_title_df, table(schemas.CREW, [])).first()[1]
        <= 10
    )


def test_rating_model_has_no_leakage_from_votes_or_test_ratings(awkward, tmp_path):
    is_test_row = F.col("tconst").endswith("0")
    altered_df = awkward.ratings.withColumns(
        {
            "num_votes": F.lit(1),
            "average_rating": F.when(is_test_row, 1.0).otherwise(
                F.col("average_rating")
            ),
        }
    )
    first_df, second_df = (
        rating_model.train_model(
            awkward.titles, ratings_df, awkward.credits, str(tmp_path / name)
        ).predictions
        for name, ratings_df in {"true": awkward.ratings, "altered": altered_df}.items()
    )
    assert_same_rows(
        first_df.select("tconst", "predicted_rating"),
        second_df.select("tconst", "predicted_rating").collect(),
    )


def test_rating_model_fits_small_training_set(table, tmp_path):
    genres = {f"tt{i}": "War" if i % 2 else "Drama" for i in range(1, 7)}
    titles_df = table(
        schemas.TITLE_BASICS,
        [(tconst, "movie", *[None] * 6, genre) for tconst, genre in genres.items()],
    )
    rating_rows = [
        (tconst, 9.0 if genre == "War" else 3.0, 100)
        for tconst, genre in genres.items()
    ]
    result = rating_model.train_model(
        titles_df,
        table(schemas.TITLE_RATINGS, rating_rows),
        table(schemas.CREW, []),
        str(tmp_path),
    )
    assert all(
        abs(row.predicted_rating - row.average_rating) < 0.5
        for row in result.predictions.collect()
    )


def test_models_predict_with_empty_training_set(table, awkward, tmp_path):
    vector_result = vector_tagger.learn(
        awkward.points,
        table(schemas.MOVIE_CATALOG, []),
        DEFAULT_VOCABULARY,
        str(tmp_path / "a"),
    )
    unlabelled_df = awkward.requests.withColumn("query_tags", F.array(F.lit("stray")))
    request_result = request_tagger.learn(
        unlabelled_df, DEFAULT_VOCABULARY, str(tmp_path / "b")
    )
    for result in (vector_result, request_result):
        assert set(ranked_tags(result.predictions, 5)[1].values()) == {"unlabelled"}
    rating_result = rating_model.train_model(
        awkward.titles,
        table(schemas.TITLE_RATINGS, []),
        awkward.credits,
        str(tmp_path / "c"),
    )
    assert [row.predicted_rating for row in rating_result.predictions.collect()] == [
        5.5
    ] * 150


def test_clusters_are_compact_and_centroids_are_saved(spark, tables, tmp_path):
    clusters_pdf = (
        clustering.cluster_points(tables.points, str(tmp_path / "means"))
        .toArrow()
        .to_pandas()
    )
    embeddings = dict(
        fetch_sql_rows("SELECT point_id, embedding FROM movie_vectors", tables.folder)
    )
    assert sorted(clusters_pdf.point_id) == sorted(
        point_id for point_id, embedding in embeddings.items() if any(embedding)
    )
    unit_vectors = np.array(
        [embeddings[point_id] for point_id in clusters_pdf.point_id]
    )
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    centroids = np.array(
        [
            unit_vectors[clusters_pdf.cell == cluster_id].mean(axis=0)
            for cluster_id in range(16)
        ]
    )
    squared_distances = ((unit_vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert np.allclose(
        clusters_pdf.squared_distance,
        squared_distances[np.arange(len(unit_vectors)), clusters_pdf.cell],
    )
    assert np.mean(squared_distances.argmin(axis=1) == clusters_pdf.cell) >= 0.97
    assert (
        clusters_pdf.squared_distance.sum()
        <= 0.7 * ((unit_vectors - unit_vectors.mean(axis=0)) ** 2).sum()
    )
    assert np.allclose(
        [
            row.mean
            for row in spark.read.parquet(str(tmp_path / "means"))
            .orderBy("cell")
            .collect()
        ],
        centroids,
    )


@pytest.mark.parametrize("copies", [0, 1, 3])
def test_clustering_handles_fewer_points_than_clusters(table, tmp_path, copies):
    points_df = table(
        "point_id long, embedding array<float>",
        [(-1, [0.0, 0.0]), *enumerate([[3.0, 4.0]] * copies)],
    )
    assert_same_rows(
        clustering.cluster_points(points_df, str(tmp_path / "means")),
        [(point_id, 0, 0.0) for point_id in range(copies)],
    )
