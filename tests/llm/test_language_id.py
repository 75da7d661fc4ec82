import zlib

import numpy as np
import pytest

from reelmark.llm import language_id, queries
from reelmark.llm.gru import PADDING, ByteGru
from reelmark.llm.language_id import TrainingConfig, detect_language, filter_by_language

SCHEMA = "doc_id long, text string, lang string"
# Two synthetic languages that share an alphabet, so only character order distinguishes them.
RISING, FALLING = "abc" * 40, "cba" * 40


@pytest.fixture(scope="module")
def model(table):
    rows = [
        (1, RISING, "up"),
        (None, FALLING, "down"),
        (3, None, "none"),
        (4, "123", "none"),
        (5, "abc", None),
    ]
    return language_id.train(
        table(SCHEMA, rows), TrainingConfig(steps=60, windows_per_step=8)
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteGru(
        *(weights.astype(np.float64) for weights in ByteGru.untrained(3, 4, rng))
    )
    windows = np.array([[1, 2, 1, 3, 2], [3, 1, 2, PADDING, PADDING]]).T
    labels = np.array([2, 0])

    def compute_loss(weights):
        label_probs = weights.probabilities(windows)[labels, :, [0, 1]].T
        return -np.log(label_probs[windows != PADDING]).mean()

    for name, gradient in network.gradients(windows, labels)._asdict().items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        net_plus, net_minus = (
            network._replace(**{name: getattr(network, name) + sign * delta})
            for sign in (1, -1)
        )
        assert (compute_loss(net_plus) - compute_loss(net_minus)) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_predictions_are_pooled_over_full_text(documents, model):
    texts = [RISING * 100 + FALLING * 2_000, RISING.upper(), RISING * 20 + FALLING * 20]
    long_row, uppercase_row, mixed_row = (
        detect_language(documents(texts), model).orderBy("doc_id").collect()
    )
    assert model.languages == ("down", "up")
    assert (long_row.lang_pred, uppercase_row.lang_pred) == ("down", "up")
    assert mixed_row.score < 0.6 < 0.9 < long_row.score <= 1


def test_handles_edge_case_rows_and_column_collisions(table, model):
    rows = [
        (None, None, "up"),
        (1, "", None),
        (2, "12 ?!", "up"),
        (3, RISING, "down"),
        (3, RISING, "down"),
    ]
    docs_df = table(
        f"{SCHEMA}, score string, _language int", [(*row, "x", 7) for row in rows]
    )
    predictions = detect_language(docs_df, model).orderBy("doc_id").collect()
    assert [(row.lang_pred, round(row.score)) for row in predictions] == [
        ("und", 0)
    ] * 3 + [("up", 1)] * 2
    assert (
        list(map(tuple, filter_by_language(docs_df, model).collect()))
        == [(3, RISING, "down", "x", 7)] * 2
    )
    assert filter_by_language(docs_df, model, languages=["down"]).count() == 0


def test_untrained_model_predicts_undetermined_and_drops_only_texts_without_letters(
    table, documents
):
    untrained_model = language_id.train(table(SCHEMA, []))
    docs_df = documents(["text", "123"])
    assert [
        row.lang_pred for row in detect_language(docs_df, untrained_model).collect()
    ] == ["und", "und"]
    assert [
        row.text for row in filter_by_language(docs_df, untrained_model).collect()
    ] == ["text"]


def test_handles_empty_table(documents, model):
    assert detect_language(documents([]), model).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels_df = queries.read_table(spark, data_dir, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        queries.document_languages(spark, data_dir).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.98
