import math
import random

import pytest
from sentencepiece import SentencePieceProcessor

from reelmark.llm import queries
from reelmark.llm.piece_coding import PieceModel, decode, encode

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces  ",
    "<s><0x41></s>",
    "\0\t\r\n",
    "ﬁ 梦🦩🦩 é",
    " " * 70 + "x",
    "f(a);\r\n",
]


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def texts(model):
    rng = random.Random(8)
    pieces = [piece.piece.replace("▁", " ") for piece in model.parsed().pieces]
    random_texts = [
        "".join(rng.choices(pieces[: rng.choice([900, None])], k=40))
        for _ in range(400)
    ]
    return [*EDGE_CASE_TEXTS, "lol" * 20_000, *random_texts] + [
        "".join(rng.choices("ae. -=\n", k=80)) for _ in range(100)
    ]


def as_unigram(model: PieceModel, byte_fallback: bool) -> PieceModel:
    """Return a unigram model with the same vocabulary and synthetic log probabilities."""
    proto = model.parsed()
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = (
        proto.trainer_spec.UNIGRAM,
        byte_fallback,
    )
    for piece_id, piece in enumerate(proto.pieces):
        piece.score = -math.log(piece_id + 2)
        if piece.type == piece.BYTE and not byte_fallback:
            piece.type = piece.CONTROL
    return PieceModel(proto.SerializeToString())


def test_token_ids_match_sentencepiece_and_round_trip(documents, model, texts):
    rows = decode(encode(documents(texts), model), model).orderBy("doc_id").collect()
    assert [row.ids for row in rows] == SentencePieceProcessor(
        model_proto=model.content
    ).encode(texts)
    assert [row.decoded for row in rows] == texts
    assert all(row.n_tokens == len(row.ids) for row in rows)


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_segmentation_scores_match_sentencepiece(
    documents, model, texts, byte_fallback
):
    unigram = as_unigram(model, byte_fallback)
    processor = SentencePieceProcessor(model_proto=unigram.content)
    for row in encode(
        documents([text for text in texts if len(text) < 1_000]), unigram
    ).collect():
        expected = processor.encode(row.text)
        assert processor.decode(row.ids) == processor.decode(expected)
        assert sum(map(processor.get_score, row.ids)) == pytest.approx(
            sum(map(processor.get_score, expected)), abs=1e-3
        )


def test_handles_nulls_duplicate_rows_and_column_collisions(table, model):
    docs_df = table(
        "doc_id long, text string, ids string, decoded int",
        [(None, None, "a", 1), *[(1, "a▁b", "b", 2)] * 2],
    )
    rows = decode(encode(docs_df, model), model).orderBy("doc_id").collect()
    assert [(row.n_tokens, row.decoded) for row in rows] == [
        (0, None),
        (2, "a b"),
        (2, "a b"),
    ]
    assert rows[0].ids is None


def test_decodes_special_and_invalid_token_ids(table, model):
    processor = SentencePieceProcessor(model_proto=model.content)
    word_id = processor.piece_to_id("▁word")
    invalid_utf8_id = processor.piece_to_id("<0xFF>")
    rows = [
        (0, [1, word_id, word_id, 2]),
        (1, [word_id, None, -1, 99_999]),
        (2, [invalid_utf8_id]),
        (3, [1]),
        (4, []),
    ]
    decoded = [
        row.decoded
        for row in decode(table("id int, ids array<int>", rows), model)
        .orderBy("id")
        .collect()
    ]
    assert decoded == [
        "word word",
        processor.decode([word_id, 0, 0, 0]),
        "\ufffd",
        "",
        "",
    ]


def test_handles_empty_table(documents, model):
    assert decode(encode(documents([]), model), model).collect() == []


def test_handles_table_with_only_empty_and_null_texts(documents, model):
    rows = (
        decode(encode(documents(["", None]), model), model).orderBy("doc_id").collect()
    )
    assert [(row.ids, row.decoded) for row in rows] == [([], ""), (None, None)]


def test_rejects_unsupported_model_type(model):
    proto = model.parsed()
    proto.trainer_spec.model_type = proto.trainer_spec.WORD
    with pytest.raises(ValueError, match="unigram and BPE"):
        PieceModel(proto.SerializeToString())


def test_query_matches_sentencepiece(spark, sample, sample_documents, model):
    processor = SentencePieceProcessor(model_proto=model.content)
    actual = {
        row.doc_id: (row.ids, row.round_trip)
        for row in queries.document_pieces(spark, sample).collect()
    }
    assert actual == {
        row["doc_id"]: (processor.encode(row["text"]), True) for row in sample_documents
    }
