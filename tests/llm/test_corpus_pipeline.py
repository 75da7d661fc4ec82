from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from reelmark.llm import queries
from reelmark.llm.piece_coding import PieceModel
from reelmark.sources.scratch import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int, component_id int"


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=PieceModel.load().content)


def collect_stage_outputs(spark, docs, data_dir):
    outputs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], data_dir)))
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    return [output.collect() for output in outputs[1:]]


def test_each_stage_is_applied_and_handles_edge_cases(
    spark, table, words, library, tmp_path
):
    original, item, long_text = (" ".join(words(count)) for count in (200, 30, 20_000))
    table("item_id long, text string", [(1, item)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    # The password is a dummy test value.
    texts = [
        None,
        "",
        original,
        f"{original} more",
        f"see {item} there",
        "my password=abcdefghijklmn ok",
        long_text,
    ]
    rows = [(doc_id, text, "xx", None, None, 7, 8) for doc_id, text in enumerate(texts)]
    rows += [rows[2], (None, "no id or label", None, None, None, None, None)]
    outputs = collect_stage_outputs(spark, table(SCHEMA, rows), str(tmp_path))
    expected_ids_by_stage = [
        [2, 2, 3, 4, 5, 6, None],
        [2, 4, 5, 6, None],
        *[[2, 5, 6, None]] * 3,
    ]
    assert [Counter(row.doc_id for row in output) for output in outputs] == list(
        map(Counter, expected_ids_by_stage)
    )
    decoded = {row.doc_id: library.decode(row.ids) for row in outputs[-1]}
    assert decoded == {
        2: original,
        5: "my [SECRET] ok",
        6: long_text,
        None: "no id or label",
    }


def test_all_stages_handle_empty_input(spark, table, sample):
    assert collect_stage_outputs(spark, table(SCHEMA, []), sample) == [[]] * 5


def test_pipeline_removes_duplicates_and_benchmark_leaks(
    spark, sample, sample_documents, library
):
    texts = [
        library.decode(row.ids) for row in corpus_pipeline.run(spark, sample).collect()
    ]
    items = [
        row.text for row in queries.read_table(spark, sample, "benchmark").collect()
    ]
    assert (
        0.7 * len(sample_documents)
        < len(texts)
        == len(set(texts))
        < len(sample_documents)
    )
    assert not any(item in text for item in items for text in texts)
