"""Tests for model call handling: avoiding recomputation, per-call system prompts and out-of-vocabulary synonyms."""

from dataclasses import replace

from reelmark.models.base import Model, PromptTemplates
from reelmark.models.offline import hashing_embedder
from reelmark.operators.embedding import embed_texts
from tests.comparison import assert_same_rows

MOVIE_SCHEMA = "title string, release_year int"


def test_sorting_results_does_not_repeat_model_calls(table, tagger, calls):
    movies_df = table(MOVIE_SCHEMA, [(f"Film {i}", 1990) for i in range(50)])
    answers_df = tagger.classify(movies_df)
    vectors_df = embed_texts(movies_df, "title", calls.around(hashing_embedder()))
    assert len(calls.take()) == 100
    assert (
        len(
            answers_df.orderBy("first_answer").collect()
            + vectors_df.orderBy("vector").collect()
        )
        == 100
    )
    assert not calls.take()


def test_classify_and_repair_use_separate_system_prompts(table, tagger, calls):
    custom_tagger = replace(
        tagger, templates=PromptTemplates(system="shared", repair_system="own")
    )
    custom_tagger.classify_and_repair(table(MOVIE_SCHEMA, [("Film", 1990)]))
    assert [prompt[:2] for prompt in calls.take()] == [
        ["classify", "shared"],
        ["repair", "own"],
    ]


def test_synonyms_replace_oov_words_and_preserve_valid_tags(table, tagger):
    oov_tagger = replace(
        tagger, model=Model("fixed", lambda: lambda prompt: "grim, tense, odd")
    )
    queries_df = table("query_text string", [("anything",)])
    tagged_df = replace(
        oov_tagger, synonyms={"grim": "bleak", "tense": "raw"}
    ).interpret(queries_df)
    assert_same_rows(tagged_df.select("tags"), [(["bleak", "tense"],)])
