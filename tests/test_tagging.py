"""Tests for model calls. All prompts, responses and API keys are synthetic test data."""

import io
import json
import threading
import time
from collections import Counter
from dataclasses import replace
from urllib.error import HTTPError

import pytest

from reelmark.functions.default_tags import DEFAULT_VOCABULARY as VOCABULARY
from reelmark.jobs.tag import open_answer_store, resume_tagging, tag_file
from reelmark.models.base import REPAIR, Model, Prompt, PromptTemplates
from reelmark.models.hosted import Endpoint, chat_model, embedding_model
from reelmark.operators.tagging import NO_SUMMARY, Tagger, tag_rows, tag_text_requests
from tests.comparison import assert_same_rows

RANKED_SCHEMA = "primary_title string, start_year int"
MOVIE_SCHEMA = "title string, release_year int"
# The dry-run model fails for this movie because its title length plus its year is divisible by 29.
FAILING_MOVIE = ("X", 2000)


def test_each_movie_takes_two_calls_and_repair_receives_only_first_answer(
    table, tagger, calls
):
    tagged_rows = tag_rows(
        table(RANKED_SCHEMA, [("Harbour", 1972)] * 40 + [(None, 1973)]), tagger
    ).collect()
    prompts = [Prompt(*call) for call in calls.take()]
    assert len(tagged_rows) == 41 and len({row.summary for row in tagged_rows}) == 2
    assert Counter(prompt.task for prompt in prompts) == {"classify": 2, "repair": 2}
    assert any('"Harbour" (1972)' in prompt.text for prompt in prompts)
    assert not any(
        "Harbour" in str(prompt) or "1972" in str(prompt)
        for prompt in prompts
        if prompt.task == REPAIR
    )
    assert all(
        "exuberant" in prompt.system and "violence" not in prompt.system
        for prompt in prompts
    )


def test_classify_and_repair_failures_are_isolated_per_movie(table):
    def respond(prompt):
        if prompt.text in ("first", "fix second"):
            raise TimeoutError
        return None if prompt.text == "silent" else prompt.text

    tagger = Tagger(
        Model("echo", lambda: respond),
        VOCABULARY,
        PromptTemplates(classify="{title}", repair="fix {input}"),
    )
    tagged_df = tag_rows(
        table(
            RANKED_SCHEMA,
            [(title, 1) for title in ("first", "second", "silent", "not {tags}")],
        ),
        tagger,
    )
    failed_rows = [
        (title, 1, NO_SUMMARY, True) for title in ("first", "second", "silent")
    ]
    assert_same_rows(
        tagged_df, [*failed_rows, ("not {tags}", 1, "fix not {tags}", False)]
    )


def test_unknown_template_placeholder_fails_the_job(table, tagger):
    with pytest.raises(KeyError):
        replace(tagger, templates=PromptTemplates(classify="{titel}")).classify(
            table(MOVIE_SCHEMA, [])
        )


def test_each_worker_makes_five_concurrent_calls(table):
    def connect():
        lock, active_calls = threading.Lock(), set()

        def respond(prompt):
            with lock:
                active_calls.add(prompt.text)
                concurrency = len(active_calls)
            time.sleep(0.05)
            with lock:
                active_calls.remove(prompt.text)
            return str(concurrency)

        return respond

    answers = Tagger(Model("slow", connect, workers=1), VOCABULARY).classify(
        table(MOVIE_SCHEMA, [("A", year) for year in range(40)])
    )
    assert max(int(row.first_answer) for row in answers.collect()) == 5


def test_interrupted_run_persists_answers_and_reruns_retry_only_failures(
    spark, table, tagger, calls, tmp_path, monkeypatch
):
    movies = table(
        MOVIE_SCHEMA,
        [("A", 1990), ("B", 1991), ("C", None), (None, 1993), FAILING_MOVIE],
    )
    store = open_answer_store(spark, str(tmp_path / "answers"))
    original_append = store.append

    def append_then_interrupt(df):
        original_append(df)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "append", append_then_interrupt)
        resume_tagging(movies, store, tagger, movies_per_commit=2)
    assert len(calls.take()) == 4

    resumed_rows = resume_tagging(movies, store, tagger).collect()
    assert Counter(row.origin for row in resumed_rows) == {
        "stored": 2,
        "called": 2,
        "failed": 1,
    }
    assert len(calls.take()) == 5

    assert Counter(
        row.origin for row in resume_tagging(movies, store, tagger).collect()
    ) == {"stored": 4, "failed": 1}
    assert [Prompt(*call).inputs["title"] for call in calls.take()] == ["X"]
    assert sorted(row.answer_id for row in store.read().collect()) == [1, 2, 3, 4, 5, 6]


def test_tag_file_preserves_all_columns_and_null_fields(spark, tagger, tmp_path):
    (tmp_path / "ranked.csv").write_text(
        'primaryTitle,startYear,numVotes,note\nX,2000,12000,\n"Two\nlines",19??,,kept\n'
    )
    store = open_answer_store(spark, str(tmp_path / "answers"))
    tag_file(
        spark, str(tmp_path / "ranked.csv"), str(tmp_path / "tagged"), tagger, store
    )
    lines = sorted(
        line
        for part in (tmp_path / "tagged").glob("part-*")
        for line in part.read_text().splitlines()
    )
    tagged_record, failed_record = map(json.loads, lines)
    assert failed_record == dict(
        primaryTitle="X",
        startYear="2000",
        numVotes=12000,
        note=None,
        summary=NO_SUMMARY,
        failed=True,
    )
    assert (
        tagged_record["primaryTitle"],
        tagged_record["startYear"],
        tagged_record["note"],
    ) == ("Two\nlines", None, "kept")


def test_blank_queries_are_skipped_and_duplicates_are_sent_once(table, calls):
    def respond(prompt):
        return {"war": "raw, tense, Raw, raw", "all": ", ".join(VOCABULARY.tags[:5])}[
            prompt.inputs["input"]
        ]

    requests = table(
        "request_id long, query_text string",
        enumerate(["war", "war", " \n", None, "other", "all"]),
    )
    tagged_df = tag_text_requests(
        requests, Tagger(calls.around(Model("lookup", lambda: respond)), VOCABULARY)
    )
    too_few_tags = ["raw", "tense"]
    enough_tags = list(VOCABULARY.tags[:5])
    assert_same_rows(
        tagged_df,
        [
            (0, "too_few", too_few_tags),
            (1, "too_few", too_few_tags),
            (2, "blank", []),
            (4, "failed", []),
            (5, "ok", enough_tags),
        ],
    )
    assert len(calls.take()) == 3


def test_hosted_model_is_called_from_executors(table):
    def fake_open_url(request, timeout):
        body = json.loads(request.data)
        content = f"{request.full_url} {body['model']} {[message['role'] for message in body['messages']]}"
        return io.StringIO(json.dumps({"choices": [{"message": {"content": content}}]}))

    model = chat_model(
        Endpoint("https://models.example/v1/", open_url=fake_open_url), "tagger"
    )
    (row,) = tag_rows(
        table(RANKED_SCHEMA, [("Harbour", 1972)]), Tagger(model, VOCABULARY)
    ).collect()
    assert (
        row.summary
        == "https://models.example/v1/chat/completions tagger ['system', 'user']"
    )


@pytest.mark.parametrize(
    ("statuses", "sent", "succeeds"),
    [([429, 503], 3, True), ([401], 1, False), ([500] * 9, 4, False)],
)
def test_only_transient_errors_are_retried(monkeypatch, statuses, sent, succeeds):
    monkeypatch.setenv("REELMARK_API_KEY", "made-up-key")
    requests = []

    def fake_open_url(request, timeout):
        requests.append(request)
        if len(requests) <= len(statuses):
            raise HTTPError(
                request.full_url, statuses[len(requests) - 1], "refused", {}, None
            )
        return io.StringIO(json.dumps({"data": [{"embedding": [0.5, 0.5]}]}))

    embed = embedding_model(
        Endpoint(
            "https://models.example", first_pause_seconds=0, open_url=fake_open_url
        ),
        "small",
        2,
    ).connect()
    if succeeds:
        assert embed("text") == [0.5, 0.5]
    else:
        with pytest.raises(HTTPError):
            embed("text")
    assert (
        len(requests) == sent
        and requests[0].get_header("Authorization") == "Bearer made-up-key"
    )
