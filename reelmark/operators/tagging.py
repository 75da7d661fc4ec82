"""Assign vocabulary tags to movies and free-text requests using a language model."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmark.functions.tags import MIN_ANSWER_TAGS, Vocabulary, replace_synonyms
from reelmark.functions.text import UNKNOWN, fill_template, is_blank, split_items
from reelmark.functions.time import SECONDS_PER_HOUR
from reelmark.models.base import (
    CLASSIFY,
    DEFAULT_TEMPLATES,
    INTERPRET,
    REPAIR,
    ChatClient,
    Model,
    Prompt,
    PromptTemplates,
)
from reelmark.operators.joins import find_hot_keys, lookup
from reelmark.operators.model_calls import ModelCall, call_model
from reelmark.operators.ordering import last_per_key
from reelmark.sources.schemas import MOVIE_KEY, STRING

# Placeholder summary for a movie whose tagging failed.
NO_SUMMARY = "Summary unavailable"


@dataclass(frozen=True)
class Tagger:
    """A language model with its tag vocabulary and prompt templates.

    ``synonyms`` maps out-of-vocabulary words to tags in answers to free-text requests, which have no repair call.
    """

    model: Model[ChatClient]
    vocabulary: Vocabulary
    templates: PromptTemplates = DEFAULT_TEMPLATES
    synonyms: Mapping[str, str] = field(default_factory=dict)

    def classify(self, movies: DataFrame) -> DataFrame:
        """Add ``first_answer``: the model's tags for each ``title`` and ``release_year``."""
        return call_model(movies, self.model, [self._classify_call()])

    def repair(self, answers: DataFrame) -> DataFrame:
        """Add ``final_answer``: the model's correction of each ``first_answer``, the only column it receives."""
        return call_model(answers, self.model, [self._repair_call()])

    def classify_and_repair(self, movies: DataFrame) -> DataFrame:
        """Run the classify and repair calls for each row. The final answer is not validated."""
        return call_model(
            movies, self.model, [self._classify_call(), self._repair_call()]
        )

    def interpret(self, text_requests: DataFrame) -> DataFrame:
        """Add ``tags``: the vocabulary tags that the model extracts from each ``query_text``."""
        call = self._call("answer", INTERPRET, input="query_text")
        answers = call_model(text_requests, self.model, [call])
        oov_synonyms = {
            word: tag
            for word, tag in self.synonyms.items()
            if word not in self.vocabulary.tags
        }
        tags = self.vocabulary.known(
            replace_synonyms(split_items("answer"), oov_synonyms)
        )
        return answers.withColumn("tags", tags).drop("answer")

    def _classify_call(self) -> ModelCall:
        return self._call("first_answer", CLASSIFY, title="title", year="release_year")

    def _repair_call(self) -> ModelCall:
        return self._call("final_answer", REPAIR, input="first_answer")

    def _call(self, output_column: str, task: str, **placeholders: str) -> ModelCall:
        """Build a model call that fills each of the template's ``placeholders`` from the named column."""
        tags = ", ".join(self.vocabulary.offered)
        system_prompt, template = self.templates.for_task(task)
        system_prompt = system_prompt.format(tags=tags)
        # Fail fast on a mistyped placeholder instead of failing every row.
        template.format(tags=tags, **placeholders)

        def send_prompt(client: ChatClient, row: dict[str, Any]) -> str:
            inputs = {name: row[column] for name, column in placeholders.items()}
            prompt_values = {
                name: UNKNOWN if value is None else value
                for name, value in inputs.items()
            }
            reply = client(
                Prompt(
                    task,
                    system_prompt,
                    template.format(tags=tags, **prompt_values),
                    inputs,
                )
            )
            if not isinstance(reply, str):
                raise TypeError("The model's reply is not text")
            return reply.encode(errors="replace").decode()

        return ModelCall(output_column, STRING, send_prompt)


def summary() -> Column:
    """Return a movie's summary: its ``final_answer``, or ``NO_SUMMARY`` if that is null."""
    return F.coalesce("final_answer", F.lit(NO_SUMMARY)).alias("summary")


def get_distinct_movies(ranked_rows: DataFrame) -> DataFrame:
    """Deduplicate ranked rows (one per credit) by title and year, adding the row count as ``ranked_rows``."""
    movie_key = F.col("primary_title").alias("title"), F.col("start_year").alias(
        "release_year"
    )
    return ranked_rows.groupBy(*movie_key).agg(F.count("*").alias("ranked_rows"))


def with_summaries(ranked_rows: DataFrame, answered_movies: DataFrame) -> DataFrame:
    """Join each ranked row to its movie's ``summary``, and flag it as ``failed`` if the final answer is null."""
    join_key = ["primary_title", "start_year"]
    answers = answered_movies.select(
        *MOVIE_KEY, "ranked_rows", summary(), F.isnull("final_answer").alias("failed")
    )
    summaries = answers.withColumnsRenamed(dict(zip(MOVIE_KEY, join_key)))
    hot_keys = find_hot_keys(summaries, *join_key, row_count="ranked_rows")
    return lookup(
        ranked_rows.drop("summary", "failed"),
        summaries.drop("ranked_rows"),
        join_key,
        "left",
        hot_keys,
    )


def tag_rows(ranked_rows: DataFrame, tagger: Tagger) -> DataFrame:
    """Tag ranked rows with two model calls per movie, regardless of its row count."""
    return with_summaries(
        ranked_rows, tagger.classify_and_repair(get_distinct_movies(ranked_rows))
    )


def get_latest_successful_answers(answer_log: DataFrame) -> DataFrame:
    """Return the latest successful attempt for each title and year in an answer log."""
    successes = answer_log.filter(F.isnull("error_kind") & F.isnotnull("final_answer"))
    order = ["answered_at", "answer_id"]
    return last_per_key(
        successes.select(*MOVIE_KEY, "final_answer", *order), MOVIE_KEY, order
    )


def estimate_tagging_cost(ranked_rows: DataFrame, answer_log: DataFrame) -> DataFrame:
    """Estimate the cost of tagging ranked rows when reusing ``answer_log``, without calling the model.

    ``call_hours`` is the time needed to tag the unanswered movies sequentially, at the mean logged latency.
    """
    latency_ms = (
        answer_log.select("answer_id", "latency_ms")
        .distinct()
        .agg(F.avg("latency_ms"))
        .scalar()
    )
    totals = lookup(
        get_distinct_movies(ranked_rows),
        get_latest_successful_answers(answer_log),
        MOVIE_KEY,
        "left",
    ).agg(
        F.zeroifnull(F.sum("ranked_rows")).alias("ranked_rows"),
        F.count("*").alias("movies"),
        F.count_if(F.isnull("answer_id")).alias("open_movies"),
    )
    return totals.withColumns(
        {
            "calls": 2 * F.col("open_movies"),
            "call_hours": F.col("open_movies") * latency_ms / 1000 / SECONDS_PER_HOUR,
        }
    )


def tag_text_requests(requests: DataFrame, tagger: Tagger) -> DataFrame:
    """Return ``request_id``, ``status`` and ``tags`` for each request with a non-null ``query_text``.

    The model is called once per distinct text and never for a blank one. The status is "blank",
    "failed" (the call raised), "too_few" or "ok".
    """
    text_requests = requests.filter(F.isnotnull("query_text")).select(
        "request_id", "query_text"
    )
    distinct_texts = (
        text_requests.filter(~is_blank("query_text")).select("query_text").distinct()
    )
    hot_keys = find_hot_keys(text_requests, "query_text")
    tagged_requests = lookup(
        text_requests.distinct(),
        tagger.interpret(distinct_texts),
        "query_text",
        "left",
        hot_keys,
    )
    status = (
        F.when(F.isnull("tags"), "blank")
        .when(F.isnotnull("error_kind"), "failed")
        .when(F.size("tags") < MIN_ANSWER_TAGS, "too_few")
        .otherwise("ok")
    )
    return tagged_requests.select(
        "request_id",
        status.alias("status"),
        F.coalesce("tags", F.array()).alias("tags"),
    )


def render_prompts(
    answer_log: DataFrame, vocabulary: Vocabulary, templates: PromptTemplates
) -> DataFrame:
    """Render the classify and repair prompts of every logged attempt, for replay through a batch API."""

    def string_or_unknown(column: str) -> Column:
        return F.coalesce(F.col(column).cast("string"), F.lit(UNKNOWN))

    tags = F.lit(", ".join(vocabulary.offered))
    classify_prompt = fill_template(
        templates.classify,
        title=string_or_unknown("title"),
        year=string_or_unknown("release_year"),
        tags=tags,
    )
    repair_prompt = fill_template(
        templates.repair, input=F.col("first_answer"), tags=tags
    )
    attempts = answer_log.select("answer_id", *MOVIE_KEY, "first_answer").distinct()
    return attempts.select(
        "answer_id",
        classify_prompt.alias("classify_prompt"),
        repair_prompt.alias("repair_prompt"),
    )
