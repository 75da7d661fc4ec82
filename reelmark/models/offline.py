"""Deterministic offline models for dry runs and tests.

These stubs exercise the code around a model call, including error handling, but have no knowledge of films.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Mapping

from reelmark.functions.tags import MAX_ANSWER_TAGS, Vocabulary
from reelmark.functions.vectors import DIMENSIONS
from reelmark.models.base import REPAIR, ChatClient, EmbeddingClient, Model, Prompt

_WORD_PATTERN = re.compile(r"[A-Za-z-]+")

# Dry-run tagger settings: tags per response, stride between tags, and simulated failure rate (one in N).
_TAGS_PER_ANSWER = 6
_TAG_STRIDE = 7
_FAILURE_PERIOD = 29
_UNREPAIRABLE_PERIOD = 25


def dry_run_tagger(vocabulary: Vocabulary) -> Model[ChatClient]:
    """Build a tagger that selects tags from a movie's title length and year. Repair calls reverse the tag order."""
    offered_tags = vocabulary.offered

    def complete(prompt: Prompt) -> str:
        if prompt.task == REPAIR:
            return ", ".join(reversed(prompt.inputs["input"].split(", ")))
        seed = _seed(prompt)
        if seed % _FAILURE_PERIOD == 0:
            raise ConnectionError("The dry-run model fails on purpose for this movie")
        return ", ".join(
            offered_tags[(seed + _TAG_STRIDE * n) % len(offered_tags)]
            for n in range(_TAGS_PER_ANSWER)
        )

    return Model("dry-run", lambda: complete)


def unreliable_tagger(vocabulary: Vocabulary) -> Model[ChatClient]:
    """Wrap the dry-run tagger with simulated API errors in classify and repair calls, to test error handling."""
    dry_run_client = dry_run_tagger(vocabulary).connect()
    unrepairable_tags = vocabulary.tags[::_UNREPAIRABLE_PERIOD]

    def complete(prompt: Prompt) -> str:
        if prompt.task == REPAIR:
            if (
                first_tag := prompt.inputs["input"].partition(",")[0]
            ) in unrepairable_tags:
                raise ConnectionError(f"500 cannot repair {first_tag}")
        elif _seed(prompt) % _FAILURE_PERIOD == 0:
            raise ConnectionError(
                "429 rate limit" if _seed(prompt) % 2 else "401 key refused"
            )
        return dry_run_client(prompt)

    return Model("unreliable", lambda: complete)


def keyword_tagger(
    vocabulary: Vocabulary, synonyms: Mapping[str, str]
) -> Model[ChatClient]:
    """Build a tagger that returns the first ten tags mentioned in a query, directly or through a synonym."""
    tags = frozenset(vocabulary.tags)

    def complete(prompt: Prompt) -> str:
        normalized_words = dict.fromkeys(
            synonyms.get(word, word) for word in _words(prompt.inputs["input"])
        )
        return ", ".join(
            [word for word in normalized_words if word in tags][:MAX_ANSWER_TAGS]
        )

    return Model("keywords", lambda: complete, max_in_flight=1)


def hashing_embedder(dimensions: int = DIMENSIONS) -> Model[EmbeddingClient]:
    """Build an embedder that returns L2-normalized hashed word counts, or None for text with no words."""

    def embed(text: str) -> list[float] | None:
        counts = [0] * dimensions
        for word in _words(text):
            counts[zlib.crc32(word.encode()) % dimensions] += 1
        norm = math.hypot(*counts)
        return [count / norm for count in counts] if norm else None

    return Model("word-hashes", lambda: embed, max_in_flight=1)


def _seed(prompt: Prompt) -> int:
    return len(prompt.inputs["title"] or "") + (prompt.inputs["year"] or 0)


def _words(text: str) -> list[str]:
    return [word.lower() for word in _WORD_PATTERN.findall(text)]
