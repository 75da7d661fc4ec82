"""Clients for models served through the widely used ``/chat/completions`` and ``/embeddings`` HTTP APIs."""

from __future__ import annotations

import json
import os
import random
import time
from collections.abc import Callable
from dataclasses import dataclass
from http import HTTPStatus
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from reelmark.functions.vectors import DIMENSIONS
from reelmark.models.base import ChatClient, EmbeddingClient, Model, Prompt


@dataclass(frozen=True)
class Endpoint:
    """An HTTP endpoint for a hosted model service.

    The API key is read on the executors from the environment variable named by ``key_variable``, so it
    never appears in a query plan or a serialized task.
    """

    base_url: str
    key_variable: str = "REELMARK_API_KEY"
    timeout_seconds: float = 60.0
    attempts: int = 4
    first_pause_seconds: float = 1.0
    open_url: Callable = urlopen

    def post(self, route: str, body: dict) -> dict:
        """Send a POST request, retrying network errors, rate limits and server errors with exponential backoff."""
        request = Request(
            f"{self.base_url.rstrip('/')}/{route}",
            json.dumps(body).encode(),
            {"Content-Type": "application/json"},
        )
        if api_key := os.environ.get(self.key_variable):
            request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        for attempt in range(self.attempts - 1):
            try:
                return self._send(request)
            except OSError as error:
                if not _is_retryable(error):
                    raise
                time.sleep(
                    self.first_pause_seconds * 2**attempt * random.uniform(0.5, 1.5)
                )
        return self._send(request)

    def _send(self, request: Request) -> dict:
        with self.open_url(request, timeout=self.timeout_seconds) as response:
            return json.load(response)


def chat_model(endpoint: Endpoint, name: str) -> Model[ChatClient]:
    def complete(prompt: Prompt) -> str:
        messages = [
            {"role": "system", "content": prompt.system},
            {"role": "user", "content": prompt.text},
        ]
        response = endpoint.post(
            "chat/completions", {"model": name, "messages": messages}
        )
        return response["choices"][0]["message"]["content"]

    return Model(name, lambda: complete)


def embedding_model(
    endpoint: Endpoint, name: str, dimensions: int = DIMENSIONS
) -> Model[EmbeddingClient]:
    def embed(text: str) -> list[float]:
        response = endpoint.post(
            "embeddings", {"model": name, "input": text, "dimensions": dimensions}
        )
        return response["data"][0]["embedding"]

    return Model(name, lambda: embed)


def _is_retryable(error: OSError) -> bool:
    if not isinstance(error, HTTPError):
        return True
    return (
        error.code in (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)
        or error.code >= 500
    )
