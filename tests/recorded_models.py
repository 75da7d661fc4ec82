"""Model wrappers that log each call to a file so tests can inspect requests made by executors."""

from __future__ import annotations

import json
from dataclasses import replace
from pathlib import Path

from reelmark.models.base import Model


class CallRecorder:
    def __init__(self, path: Path):
        self.path = path
        path.touch()

    def around(self, model: Model) -> Model:
        path = str(self.path)

        def connect():
            client = model.connect()

            def record_and_call(request):
                with open(path, "a") as log_file:
                    log_file.write(json.dumps(request) + "\n")
                return client(request)

            return record_and_call

        return replace(model, connect=connect)

    def take(self) -> list:
        """Return and clear the recorded requests: texts for an embedding model, prompts as lists for a chat model."""
        calls = [json.loads(line) for line in self.path.read_text().splitlines()]
        self.path.write_text("")
        return calls
