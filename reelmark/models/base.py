"""Model interfaces and prompt templates used by the jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Generic, NamedTuple, TypeVar

CLASSIFY = "classify"
REPAIR = "repair"
INTERPRET = "interpret"


class Prompt(NamedTuple):
    """A single request to a language model. ``inputs`` holds the row values used to render ``text``."""

    task: str
    system: str
    text: str
    inputs: Mapping[str, Any]


ChatClient = Callable[[Prompt], str]
EmbeddingClient = Callable[[str], Sequence[float] | None]
Client = TypeVar("Client")


@dataclass(frozen=True)
class Model(Generic[Client]):
    """A model's client factory and concurrency limits.

    ``connect`` runs once per task and returns a thread-safe client. At most ``workers * max_in_flight``
    calls run concurrently; ``workers`` defaults to the number of cores in the cluster.
    """

    name: str
    connect: Callable[[], Client]
    max_in_flight: int = 5
    workers: int | None = None


@dataclass(frozen=True)
class PromptTemplates:
    """Prompt templates for each task. ``{tags}`` expands to the offered tags and is available in every template.

    ``system`` is the default system prompt for tasks that do not define their own.
    """

    system: str = (
        "You label films with tags from a fixed list: {tags}. Reply with 5 to 10 of these tags, spelled "
        "as listed and separated by commas, and with nothing else."
    )
    classify: str = 'Which tags fit the film "{title}" ({year})?'
    repair: str = (
        "Correct this draft, putting the closest listed tag in place of any other word: {input}"
    )
    interpret: str = "Which tags fit the film that this viewer is asking for? {input}"
    classify_system: str | None = None
    repair_system: str | None = (
        "You proofread lists of film tags. Only these tags are allowed: {tags}. Keep the allowed tags of a "
        "draft, and reply with 5 to 10 tags separated by commas, and with nothing else."
    )
    interpret_system: str | None = (
        "You turn what a viewer is in the mood for into tags from a fixed list: {tags}. Reply with 5 to 10 "
        "of these tags, the best fitting first and separated by commas, and with nothing else."
    )

    def for_task(self, task: str) -> tuple[str, str]:
        """Return the system prompt and user prompt template for ``task``."""
        return getattr(self, f"{task}_system") or self.system, getattr(self, task)


DEFAULT_TEMPLATES = PromptTemplates()
