"""Generate text embeddings with a caller-supplied model."""

from __future__ import annotations

import math
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType

from reelmark.functions.text import is_blank
from reelmark.functions.vectors import DIMENSIONS
from reelmark.models.base import EmbeddingClient, Model
from reelmark.operators.model_calls import ModelCall, call_model


class MalformedVectorError(ValueError):
    """Raised when an embedding has the wrong number of dimensions or contains non-finite values."""


def embed_texts(
    df: DataFrame,
    column: str,
    model: Model[EmbeddingClient],
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Embed each distinct non-blank text in ``column``, returning it with its ``vector`` and ``error_kind``.

    The vector is null if the call failed, the response was malformed, or the model returned
    no embedding.
    """

    def embed(client: EmbeddingClient, row: dict[str, Any]) -> list[float] | None:
        response = client(row[column])
        if response is None:
            return None
        vector = list(map(float, response))
        if len(vector) != dimensions or not all(map(math.isfinite, vector)):
            raise MalformedVectorError(f"Expected {dimensions} finite numbers")
        return vector

    texts = df.filter(~is_blank(column)).select(column).distinct()
    embedded = call_model(
        texts, model, [ModelCall("vector", ArrayType(DoubleType()), embed)]
    )
    return embedded.select(column, "vector", "error_kind")
