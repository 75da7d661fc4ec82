"""Build a new vector collection by re-embedding the content of existing points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmark.functions.vectors import DIMENSIONS
from reelmark.models.base import EmbeddingClient, Model
from reelmark.operators.embedding import MalformedVectorError, embed_texts
from reelmark.operators.joins import lookup
from reelmark.sources.scratch import scratch_scope


def embed_collection(
    points: DataFrame,
    target: str,
    collection: str,
    embedder: Model[EmbeddingClient],
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Re-embed each point with embeddable content and write the result to the new directory ``target``.

    Duplicate texts are embedded once. A failed call drops only the affected points, but a dimension
    mismatch indicates the wrong model and aborts the job before anything is written.
    """
    spark = points.sparkSession
    texts = points.withColumn("content", F.col("payload.content"))
    with scratch_scope(spark):
        vectors = embed_texts(texts, "content", embedder, dimensions)
        if malformed_count := vectors.filter(
            F.col("error_kind") == MalformedVectorError.__name__
        ).count():
            raise MalformedVectorError(
                f"{malformed_count} vectors are not {dimensions} finite numbers"
            )
        embedded = lookup(
            texts, vectors.filter(F.isnotnull("vector")), "content"
        ).select(
            "point_id",
            F.lit(collection).alias("collection_name"),
            "movie_id",
            F.col("vector").alias("embedding"),
            "payload",
        )
        embedded.write.parquet(target)
    return spark.read.schema(embedded.schema).parquet(target)
