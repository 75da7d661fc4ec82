"""Cluster the movie embeddings with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmark.functions.vectors import is_nonzero_vector, squared_distance, l2_normalize
from reelmark.sources.scratch import materialize_with_metrics

_CENTROIDS_SCHEMA = "cell int, points bigint, mean array<double>"


def cluster_points(
    points: DataFrame, centroids_path: str, num_clusters: int = 16, seed: int = 1
) -> DataFrame:
    """Return each non-zero point's k-means cluster (``cell``) and squared distance to its centroid.

    Embeddings are L2-normalized first. Cluster sizes and exact centroids are written to a new Parquet
    table at ``centroids_path``.
    """
    normalized, metrics = materialize_with_metrics(
        points.filter(is_nonzero_vector("embedding")).select(
            "point_id", l2_normalize("embedding").alias("unit")
        ),
        points=F.count("*"),
    )
    normalized = normalized.withColumn("features", array_to_vector("unit"))
    if metrics["points"] > 1:
        assigned = (
            KMeans(
                k=num_clusters, seed=seed, maxIter=20, tol=0.005, predictionCol="cell"
            )
            .fit(normalized)
            .transform(normalized)
        )
    else:
        assigned = normalized.withColumn("cell", F.lit(0))

    centroid = vector_to_array(Summarizer.mean(F.col("features")))
    assigned.groupBy("cell").agg(
        F.count("*").alias("points"), centroid.alias("mean")
    ).write.parquet(centroids_path)
    centroids = points.sparkSession.read.schema(_CENTROIDS_SCHEMA).parquet(
        centroids_path
    )
    return assigned.join(F.broadcast(centroids), "cell").select(
        "point_id", "cell", squared_distance("unit", "mean").alias("squared_distance")
    )
