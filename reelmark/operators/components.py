"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmark.operators.joins import find_hot_keys, lookup
from reelmark.operators.partitions import rebatch
from reelmark.sources.scratch import materialize, materialize_with_metrics

BLOCK_EDGES = 1_000_000
# Node id prefixes that prevent title and person ids from colliding and sort titles first.
_TITLE, _PERSON = "a", "b"


def find_credit_components(credits: DataFrame) -> DataFrame:
    """Return one row per title and per person, with the smallest connected ``tconst`` as ``component``.

    Person rows have a null ``tconst``.
    """
    edges = credits.select(
        F.concat(F.lit(_TITLE), "tconst"), F.concat(F.lit(_PERSON), "nconst")
    )
    return connected_components(edges.toDF("title", "person")).select(
        F.when(F.col("node").startswith(_TITLE), F.substr("node", F.lit(2))).alias(
            "tconst"
        ),
        F.substr("root", F.lit(2)).alias("component"),
    )


def connected_components(edges: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Label each ``node`` in the two-column ``edges`` table with its ``root``, the smallest node in its component.

    Each iteration contracts the graph. Tasks first run union-find locally on blocks of edges.
    If a node is assigned several roots, edges between them form the next, smaller graph.
    With edges sorted by their smaller endpoint, one iteration covers the large-star and small-star
    steps of Kiveris et al. (2014), so even long chains converge quickly. A high-degree node has one
    root per block it occurs in, so its memory use depends on its block count rather than its degree.

    ``edges`` should come from files or a sort, so that blocks are deterministic across task retries.
    """

    def merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_merge_block, rebatch(batches, block_edges))

    node_type = edges.dtypes[0][1]
    labels_by_iteration = []
    while True:
        local_roots = edges.mapInArrow(
            merge_blocks, f"node {node_type}, root {node_type}"
        )
        merged, metrics = materialize_with_metrics(
            local_roots.groupBy("node").agg(
                F.sort_array(F.collect_set("root")).alias("roots")
            ),
            conflicts=F.count_if(F.size("roots") > 1),
        )
        min_root = F.col("roots")[0].alias("root")
        labels_by_iteration.append(merged.select("node", min_root))
        if not metrics["conflicts"]:
            break
        root_edges = merged.select(
            min_root, F.explode(F.slice("roots", 2, F.size("roots"))).alias("node")
        )
        edges = root_edges.distinct().orderBy("root", "node")

    labels = labels_by_iteration.pop()
    for previous_labels in reversed(labels_by_iteration):
        final_roots = materialize(
            labels.select(
                F.col("node").alias("root"), F.col("root").alias("final_root")
            )
        )
        relabelled = lookup(
            previous_labels,
            final_roots,
            "root",
            "left",
            find_hot_keys(previous_labels, "root"),
        )
        labels = relabelled.select(
            "node", F.coalesce("final_root", "root").alias("root")
        )
    return labels


def union_nodes(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run vectorized union-find on the node pairs, updating ``roots`` in place to each component's smallest node."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots[:] = compressed


def _merge_block(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        edges.column(0).chunks + edges.column(1).chunks
    ).dictionary_encode()
    order = pc.sort_indices(endpoints.dictionary).to_numpy()
    nodes = endpoints.dictionary.take(order)
    roots = np.arange(len(nodes))
    union_nodes(roots, *np.argsort(order)[endpoints.indices.to_numpy()].reshape(2, -1))
    return pa.record_batch({"node": nodes, "root": nodes.take(roots)})
