"""Breadth-first label propagation from seed titles over the bipartite graph of titles and people."""

from __future__ import annotations

from functools import reduce
from itertools import count
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmark.functions.tags import MAX_TAGS
from reelmark.operators.joins import find_hot_keys, lookup
from reelmark.sources.scratch import materialize, materialize_with_metrics, release

_MAX_UNION_TABLES = 32


class LabelRule(Protocol):
    """Selects one ``label`` per node from its candidate labels."""

    # Whether duplicate credits would affect the result, in which case edges must be deduplicated first.
    counts_offers: bool

    def choose(self, candidates: DataFrame, node_col: str) -> DataFrame: ...


class MinLabelRule:
    counts_offers = False

    def choose(self, candidates: DataFrame, node_col: str) -> DataFrame:
        return candidates.groupBy(node_col).agg(F.min("label").alias("label"))


class MostFrequentLabelRule:
    """Selects the most frequent tag index, breaking ties by lowest index."""

    counts_offers = True

    def choose(self, candidates: DataFrame, node_col: str) -> DataFrame:
        votes = candidates.groupBy(node_col, "label").count()
        return votes.groupBy(node_col).agg(
            F.max_by("label", F.col("count") * MAX_TAGS - F.col("label")).alias("label")
        )


def propagate_labels(
    seeds: DataFrame, credits: DataFrame, rule: LabelRule
) -> DataFrame:
    """Return every title reachable from ``seeds``, with its ``label`` and the iteration (``wave``) that set it.

    Each iteration propagates labels from the frontier titles to their people, then from those people to
    their other titles. Labels never change, so traversed edges are dropped and only the latest, smaller
    edge table is kept. The number of waves equals the hop distance to the farthest title.
    """
    hot_title_keys = find_hot_keys(credits, "tconst")
    hot_person_keys = find_hot_keys(credits, "nconst")
    edges = credits.select("tconst", "nconst")
    if rule.counts_offers:
        edges = edges.distinct()
    frontier = materialize(seeds.withColumn("wave", F.lit(0)))
    visited, to_release = [], []
    for iteration in count(1):
        person_labels = rule.choose(
            lookup(edges, frontier, "tconst", hot_keys=hot_title_keys), "nconst"
        )
        remaining_edges = lookup(edges, frontier, "tconst", "left_anti", hot_title_keys)
        candidates = materialize(
            lookup(remaining_edges, person_labels, "nconst", "left", hot_person_keys)
        )
        release(*to_release)
        to_release = [candidates]
        visited = _compact_tables([*visited, frontier])
        title_labels = rule.choose(
            candidates.filter(F.isnotnull("label")), "tconst"
        ).withColumn("wave", F.lit(iteration))
        frontier, metrics = materialize_with_metrics(title_labels, titles=F.count("*"))
        if not metrics["titles"]:
            release(candidates, frontier)
            return reduce(DataFrame.union, visited)
        edges = candidates.filter(F.isnull("label")).drop("label")


def _compact_tables(tables: list[DataFrame]) -> list[DataFrame]:
    """Compact the tables into one once there are ``_MAX_UNION_TABLES``, to bound the query plan size."""
    if len(tables) < _MAX_UNION_TABLES:
        return tables
    compacted = materialize(reduce(DataFrame.union, tables).hint("rebalance"))
    release(*tables)
    return [compacted]
