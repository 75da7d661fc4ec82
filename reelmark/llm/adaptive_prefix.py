"""The adaptive prefix filter of Wang, Li and Feng ("Can We Beat the Prefix Filtering?", 2012).

If two sets sorted in the same global order share at least a tokens, then they share at least l tokens in
the prefixes that exclude the last a - l tokens of each. Level l = 1 is the standard prefix filter. Each
further level reads one more inverted list and requires one more match, leaving fewer candidates to verify.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmark.llm.arrays import ranges

MAX_PREFIX_LEVELS = 8


def min_overlap(size: Column, threshold: Fraction) -> Column:
    """Return the minimum number of tokens that a set of this size must share with any similar set."""
    return F.call_function(
        "div",
        size * threshold.numerator + threshold.denominator - 1,
        F.lit(threshold.denominator),
    )


def base_prefix(size: Column, tokens: Column, threshold: Fraction) -> Column:
    """Return the level-1 prefix. Similar sets always share at least one token in these prefixes."""
    return F.slice(tokens, 1, F.size(tokens) - min_overlap(size, threshold) + 1)


def choose_prefix_level(size: Column, doc_freqs: Column, threshold: Fraction) -> Column:
    """Return the prefix level with the lowest estimated cost, given the document frequency of each token.

    Filtering reads one posting for every other document containing a prefix token. A candidate needs l
    postings, so at most postings / l candidates remain, and verifying each costs about the size of the set.
    """
    overlap = min_overlap(size, threshold)

    def estimate_cost(level: Column) -> Column:
        prefix_freqs = F.slice(doc_freqs, 1, F.size(doc_freqs) - overlap + level)
        num_postings = F.aggregate(
            prefix_freqs, F.lit(0.0), lambda acc, doc_freq: acc + doc_freq - 1
        )
        return F.struct(
            (num_postings + size * num_postings / level).alias("cost"),
            level.alias("level"),
        )

    return F.array_min(
        F.transform(
            F.sequence(F.lit(1), F.least(overlap, F.lit(MAX_PREFIX_LEVELS))),
            estimate_cost,
        )
    )["level"]


def link_similar_sets(sets: pa.Table, threshold: Fraction) -> pa.Table:
    """Return edges (id, other) that connect each set flagged ``probes`` to all similar ``indexed`` sets.

    Sets already in the same connected component are not compared, so n sets produce fewer than n edges.
    """
    joiner = _SetSimilarityJoiner(sets, threshold)
    for probe in np.flatnonzero(sets["probes"].to_numpy()):
        candidates = joiner.candidates(probe)
        # In a cluster of near-duplicates, linking the top candidate first usually avoids verifying the rest.
        joiner.link_similar(probe, candidates[:1])
        joiner.link_similar(probe, candidates[1:])
    edges = pa.table({"id": sets["id"], "other": sets["id"].take(joiner.groups)})
    return edges.filter(joiner.groups != np.arange(len(sets)))


def count_similar(sets: pa.Table, threshold: Fraction) -> pa.Table:
    """For each set flagged ``probes``, sum the ``copies`` of all other similar ``indexed`` sets as ``links``."""
    joiner = _SetSimilarityJoiner(sets, threshold)
    copies = sets["copies"].to_numpy()
    probes = np.flatnonzero(sets["probes"].to_numpy())
    link_counts = [
        copies[joiner.similar(probe, joiner.candidates(probe))].sum()
        for probe in probes
    ]
    return pa.table(
        {"id": sets["id"].take(probes), "links": pa.array(link_counts, pa.int64())}
    )


class _SetSimilarityJoiner:
    """Holds dictionary-encoded sets, an inverted index of the indexed sets' longest prefixes, and component labels."""

    def __init__(self, sets: pa.Table, threshold: Fraction):
        self.threshold = threshold
        self.sizes = sets["size"].to_numpy()
        self.levels = sets["level"].to_numpy()
        self.overlaps = -(-self.sizes * threshold.numerator // threshold.denominator)
        self.lengths = pc.list_value_length(sets["tokens"]).to_numpy()
        self.starts = self.lengths.cumsum() - self.lengths
        encoded = sets["tokens"].combine_chunks().flatten().dictionary_encode()
        self.tokens = encoded.indices.to_numpy()
        self.in_probe = np.zeros(len(encoded.dictionary), bool)
        self.groups = np.arange(len(sets))

        prefix_lengths = (
            self.lengths - (self.overlaps - MAX_PREFIX_LEVELS).clip(0)
        ) * sets["indexed"].to_numpy()
        positions = ranges(self.starts, prefix_lengths)
        token_order = self.tokens[positions].argsort()
        self.holders = self.groups.repeat(prefix_lengths)[token_order]
        self.tokens_left = (self.starts + self.lengths)[self.holders] - positions[
            token_order
        ]
        self.list_sizes = np.bincount(
            self.tokens[positions], minlength=len(self.in_probe)
        )
        self.list_starts = self.list_sizes.cumsum() - self.list_sizes

    def candidates(self, probe: int) -> np.ndarray:
        """Return the indexed sets in other components that pass the prefix filter, most matches first."""
        size = self.sizes[probe]
        level = self.levels[probe]
        length = self.lengths[probe]
        prefix = self._tokens_of(probe)[: length - self.overlaps[probe] + level]
        postings = ranges(self.list_starts[prefix], self.list_sizes[prefix])
        set_indices = self.holders[postings]
        probe_tokens_left = (length - np.arange(len(prefix))).repeat(
            self.list_sizes[prefix]
        )
        # Knowing both sizes raises the pair's required overlap, which shortens both prefixes.
        min_overlaps = self._needed_overlap(size, self.sizes)
        in_both_prefixes = (
            np.minimum(probe_tokens_left, self.tokens_left[postings])
            > min_overlaps[set_indices] - level
        )
        match_counts = np.bincount(
            set_indices[in_both_prefixes], minlength=len(self.sizes)
        )
        passes_length_filter = np.minimum(length, self.lengths) >= min_overlaps
        (candidates,) = (
            (match_counts >= level)
            & passes_length_filter
            & (self.groups != self.groups[probe])
        ).nonzero()
        return candidates[np.argsort(-match_counts[candidates], stable=True)]

    def similar(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose exact overlap with the probe meets the Jaccard threshold."""
        if not len(candidates):
            return candidates
        lengths = self.lengths[candidates]
        self.in_probe[self._tokens_of(probe)] = True
        is_shared = self.in_probe[self.tokens[ranges(self.starts[candidates], lengths)]]
        self.in_probe[self._tokens_of(probe)] = False
        overlaps = np.add.reduceat(
            is_shared, lengths.cumsum() - lengths, dtype=np.int64
        )
        return candidates[
            overlaps >= self._needed_overlap(self.sizes[probe], self.sizes[candidates])
        ]

    def link_similar(self, probe: int, candidates: np.ndarray) -> None:
        """Merge the probe's connected component with those of the similar candidates."""
        similar = self.similar(
            probe, candidates[self.groups[candidates] != self.groups[probe]]
        )
        if not len(similar):
            return
        merge_mask = np.zeros(len(self.groups), bool)
        merge_mask[self.groups[similar]] = True
        self.groups[merge_mask[self.groups]] = self.groups[probe]

    def _tokens_of(self, set_index: int) -> np.ndarray:
        return self.tokens[
            self.starts[set_index] : self.starts[set_index] + self.lengths[set_index]
        ]

    def _needed_overlap(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        return -(
            -(size + other_sizes)
            * self.threshold.numerator
            // sum(self.threshold.as_integer_ratio())
        )
