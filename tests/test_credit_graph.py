"""Compare graph jobs with Python references on a graph with high-degree nodes, isolated components and a long chain."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from reelmark.operators.components import connected_components
from reelmark.operators.label_waves import MostFrequentLabelRule, propagate_labels
from reelmark.sources.scratch import scratch_path, scratch_scope
from tests.comparison import assert_same_rows

CREDIT_SCHEMA = "tconst string, nconst string"

rng = random.Random(11)
CHAIN_TITLES = [f"tt{number}" for number in rng.sample(range(900, 1100), 150)]
RANDOM_EDGES = [
    *[(f"tt{rng.randrange(150)}", f"nm{rng.randrange(150)}") for _ in range(260)],
    *[("tt1", f"extra{number}") for number in range(100)],
    *[(f"tt{number}", "hub") for number in range(0, 150, 9)],
    *[("tt500", "loner"), ("tt501", "tt500")] * 2,
]
EDGES = (
    RANDOM_EDGES
    + RANDOM_EDGES[:40]
    + [
        (title, f"link{index + offset}")
        for index, title in enumerate(CHAIN_TITLES)
        for offset in (0, 1)
    ]
)


def commonest(labels):
    return min(
        Counter(labels).items(),
        key=lambda label_count: (-label_count[1], label_count[0]),
    )[0]


def propagate_labels_in_python(seeds, edges, choose_label):
    title_labels, person_labels, iterations = dict(seeds), {}, dict.fromkeys(seeds, 0)

    def label_neighbors(directed_edges, source_labels, target_labels):
        candidates = defaultdict(list)
        for source, target in directed_edges:
            if source in source_labels and target not in target_labels:
                candidates[target].append(source_labels[source])
        target_labels.update(
            {target: choose_label(labels) for target, labels in candidates.items()}
        )
        return candidates

    while label_neighbors(set(edges), title_labels, person_labels):
        iterations |= dict.fromkeys(
            label_neighbors(
                {edge[::-1] for edge in edges}, person_labels, title_labels
            ),
            max(iterations.values()) + 1,
        )
    return {title: (label, iterations[title]) for title, label in title_labels.items()}


def find_components_in_python():
    roots = {}
    for title in sorted({title for title, _ in EDGES}):
        if title not in roots:
            roots |= dict.fromkeys(
                propagate_labels_in_python({title: title}, EDGES, min), title
            )
    return roots


def test_connected_components_are_independent_of_block_size(table):
    roots = find_components_in_python()
    edges = [(title, f"~{person}") for title, person in rng.sample(EDGES, len(EDGES))]
    expected = roots | {person: roots[title] for title, person in edges}
    assert_same_rows(
        connected_components(table(CREDIT_SCHEMA, edges), block_edges=8),
        list(expected.items()),
    )


def test_label_propagation_cleans_up_intermediate_scratch_data(spark, table):
    seeds = {"tt30": 1, "tt4": 2, "tt77": 0}
    expected = [
        (title, *assignment)
        for title, assignment in propagate_labels_in_python(
            seeds, RANDOM_EDGES, commonest
        ).items()
    ]
    with scratch_scope(spark):
        seeds_df = table("tconst string, label int", seeds.items())
        result_df = propagate_labels(
            seeds_df, table(CREDIT_SCHEMA, set(RANDOM_EDGES)), MostFrequentLabelRule()
        )
        assert_same_rows(result_df, expected)
        remaining_dirs = {
            directory.name
            for directory in Path(scratch_path(spark, "any")).parent.iterdir()
        }
        assert remaining_dirs == {
            Path(file).parent.name for file in result_df.inputFiles()
        }
