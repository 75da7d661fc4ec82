import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from math import ceil

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelmark.llm import queries
from reelmark.llm.adaptive_prefix import (
    MAX_PREFIX_LEVELS,
    choose_prefix_level,
    link_similar_sets,
)
from reelmark.llm.jaccard_join import (
    SimilarityConfig,
    count_links,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.graphs import find_connected_components


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def find_similar_pairs(sets: dict, threshold):
    def is_similar(left, right):
        return bool(left) and len(left & right) >= threshold * len(left | right)

    return [(a, b) for a, b in combinations(sets, 2) if is_similar(sets[a], sets[b])]


def find_components(sets: dict, threshold):
    return find_connected_components(sets, find_similar_pairs(sets, threshold))


def brute_force(texts: dict, similarity):
    shingles = {
        doc_id: shingle_set(text, similarity.shingle_words)
        for doc_id, text in texts.items()
    }
    return {
        doc_id: (len(shingles[doc_id]), root)
        for doc_id, root in find_components(shingles, similarity.ratio).items()
    }


def outcomes(result_df):
    return {
        row.doc_id: (row.n_shingles, row.component_id) for row in result_df.collect()
    }


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sets(st.integers(0, 15), min_size=1), st.integers(1, MAX_PREFIX_LEVELS)
        ),
        min_size=1,
        max_size=8,
    ),
    st.sampled_from([Fraction(1, 3), Fraction(3, 5), Fraction(17, 20), Fraction(1)]),
)
def test_prefix_filter_preserves_components_at_every_level(sets_with_levels, threshold):
    rows = [
        {
            "id": set_id,
            "size": len(tokens),
            "tokens": sorted(tokens),
            "level": min(level, ceil(len(tokens) * threshold)),
        }
        for set_id, (tokens, level) in enumerate(sets_with_levels)
    ]
    links = link_similar_sets(
        pa.Table.from_pylist([row | {"probes": True, "indexed": True} for row in rows]),
        threshold,
    )
    actual = find_connected_components(
        range(len(rows)), [link.values() for link in links.to_pylist()]
    )
    assert actual == find_components(
        {set_id: tokens for set_id, (tokens, _) in enumerate(sets_with_levels)},
        threshold,
    )


def test_prefix_extends_while_additional_tokens_are_rare(table):
    rows = [(0, [2] * 21 + [9_000] * 79), (1, [2] * 23 + [9_000] * 77), (2, [2] * 100)]
    level = choose_prefix_level(F.lit(100), F.col("frequencies"), Fraction(4, 5))
    level_rows = (
        table("id int, frequencies array<long>", rows)
        .orderBy("id")
        .select(level)
        .collect()
    )
    assert [row[0] for row in level_rows] == [1, 3, MAX_PREFIX_LEVELS]


@pytest.fixture
def edited_texts(words):
    rng = random.Random(2)
    texts = [words(rng.randint(20, 90)) for _ in range(8)]
    for _ in range(250):
        edited = list(rng.choice(texts))
        for _ in range(rng.randint(0, 6)):
            position = rng.randrange(len(edited))
            edited[position : position + rng.randint(0, 2)] = words(rng.randint(0, 2))
        texts.append(edited)
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(4, 0.85),
        SimilarityConfig(2, 0.7, block_tokens=900, batch_bytes=5_000),
    ],
)
def test_near_duplicate_groups_match_brute_force(documents, edited_texts, similarity):
    expected = brute_force(dict(enumerate(edited_texts)), similarity)
    assert 30 < sum(doc_id != root for doc_id, (_, root) in expected.items()) < 250
    assert (
        outcomes(group_near_duplicates(documents(edited_texts), similarity)) == expected
    )


def test_link_counts_match_brute_force_across_blocks(documents, edited_texts, words):
    similarity = SimilarityConfig(2, 0.7, block_tokens=900, batch_bytes=50_000)
    long_text = words(30_000)
    texts = [
        *edited_texts,
        *edited_texts[:1] * 120,
        None,
        "",
        " ",
        " ".join(long_text),
        " ".join(long_text[900:]),
    ]
    shingles = {
        doc_id: shingle_set(text, similarity.shingle_words)
        for doc_id, text in enumerate(texts)
    }
    expected_counts = Counter(
        doc_id
        for pair in find_similar_pairs(shingles, similarity.ratio)
        for doc_id in pair
    )
    actual = (
        count_links(documents(texts), similarity).select("doc_id", "n_links").collect()
    )
    assert sorted(map(tuple, actual)) == [
        (doc_id, expected_counts[doc_id]) for doc_id in shingles
    ]


def test_link_counts_handle_null_and_duplicate_ids_and_column_collisions(table):
    rows = [
        (None, "a b", 0),
        (1, "a b", 1),
        (1, "a b", 1),
        (1, "c", 0),
        (2, "A B", 1),
        (3, None, 0),
    ]
    docs_df = table(
        "doc_id long, text string, n_links int, id int",
        [(doc_id, text, 9, 7) for doc_id, text, _ in rows],
    )
    assert Counter(map(tuple, count_links(docs_df).collect())) == Counter(
        (*row, 7) for row in rows
    )


def test_handles_edge_case_texts_and_threshold_boundary(documents, words):
    base = words(23)
    other = words(23)
    long_text = words(30_000)
    texts = [
        None,
        "",
        " \t\n",
        " \t\n",
        "One  two",
        "one\x0btwo\n",
        "one\xa0two",
        "É",
        "é",
        "a a a a a",
        "a a a a",
    ]
    texts += map(
        " ".join, [base, base[:20], other, other[:19], long_text, long_text[:29_000]]
    )
    actual = outcomes(
        group_near_duplicates(documents(texts), SimilarityConfig(4, 0.85))
    )
    assert actual == brute_force(dict(enumerate(texts)), SimilarityConfig(4, 0.85))
    assert (actual[12], actual[14]) == ((17, 11), (16, 14))


def test_unique_shingles_count_against_similarity(documents, words):
    first, second = words(103), words(103)
    texts = [
        " ".join(shared + words(num_unique))
        for shared, num_unique in [(first, 8)] * 3 + [(second, 9)] * 3
    ]
    actual = outcomes(
        group_near_duplicates(documents(texts), SimilarityConfig(4, 0.85))
    )
    assert [actual[doc_id][1] for doc_id in range(6)] == [0, 0, 0, 3, 4, 5]


def test_handles_null_and_duplicate_ids_and_column_collisions(table):
    rows = [(None, "a b"), (1, "a b"), (1, "a b"), (2, "A B"), (3, None)]
    docs_df = table(
        "doc_id long, text string, id int, _copy int, component_id int",
        [(*row, 7, 8, 9) for row in rows],
    )
    grouped_rows = (
        group_near_duplicates(docs_df).select("doc_id", "component_id", "id").collect()
    )
    assert Counter(map(tuple, grouped_rows)) == {
        (None, None, 7): 1,
        (1, 1, 7): 2,
        (2, 1, 7): 1,
        (3, 3, 7): 1,
    }
    expected = [(None, "a b", 7, 8, 9), (1, "a b", 7, 8, 9), (3, None, 7, 8, 9)]
    assert Counter(map(tuple, drop_near_duplicates(docs_df).collect())) == Counter(
        expected
    )


def test_handles_empty_table(documents):
    assert group_near_duplicates(documents([])).count() == 0
    assert count_links(documents([])).count() == 0


def test_query_matches_brute_force(spark, sample, sample_documents):
    expected = brute_force(
        {row["doc_id"]: row["text"] for row in sample_documents},
        SimilarityConfig(4, 0.85),
    )
    assert outcomes(queries.near_duplicate_documents(spark, sample)) == expected
