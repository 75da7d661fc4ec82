import math
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from reelmark.llm import queries, simhash
from reelmark.llm.decontamination import (
    BROADCAST_BYTES,
    DEFAULT_MATCH_CONFIG,
    MatchConfig,
    drop_leaks,
    find_leaks,
)

ITEM_SCHEMA = "item_id long, text string"


def compute_simhash(words):
    hashes = np.array(
        [xxhash.xxh64_intdigest(word.encode(), seed=42) for word in set(words)],
        np.uint64,
    )
    return 2 * (hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1).sum(
        axis=0
    ) > len(hashes)


def brute_force(texts, items, config):
    """Find leaks by comparing every window of every text with every benchmark item."""

    def get_shingles(words):
        width = config.shingle_words
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }

    item_frequencies = Counter(
        shingle for item in items for shingle in get_shingles(item)
    )

    def sum_idf_weights(shingles):
        return sum(
            math.ceil(1_000 * math.log1p(len(items) / item_frequencies[shingle]))
            for shingle in shingles
        )

    for item_id, item in enumerate(items):
        item_shingles = get_shingles(item)
        for doc_id, text in enumerate(texts):
            candidates = []
            for start in range(max(len(text) - len(item) + 1, 1)):
                window = text[start : start + len(item)]
                similarity = sum_idf_weights(
                    item_shingles & get_shingles(window)
                ) / sum_idf_weights(item_shingles)
                if similarity >= config.min_similarity:
                    candidates.append(
                        (
                            -similarity,
                            (compute_simhash(window) != compute_simhash(item)).sum(),
                            start,
                            len(window),
                        )
                    )
            if matches := [
                candidate for candidate in candidates if candidate[1] <= config.radius
            ]:
                yield doc_id, item_id, -min(matches)[0], *min(matches)[1:]


@pytest.mark.parametrize(
    ("matching", "broadcast_bytes"),
    [(DEFAULT_MATCH_CONFIG, BROADCAST_BYTES), (MatchConfig(2, 0.6, 7), 0)],
)
def test_window_pruning_matches_brute_force(
    table, documents, words, matching, broadcast_bytes
):
    rng = random.Random(4)
    template = words(9)
    items = [words(rng.randint(6, 60)) for _ in range(6)] + [
        template + words(12) for _ in range(4)
    ]
    texts = [template + words(30), items[0][1:]]
    for _ in range(60):
        passage = rng.choice(items)[rng.choice([0, 0, 1, 4]) :]
        for _ in range(rng.randint(0, 2)):
            passage[rng.randrange(len(passage))] = "edited"
        texts.append(words(rng.randint(0, 15)) + passage + words(rng.randint(0, 15)))
    benchmark = table(ITEM_SCHEMA, list(enumerate(map(" ".join, items))))
    actual = find_leaks(
        documents(map(" ".join, texts)),
        benchmark,
        matching,
        broadcast_bytes=broadcast_bytes,
    )
    expected = sorted(brute_force(texts, items, matching))
    assert any(leak[2] < 1 for leak in expected) and 10 < len(expected) < 60
    assert sorted(map(tuple, actual.collect())) == expected


def test_finds_item_at_any_offset_in_long_text(table, documents, words):
    item, filler = words(20), words(1_030)
    offsets = [*range(485, 545), *range(1_000, 1_031)]
    docs = documents(
        " ".join(filler[:offset] + item + filler[offset:]) for offset in offsets
    )
    leaks = (
        find_leaks(docs, table(ITEM_SCHEMA, [(1, " ".join(item))]))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.first_word, row.similarity) for row in leaks] == [
        (offset, 1.0) for offset in offsets
    ]


def test_multi_index_matches_each_fingerprint_within_radius_exactly_once(table):
    rng = random.Random(5)
    pairs = []
    for pair_id in range(300):
        fingerprint = rng.getrandbits(64)
        perturbed = fingerprint ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, 11))
        )
        pairs.append((pair_id, fingerprint - (1 << 63), perturbed - (1 << 63)))
    left, right = F.col("left"), F.col("right")
    shared_key = F.explode(
        F.array_intersect(simhash.probe_keys(left), simhash.index_keys(right, 11))
    )
    key_matches = table("id int, left long, right long", pairs).withColumn(
        "key", shared_key
    )
    first_matches = key_matches.where(
        simhash.is_first_matching_key(F.col("key"), left, right, 11)
    )
    assert sorted(row.id for row in first_matches.collect()) == list(range(300))


def test_drops_edge_case_rows_only_if_contaminated(table, words):
    item = words(20)
    passage = " ".join(item)
    benchmark = table(
        ITEM_SCHEMA,
        [(None, passage), (None, passage), (1, None), (2, "?!"), (3, "Yes, sir")],
    )
    contaminated_rows = [
        (1, "!! ".join(item).upper()),
        (None, passage),
        (2, "yes sir."),
        (3, " ".join(words(30_000) + item)),
    ]
    clean_rows = [
        (1, "same id"),
        (None, "no id"),
        (4, None),
        (5, ""),
        (6, "?!"),
        *[(7, "yes sir, said the cook")] * 2,
    ]
    docs = table(
        "doc_id long, text string, id int, words int",
        [(*row, 7, 8) for row in contaminated_rows + clean_rows],
    )
    assert Counter(map(tuple, drop_leaks(docs, benchmark).collect())) == Counter(
        (*row, 7, 8) for row in clean_rows
    )


def test_handles_empty_inputs(table, documents):
    assert drop_leaks(documents(["some text"]), table(ITEM_SCHEMA, [])).count() == 1
    assert (
        find_leaks(documents([]), table(ITEM_SCHEMA, [(1, "some text")])).count() == 0
    )


def test_query_finds_verbatim_items_without_python_udfs(
    spark, sample, sample_documents
):
    items = queries.read_table(spark, sample, "benchmark").collect()
    expected = {
        (row["doc_id"], item.item_id)
        for row in sample_documents
        for item in items
        if item.text in row["text"]
    }
    leaks = queries.benchmark_leaks(spark, sample)
    assert (
        expected and {(row.doc_id, row.item_id) for row in leaks.collect()} == expected
    )
    assert not any(
        keyword in leaks._jdf.queryExecution().toString()
        for keyword in ("Python", "Pandas", "Arrow")
    )
