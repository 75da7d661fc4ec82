import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmark.llm import queries
from reelmark.llm.anchors import split_by_anchor
from reelmark.llm.substring_dedup import remove_duplicate_substrings
from reelmark.llm.suffix_array import build_suffix_arrays

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from([0, 1, 255]), max_size=60).map(bytes)


def brute_force(texts, length):
    """Yield the removed duplicate spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + length]
        for data in encoded
        for start in range(len(data) - length + 1)
    )
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"\1" * length
        remaining_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield [
            run.span() for run in re.finditer(b"\1+", duplicate_mask)
        ], remaining_bytes


def outcomes(result_df):
    return [
        ([tuple(span) for span in row.removed], bytes(row.kept))
        for row in result_df.orderBy("doc_id").collect()
    ]


@settings(deadline=None, database=None)
@given(st.lists(SMALL_ALPHABET_BYTES | st.binary(max_size=40), max_size=6))
def test_suffix_arrays_sort_suffixes_per_text(texts):
    expected, offset = [], 0
    for text in texts:
        expected += [
            offset + start
            for _, start in sorted((text[start:], start) for start in range(len(text)))
        ]
        offset += len(text)
    sizes = np.array([len(text) for text in texts], np.int64)
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), sizes).tolist()
        == expected
    )


@settings(deadline=None, database=None)
@given(st.lists(SMALL_ALPHABET_BYTES, max_size=5), st.integers(1, 6))
def test_segments_cover_every_window_once_and_equal_windows_share_an_anchor(
    texts, width
):
    rows, segments = split_by_anchor(pa.array(texts, pa.binary()), 6, width)
    anchor_by_window, positions = {}, []
    for row, anchor, offset, num_windows in zip(
        rows, segments["anchor"], segments["first"], segments["windows"], strict=True
    ):
        for start in range(offset, offset + num_windows):
            assert (
                anchor_by_window.setdefault(texts[row][start : start + 6], anchor)
                == anchor
            )
            positions.append((row, start))
    assert positions == [
        (row, start) for row, text in enumerate(texts) for start in range(len(text) - 5)
    ]


def test_edge_case_texts_match_brute_force(documents, words):
    def generate_text(num_words):
        return " ".join(words(num_words))

    passage = generate_text(80).replace("é", "e")
    long_text = generate_text(15_000)
    texts = [
        None,
        "",
        "short",
        "short",
        f"{generate_text(30)}<{passage[:200]}>{generate_text(30)}",
        f"[{passage[:200]}]",
        f"({passage[250:449]})",
        f"|{passage[250:449]}|",
        "x" * 200,
        "y" * 201,
        "ab" * 3_000,
        f"é{'z' * 10}{long_text[500:900]}",
        f"©{'z' * 10}{long_text[500:900]}",
        long_text + long_text[40_000:40_300],
    ]
    assert outcomes(remove_duplicate_substrings(documents(texts))) == list(
        brute_force(texts, 200)
    )


@pytest.mark.parametrize("bucket_bytes", [60, 100_000])
def test_splitting_oversized_buckets_preserves_results(documents, bucket_bytes):
    rng = random.Random(1)

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randint(0, 40)))

    texts = [
        f"{generate_noise()}a common passage{generate_noise()}" for _ in range(150)
    ]
    assert outcomes(
        remove_duplicate_substrings(documents(texts), 24, bucket_bytes=bucket_bytes)
    ) == list(brute_force(texts, 24))


def test_handles_null_and_duplicate_ids_and_column_collisions(table):
    rows = [
        (None, "éabcd1"),
        (None, "2©abcd"),
        (1, "twice"),
        (1, "twice"),
        (1, "other"),
    ]
    docs_df = table(
        "doc_id long, text string, id int, _ID int, kept int",
        [(*row, 7, 8, 9) for row in rows],
    )
    actual = (
        remove_duplicate_substrings(docs_df, 5)
        .select("text", "kept_text", "id", "_ID")
        .collect()
    )
    expected = [
        ("éabcd1", "\ufffd1"),
        ("2©abcd", "2\ufffd"),
        ("twice", ""),
        ("twice", ""),
        ("other", "other"),
    ]
    assert Counter(map(tuple, actual)) == Counter((*row, 7, 8) for row in expected)


def test_handles_empty_table(documents):
    assert remove_duplicate_substrings(documents([])).count() == 0


def test_query_matches_brute_force(spark, sample, sample_documents):
    actual = {
        row.doc_id: tuple(row[1:])
        for row in queries.repeated_passages(spark, sample).collect()
    }
    expected = brute_force([row["text"] for row in sample_documents], 200)
    for row, (spans, remaining_bytes) in zip(sample_documents, expected, strict=True):
        size = len(row["text"].encode())
        assert actual[row["doc_id"]] == (
            size,
            size - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes).hexdigest(),
        )
