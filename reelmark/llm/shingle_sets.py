"""Build each document's set of word shingles, sorted by ascending document frequency.

A corpus has about as many distinct shingles as words, so one row per shingle would be many times larger
than the text itself. Instead, documents are partitioned into batches and shingles into bands of hash
values. Each batch emits one packed row of counts per band, and each band returns totals only for shingles
found in multiple documents. Even a shingle shared by a third of the corpus costs just one count per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmark.llm.arrays import flatten_bytes, find_runs, mix64
from reelmark.llm.frames import split_batch

BATCH_BYTES = 4 << 20
_BATCHES_PER_BAND = 2
_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(0xFFFFFFFF)
_PACKED_COUNTS_SCHEMA = "band long, batch long, keys binary, counts binary"


def build_shingle_sets(
    texts_df: DataFrame,
    shingle_size: int,
    threshold: Fraction,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Compute the hashed shingle set and its ``size`` for each row of ``texts_df`` (id, checksum, text).

    ``tokens`` lists the shingles shared with other documents, rarest first, and ``frequencies`` holds their
    document frequencies. Both are null if too few are shared to reach a Jaccard similarity of ``threshold``.

    Counts are keyed by band plus 32 more hash bits. An occasional collision overestimates a frequency, but
    does so equally for every document, so all sets still follow the same global order.
    """
    total_bytes = (
        texts_df.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[
            0
        ]
        or 1
    )
    # Above ~350 GB, batch size grows with the square root of the corpus size so a row still packs a dozen counts.
    num_batches = -(-total_bytes // max(batch_bytes, isqrt(48 * total_bytes)))
    num_bands = np.uint64(-(-num_batches // _BATCHES_PER_BAND))

    def to_count_keys(tokens: np.ndarray) -> np.ndarray:
        return (
            tokens >> _HALF_BITS
        ) * num_bands & ~_LOW_HALF_MASK | tokens & _LOW_HALF_MASK

    def count_batch(key: tuple[pa.Scalar, ...], docs: pa.Table) -> pa.Table:
        keys = np.sort(
            to_count_keys(
                np.concatenate(list(hash_shingles(docs["text"], shingle_size)))
            )
        )
        run_starts, counts = find_runs(keys)
        return _pack_counts(
            keys[run_starts], np.full(len(run_starts), key[0].as_py()), counts
        )

    def rank_batch(docs: pa.Table, global_counts: pa.Table) -> pa.Table:
        keys, _, totals = _unpack_counts(global_counts.sort_by("band"))
        keys = np.append(keys, ~np.uint64(0))
        totals = np.append(totals, 1)
        sizes, token_lists, frequencies = [], [], []
        for tokens in hash_shingles(docs["text"], shingle_size):
            doc_keys = to_count_keys(tokens)
            indices = keys.searchsorted(doc_keys)
            is_shared = keys[indices] == doc_keys
            counts = totals[indices[is_shared]]
            is_candidate = (
                len(tokens) > 0
                and len(counts) * threshold.denominator
                >= len(tokens) * threshold.numerator
            )
            sizes.append(len(tokens))
            token_lists.append(
                tokens[is_shared][counts.argsort(stable=True)].view(np.int64)
                if is_candidate
                else None
            )
            frequencies.append(np.sort(counts) if is_candidate else None)
        return pa.table(
            {
                "id": docs["id"],
                "checksum": docs["checksum"],
                "size": pa.array(sizes, pa.int64()),
                "tokens": pa.array(token_lists, pa.list_(pa.int64())),
                "frequencies": pa.array(frequencies, pa.list_(pa.int64())),
            }
        )

    batched_df = texts_df.withColumn(
        "batch", F.pmod(F.xxhash64("id", "checksum"), F.lit(num_batches))
    )
    batched_df = batched_df.repartition("batch").dropDuplicates(
        ["batch", "id", "checksum"]
    )
    partial_counts_df = batched_df.groupBy("batch").applyInArrow(
        count_batch, _PACKED_COUNTS_SCHEMA
    )
    global_counts_df = partial_counts_df.groupBy("band").applyInArrow(
        _aggregate_band_counts, _PACKED_COUNTS_SCHEMA
    )
    schema = f"{texts_df.select('id', 'checksum').schema.toDDL()}, size long, tokens array<long>, frequencies array<long>"
    return (
        batched_df.groupBy("batch")
        .cogroup(global_counts_df.groupBy("batch"))
        .applyInArrow(rank_batch, schema)
    )


def hash_shingles(texts: pa.ChunkedArray, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes.

    A non-blank text with fewer than ``shingle_size`` words produces a single shingle. Words are split on
    ASCII whitespace, and only A to Z are lowercased.
    """
    for part in (part for chunk in texts.chunks for part in split_batch(chunk)):
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(part))
        words = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = words.flatten().cast(pa.binary()).dictionary_encode()
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, unique_words), np.uint64)[
            encoded.indices.to_numpy()
        ]

        # Zero-pad each text so that short texts still fill one shingle.
        word_counts = pc.list_value_length(words).fill_null(0).to_numpy()
        hashes = np.insert(hashes, word_counts.cumsum().repeat(shingle_size - 1), 0)
        shingles = hashes
        for offset in range(1, shingle_size):
            shingles = mix64(shingles[:-1]) + hashes[offset:]
        starts = (word_counts + shingle_size - 1).cumsum() - (
            word_counts + shingle_size - 1
        )
        for start, count in zip(starts.tolist(), word_counts.tolist(), strict=True):
            doc_shingles = np.sort(
                shingles[start : start + max(count - shingle_size + 1, min(count, 1))]
            )
            yield doc_shingles[find_runs(doc_shingles)[0]]


def _aggregate_band_counts(tallies: pa.Table) -> pa.Table:
    """Return, for each batch, the corpus-wide counts of its shingles that occur in multiple documents."""
    keys, batch_ids, counts = _unpack_counts(tallies)
    order = keys.argsort()
    run_starts, run_lengths = find_runs(keys[order])
    counts[order] = np.add.reduceat(counts[order], run_starts).repeat(run_lengths)
    is_shared = counts > 1
    return _pack_counts(keys[is_shared], batch_ids[is_shared], counts[is_shared])


def _pack_counts(
    keys: np.ndarray, batch_ids: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Pack each (band, batch) run into one row, storing its counts in the smallest dtype that fits."""
    band_ids = (keys >> _HALF_BITS).view(np.int64)
    run_starts, _ = find_runs(band_ids, batch_ids)
    runs = [slice(*bounds) for bounds in pairwise([*run_starts, len(keys)])]
    downcast_counts = (
        counts[run].astype(np.min_scalar_type(counts[run].max())) for run in runs
    )
    return pa.table(
        {
            "band": band_ids[run_starts],
            "batch": batch_ids[run_starts],
            "keys": pa.array(
                [keys[run].astype(np.uint32).tobytes() for run in runs], pa.binary()
            ),
            "counts": pa.array(
                [run_counts.tobytes() for run_counts in downcast_counts], pa.binary()
            ),
        }
    )


def _unpack_counts(tallies: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, bounds = flatten_bytes(tallies["keys"].combine_chunks())
    sizes = np.diff(bounds) // 4
    keys = tallies["band"].to_numpy().astype(np.uint64).repeat(
        sizes
    ) << _HALF_BITS | data.view(np.uint32)
    packed = zip(tallies["counts"].to_pylist(), sizes, strict=True)
    counts = [
        np.frombuffer(buffer, f"u{len(buffer) // size}") for buffer, size in packed
    ]
    return (
        keys,
        tallies["batch"].to_numpy().repeat(sizes),
        np.concatenate([sizes[:0], *counts], dtype=np.int64),
    )
