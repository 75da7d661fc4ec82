"""Column expressions for 64-bit SimHash fingerprints and multi-index hashing.

Two fingerprints within Hamming distance r differ by at most r // NUM_BLOCKS bits in at least one block
(Norouzi, Punjani and Fleet, 2012). Joining one side's blocks to bit-flipped variants of the other side's
blocks therefore finds every such pair.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmark.functions.columns import collection_literal

NUM_BLOCKS = 4
BLOCK_BITS = 64 // NUM_BLOCKS


def fingerprint(hashes: Column) -> Column:
    """Compute the SimHash as the bitwise majority of the 64-bit feature ``hashes`` (Charikar, 2002)."""

    def append_majority_bit(acc: Column, position: Column) -> Column:
        num_ones = F.size(
            F.filter(hashes, lambda value: F.getbit(value, position) == 1)
        )
        return F.shiftleft(acc, 1).bitwiseOR(
            (2 * num_ones > F.size(hashes)).cast("long")
        )

    # Keep the result non-nullable, or a downstream join would make Spark recompute it to filter out nulls.
    zero = F.lit(0).cast("long")
    return F.coalesce(
        F.aggregate(F.sequence(F.lit(63), F.lit(0)), zero, append_majority_bit), zero
    )


def distance(left: Column, right: Column) -> Column:
    return F.bit_count(left.bitwiseXOR(right))


def probe_keys(bits: Column) -> Column:
    """Return one join key per block, combining the block's index and its bits."""
    return F.array(
        *[_extract_block(bits, i) + (i << BLOCK_BITS) for i in range(NUM_BLOCKS)]
    )


def index_keys(bits: Column, radius: int) -> Column:
    """Return join keys that match at least one of the ``probe_keys`` of every fingerprint within ``radius``."""
    masks = collection_literal(
        [
            mask
            for mask in range(1 << BLOCK_BITS)
            if mask.bit_count() <= radius // NUM_BLOCKS
        ],
        "array<long>",
    )
    return F.flatten(
        F.transform(
            probe_keys(bits),
            lambda key: F.transform(masks, lambda mask: key.bitwiseXOR(mask)),
        )
    )


def is_first_matching_key(
    key: Column, left: Column, right: Column, radius: int
) -> Column:
    """Check whether ``key`` is the pair's first matching join key, to deduplicate pairs without a shuffle."""
    block_matches = [
        F.bit_count(_extract_block(left.bitwiseXOR(right), i)) <= radius // NUM_BLOCKS
        for i in range(NUM_BLOCKS)
    ]
    return F.array_position(F.array(*block_matches), True) - 1 == F.shiftright(
        key, BLOCK_BITS
    )


def _extract_block(bits: Column, block_index: int) -> Column:
    return F.shiftrightunsigned(bits, block_index * BLOCK_BITS).bitwiseAND(
        (1 << BLOCK_BITS) - 1
    )
