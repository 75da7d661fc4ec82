"""Controlled tag vocabulary and bitmask encoding of tag sets."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmark.functions.columns import ColumnOrName, to_column, collection_literal
from reelmark.functions.text import split_items

# A mask is a non-negative 64-bit integer.
MAX_TAGS = 63

# Number of tags that the prompts request per answer.
MIN_ANSWER_TAGS = 5
MAX_ANSWER_TAGS = 10


@dataclass(frozen=True)
class Vocabulary:
    """An ordered list of tags. The first tag maps to the highest bit of a mask and the last to bit 0.

    ``withheld`` tags can be stored and searched for, but are excluded from prompts.
    """

    tags: tuple[str, ...]
    withheld: frozenset[str] = frozenset()

    def __post_init__(self):
        if not 1 <= len(self.tags) <= MAX_TAGS:
            raise ValueError(f"A mask holds 1 to {MAX_TAGS} tags")
        if len(set(self.tags)) != len(self.tags):
            raise ValueError("A tag is listed twice")
        if any(not tag or "," in tag or tag != tag.strip() for tag in self.tags):
            raise ValueError(
                "A tag must be non-empty, without commas or outer white space"
            )

    @property
    def width(self) -> int:
        return len(self.tags)

    @property
    def offered(self) -> tuple[str, ...]:
        return tuple(tag for tag in self.tags if tag not in self.withheld)

    @property
    def bits(self) -> dict[str, int]:
        """Mapping from each tag to its bit value."""
        return {
            tag: 1 << (self.width - 1 - index) for index, tag in enumerate(self.tags)
        }

    def mask_of(self, tags: Iterable[str | None]) -> int:
        """Encode a Python iterable of tags as a bitmask, ignoring unknown and duplicate tags."""
        tag_set = set(tags)
        return sum(bit for tag, bit in self.bits.items() if tag in tag_set)

    def as_array(self) -> Column:
        return collection_literal(self.tags, "array<string>")

    def is_tag(self, item: ColumnOrName) -> Column:
        return to_column(item).isin(*self.tags)

    def known(self, items: ColumnOrName) -> Column:
        """Return the distinct in-vocabulary items, preserving input order."""
        return F.array_distinct(F.filter(items, self.is_tag))

    def unknown(self, items: ColumnOrName) -> Column:
        """Return the distinct out-of-vocabulary items, preserving input order."""
        return F.array_distinct(F.filter(items, lambda item: ~self.is_tag(item)))

    def encode(self, items: ColumnOrName) -> Column:
        """Encode an array column as a bitmask, ignoring null, unknown and duplicate items."""
        bits = collection_literal(self.bits, "map<string, bigint>")
        empty_mask = F.lit(0).cast("long")
        mask = F.aggregate(
            items,
            empty_mask,
            lambda acc, item: acc.bitwiseOR(
                F.coalesce(F.try_element_at(bits, item), empty_mask)
            ),
        )
        return F.coalesce(mask, empty_mask)

    def encode_text(self, text: ColumnOrName) -> Column:
        """Encode a comma-separated answer as a bitmask."""
        return self.encode(split_items(text))

    def indexes(self, mask: ColumnOrName) -> Column:
        """Return the vocabulary indexes of the tags set in a mask, in ascending order."""
        positions = F.sequence(F.lit(0), F.lit(self.width - 1))
        return F.filter(positions, lambda index: self.has_index(mask, index))

    def has_index(self, mask: ColumnOrName, index: ColumnOrName) -> Column:
        return F.getbit(mask, self.width - 1 - to_column(index)) == 1

    def index_of(self, tag: ColumnOrName) -> Column:
        """Return a tag's zero-based index in the vocabulary."""
        return F.array_position(self.as_array(), to_column(tag)).cast("int") - 1

    def tag_at(self, index: ColumnOrName) -> Column:
        return F.get(self.as_array(), to_column(index))

    def bit_at(self, index: ColumnOrName) -> Column:
        return F.get(
            collection_literal(list(self.bits.values()), "array<bigint>"),
            to_column(index),
        )

    def decode(self, mask: ColumnOrName) -> Column:
        """Decode a bitmask into an array of tags in vocabulary order."""
        return F.filter(self.as_array(), lambda _, index: self.has_index(mask, index))

    def count_each(self, mask_col: str) -> Column:
        """Return an aggregate expression that counts the rows with each tag set, in vocabulary order."""
        count_exprs = [
            f"coalesce(sum(getbit(`{mask_col}`, {bit})), 0)"
            for bit in reversed(range(self.width))
        ]
        return F.expr(f"array({', '.join(count_exprs)})")

    def bit_string(self, mask: ColumnOrName) -> Column:
        """Format a mask as a binary string with one digit per tag, first tag leftmost."""
        return F.lpad(F.bin(mask), self.width, "0")


def mask_from_bit_string(bit_string: ColumnOrName) -> Column:
    return F.conv(bit_string, 2, 10).cast("long")


def extract_set_bits(mask: ColumnOrName) -> Column:
    """Return a mask's set bits as powers of two, highest first."""
    bit_values = collection_literal(
        [1 << bit for bit in reversed(range(MAX_TAGS))], "array<bigint>"
    )
    return F.filter(bit_values, lambda bit: to_column(mask).bitwiseAND(bit) != 0)


def tag_count(mask: ColumnOrName) -> Column:
    return F.bit_count(mask).cast("int")


def shared_tag_count(mask: ColumnOrName, other: ColumnOrName) -> Column:
    return F.bit_count(to_column(mask).bitwiseAND(to_column(other))).cast("long")


def replace_synonyms(items: ColumnOrName, synonyms: Mapping[str, str]) -> Column:
    """Replace items using the ``synonyms`` mapping. Replacements are applied once, not transitively."""
    replacements = collection_literal(dict(synonyms), "map<string, string>")
    return F.transform(
        items, lambda item: F.coalesce(F.try_element_at(replacements, item), item)
    )


def has_valid_tag_count(count: ColumnOrName) -> Column:
    return to_column(count).between(MIN_ANSWER_TAGS, MAX_ANSWER_TAGS)


def is_valid_answer(items: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Check that a deduplicated array has 5 to 10 items, all in the vocabulary, as the prompts require."""
    return has_valid_tag_count(F.size(items)) & F.forall(items, vocabulary.is_tag)
