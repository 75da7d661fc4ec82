import pytest
from pyspark.sql import functions as F

from reelmark.functions.default_tags import DEFAULT_VOCABULARY as VOCABULARY
from reelmark.functions.scores import format_score
from reelmark.functions.tags import (
    Vocabulary,
    mask_from_bit_string,
    replace_synonyms,
    shared_tag_count,
)
from reelmark.functions.text import (
    fill_template,
    format_year,
    parse_year,
    normalize_title,
    preview,
    split_items,
)
from reelmark.sources.schemas import TAG_VOCABULARY
from reelmark.sources.warehouse import load_vocabulary
from tests.awkward_tables import ACUTE, NO_BREAK_SPACE


@pytest.fixture
def apply(table):
    """Return a helper that evaluates an expression for each value of column ``x``."""

    def evaluate(expression, data_type, values):
        return [
            row[0]
            for row in table(f"x {data_type}", [(value,) for value in values])
            .select(expression)
            .collect()
        ]

    return evaluate


def test_split_items_trims_only_unicode_whitespace(apply):
    texts = [" tense,,raw\n", f"{NO_BREAK_SPACE}a b\t", "\x1fa", "", None]
    assert apply(split_items("x"), "string", texts) == [
        ["tense", "", "raw"],
        ["a b"],
        ["\x1fa"],
        [""],
        [],
    ]


def test_parse_year_requires_exactly_four_ascii_digits(apply):
    texts = ["1999", "0417", "2001\n", "2001.0", "２００１", "199", "\\N", None]
    assert apply(parse_year("x"), "string", texts) == [1999, 417] + [None] * 6
    assert apply(parse_year(format_year("x")), "int", [0, 417, 1999, None]) == [
        0,
        417,
        1999,
        None,
    ]


def test_bitmasks_ignore_order_duplicates_and_unknown_tags(apply):
    tag_lists = [
        [],
        None,
        list(VOCABULARY.tags),
        ["tense"],
        ["tense", "tense", "neo-noir", None],
        ["Tense"],
        ["violence"],
    ]
    expected_masks = [0, 0, 2**52 - 1, 2**46, 2**46, 0, 1]
    assert apply(VOCABULARY.encode("x"), "array<string>", tag_lists) == expected_masks
    assert [VOCABULARY.mask_of(tags or []) for tags in tag_lists] == expected_masks


def test_first_tag_maps_to_most_significant_bit(apply):
    assert apply(VOCABULARY.bit_string("x"), "bigint", [0, 2**46]) == [
        "0" * 52,
        "000001" + "0" * 46,
    ]


def test_bitmasks_round_trip_at_max_vocabulary_size(apply):
    max_vocabulary = Vocabulary(tuple(f"tag{i}" for i in range(63)))
    masks = [0, 1, 2**62, 2**63 - 1, 0x5555555555555555]
    assert (
        apply(max_vocabulary.encode(max_vocabulary.decode("x")), "bigint", masks)
        == masks
    )
    assert (
        apply(mask_from_bit_string(max_vocabulary.bit_string("x")), "bigint", masks)
        == masks
    )
    assert apply(shared_tag_count("x", F.lit(2**62 + 3)), "bigint", masks) == [
        0,
        1,
        1,
        3,
        2,
    ]


@pytest.mark.parametrize(
    "tags", [(), ("a", "a"), ("a,b",), (" a",), tuple(map(str, range(64)))]
)
def test_rejects_invalid_vocabulary(tags):
    with pytest.raises(ValueError):
        Vocabulary(tags)


def test_rejects_vocabulary_table_with_position_gaps(table):
    with pytest.raises(ValueError, match="gaps"):
        load_vocabulary(table(TAG_VOCABULARY, [("a", 0, True), ("b", 2, True)]))


def test_synonym_replacement_is_not_recursive(apply):
    normalized_tags = VOCABULARY.known(
        replace_synonyms(
            "x", {"neo-noir": "gritty", "noir": "neo-noir", "None": "None"}
        )
    )
    assert apply(
        normalized_tags,
        "array<string>",
        [["raw", "neo-noir", "gritty", "None"], ["noir"]],
    ) == [["raw", "gritty"], []]


def test_preview_truncates_only_text_over_length_limit(apply):
    assert apply(preview("x"), "string", ["🍿" * 200, "🍿" * 201, None]) == [
        "🍿" * 200,
        "🍿" * 200 + "...",
        None,
    ]


def test_format_score_matches_python_formatting(apply):
    scores = [0.03125, 0.09375, 1.0, -0.5, 0.0, 0.99996, -0.00003]
    assert apply(format_score("x"), "double", scores) == [
        f"{score:.4f}" for score in scores
    ]


def test_normalize_title_lowercases_and_strips_accents_and_punctuation(apply):
    titles = ["Café  No. 5!", f"CAFE{ACUTE} no５", "Straße", "ﬁlm²", "?!", "Мир"]
    assert apply(normalize_title("x"), "string", titles) == [
        "cafeno5",
        "cafeno5",
        "straße",
        "film2",
        "",
        "мир",
    ]


def test_fill_template_inserts_values_literally(apply):
    rendered = fill_template("{{{x}}} 100%s", x=F.col("x"))
    assert apply(rendered, "string", ["{x} %s \\1", None]) == [
        "{{x} %s \\1} 100%s",
        None,
    ]
    with pytest.raises(ValueError, match="typo"):
        fill_template("{typo}", x=F.col("x"))
