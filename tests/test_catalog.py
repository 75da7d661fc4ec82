import unicodedata
from collections import defaultdict
from decimal import Decimal
from functools import reduce
from operator import or_

import pytest

from reelmark.functions.tags import Vocabulary
from reelmark.jobs.catalog import Catalog, TaggedBatch
from reelmark.operators.tagging import NO_SUMMARY
from reelmark.plans.catalog import catalog_title_variants
from reelmark.sources.schemas import MODEL_ANSWERS, MOVIE_CATALOG
from tests.awkward_tables import START, generate_edge_case_tables
from tests.comparison import assert_same_rows

VOCABULARY = Vocabulary(("tense", "raw", "bleak"))
LINE_SCHEMA = "line_id long, primary_title string, start_year string, weighted_rating double, summary string"
STORED_MOVIES = [
    (7, "Old", 1990, Decimal("8.000"), 0b100),
    (2**33, "Untagged", 1991, Decimal("7.500"), 0),
]


@pytest.fixture
def catalog(spark, table, tmp_path):
    return Catalog.create(
        spark,
        str(tmp_path / "catalog"),
        VOCABULARY,
        table(MOVIE_CATALOG, STORED_MOVIES),
    )


@pytest.fixture
def quarantine(tmp_path):
    return str(tmp_path / "refused")


def test_load_inserts_first_record_per_key_once_and_quarantines_invalid_records(
    spark, table, catalog, quarantine
):
    valid_rows = [
        (9, "New", "2001", 9.0, "raw"),
        (5, "New", "2001", 7.4445, "tense, bleak"),
        (6, "Old", "1990", 1.0, "raw"),
    ]
    invalid_rows = [
        (1, None, "2001", 8.0, ""),
        (2, "New", "\\N", 8.0, ""),
        (3, "New", "2001", 10.5, ""),
        (4, "New", "2001", 8.0, None),
    ]
    batch_df = table(
        LINE_SCHEMA, [*valid_rows, *invalid_rows, (8, "old", "1990", 10.0, NO_SUMMARY)]
    )
    assert catalog.load(TaggedBatch(batch_df, quarantine)) == range(
        2**33 + 1, 2**33 + 3
    )
    assert not catalog.load(TaggedBatch(batch_df, quarantine))
    inserted_rows = [
        (2**33 + 1, "New", 2001, Decimal("7.445"), 0b101),
        (2**33 + 2, "old", 1990, Decimal("10.000"), 0),
    ]
    assert_same_rows(catalog.read(), STORED_MOVIES + inserted_rows)
    rejection_reasons = [
        (1, "no_title"),
        (2, "bad_year"),
        (3, "bad_rating"),
        (4, "no_summary"),
    ]
    assert_same_rows(
        spark.read.parquet(quarantine).select("line_id", "refusal"),
        rejection_reasons * 2,
    )


def test_interrupted_load_leaves_valid_catalog_and_resumes_with_stable_ids(
    spark, table, tmp_path, quarantine
):
    batch_df = table(
        LINE_SCHEMA,
        [(100 - index, f"Movie {index}", "2001", 8.0, "raw") for index in range(6)],
    )
    expected = [(6 - index, f"Movie {index}") for index in reversed(range(6))]
    catalog = Catalog.create(spark, str(tmp_path / "catalog"), VOCABULARY)
    next(catalog.load_in_steps(TaggedBatch(batch_df, quarantine), commits=3))
    assert_same_rows(catalog.read().select("movie_id", "title"), expected[:2])
    catalog.load(TaggedBatch(batch_df, quarantine), commits=3)
    assert_same_rows(catalog.read().select("movie_id", "title"), expected)


def test_records_without_ids_load_in_file_order(spark, catalog, tmp_path, quarantine):
    template = '{"primaryTitle": "%s", "startYear": 2001, "weightedRating": 8, "summary": "%s"}\n'
    (tmp_path / "in").mkdir()
    # The last line of the first file is deliberately truncated.
    (tmp_path / "in" / "1.json").write_text(
        template % ("Z", "tense")
        + template % ("Z", "raw")
        + template % ("F", NO_SUMMARY)
        + '{"prim'
    )
    (tmp_path / "in" / "2.json").write_text(
        template % ("A", "bleak") + template % ("Z", "bleak") * 50
    )
    catalog.load(
        TaggedBatch.read(
            spark, str(tmp_path / "in"), quarantine
        ).without_failed_tagging()
    )
    assert [
        (row.title, row.tag_mask)
        for row in catalog.read().orderBy("movie_id").collect()[2:]
    ] == [("Z", 4), ("A", 1)]
    assert_same_rows(
        spark.read.parquet(quarantine).select("refusal", "line_text"),
        [("corrupt", '{"prim'), ("no_summary", None)],
    )


def test_upsert_preserves_ids_and_tags_and_is_idempotent(table, catalog, quarantine):
    batch_df = table(
        LINE_SCHEMA,
        [
            (1, "Old", "1990", 5.0, "raw"),
            (2, "Old", "1990", 6.0, NO_SUMMARY),
            (3, "New", "2001", 8.0, "raw"),
        ],
    )
    assert_same_rows(
        catalog.upsert(TaggedBatch(batch_df, quarantine)),
        [(7, "updated"), (2**33 + 1, "inserted")],
    )
    assert catalog.upsert(TaggedBatch(batch_df, quarantine)).isEmpty()
    upserted_rows = [
        (7, "Old", 1990, Decimal("6.000"), 0b100),
        (2**33 + 1, "New", 2001, Decimal("8.000"), 0b010),
    ]
    assert_same_rows(catalog.read(), [STORED_MOVIES[1], *upserted_rows])


def test_backfill_updates_only_tag_masks_of_untagged_movies(table, catalog):
    answers = [
        (1, "Untagged", 1991, "raw", None),
        (2, "Untagged", 1991, "chatter", None),
        (3, "Old", 1990, "raw", None),
    ]
    answers.append((4, "Untagged", 1991, "bleak", "timeout"))
    answer_rows = [
        (answer_id, title, year, "model", START, None, answer, error, 1)
        for answer_id, title, year, answer, error in answers
    ]
    catalog.fill_untagged(table(MODEL_ANSWERS, answer_rows))
    assert_same_rows(catalog.read(), [STORED_MOVIES[0], (*STORED_MOVIES[1][:4], 0b010)])


def test_catalog_persists_its_vocabulary(spark, catalog, tmp_path):
    target_path = str(tmp_path / "migrated")
    new_vocabulary = Vocabulary(("new", "tense"), frozenset({"new"}))
    catalog.migrate(target_path, new_vocabulary)
    migrated = Catalog.open(spark, target_path)
    assert migrated.vocabulary == new_vocabulary
    assert_same_rows(migrated.read(), [(*STORED_MOVIES[0][:4], 0b01), STORED_MOVIES[1]])
    with pytest.raises(ValueError, match="another vocabulary"):
        Catalog.create(spark, target_path, VOCABULARY)
    with pytest.raises(FileExistsError):
        catalog.migrate(target_path, new_vocabulary)
    with pytest.raises(FileNotFoundError):
        Catalog.open(spark, str(tmp_path / "nothing"))


def test_title_variants_match_python_reference(spark, awkward_warehouse):
    groups = defaultdict(list)
    for movie_id, title, year, _, mask in generate_edge_case_tables()["movie_catalog"]:
        normalized_title = "".join(
            char
            for char in unicodedata.normalize("NFKD", title).lower()
            if char.isalpha() or char.isdecimal()
        )
        groups[normalized_title, year].append((movie_id, title, mask))
    expected = [
        (
            movie_id,
            title,
            year,
            min(group)[0],
            len(group),
            reduce(or_, [mask for *_, mask in group]),
        )
        for (normalized_title, year), group in groups.items()
        if normalized_title and len(group) > 1
        for movie_id, title, _ in group
    ]
    assert expected
    assert_same_rows(catalog_title_variants(spark, awkward_warehouse), expected)
