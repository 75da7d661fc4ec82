"""DuckDB SQL fragments shared by the plans' queries. They favour readability over performance."""

from __future__ import annotations

_WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]+"

TAG_BIT = "(1::BIGINT << (51 - tag_index))"
IS_TOP_RATED = "title_type = 'movie' AND average_rating > 7.0 AND num_votes > 10000"
TOP_RATED = (
    f"SELECT * FROM title_basics JOIN title_ratings USING (tconst) WHERE {IS_TOP_RATED}"
)
REQUESTS = "(SELECT DISTINCT ON (request_id) * FROM search_requests)"
ANSWERS = "(SELECT DISTINCT * FROM model_answers)"
# A single row holding the full vocabulary and synonym map, for cross joining to any table.
WORD_LISTS = """(SELECT list(tag ORDER BY tag_index) AS all_tags FROM tag_vocabulary),
    (SELECT map(list(word), list(replacement)) AS synonyms FROM tag_synonyms)"""
MOVIE_TAGS = (
    f"(SELECT * FROM movie_catalog JOIN tag_vocabulary ON tag_mask & {TAG_BIT} <> 0)"
)
LATEST_UPDATES = "(SELECT DISTINCT ON (tconst) * FROM rating_updates ORDER BY changed_at DESC, update_id DESC)"
CURRENT_RATINGS = f"""
    SELECT tconst, average_rating, num_votes, changed_at FROM {LATEST_UPDATES} WHERE NOT withdrawn
    UNION ALL
    SELECT tconst, average_rating, num_votes, NULL FROM title_ratings ANTI JOIN rating_updates USING (tconst)"""


def null_if_missing(text: str) -> str:
    return rf"nullif(nullif({text}, ''), '\N')"


def year(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}') THEN TRY_CAST({text} AS INT) END"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITE_SPACE}|{_WHITE_SPACE}$', '', 'g')"


def items(text: str) -> str:
    return f"coalesce(list_transform(string_split({text}, ','), lambda item: {strip('item')}), [])"


def item_set(text: str) -> str:
    return f"list_distinct(list_filter({items(text)}, lambda item: item <> ''))"


def genres(text: str) -> str:
    return rf"list_filter({item_set(text)}, lambda item: item <> '\N')"


def distinct_in_order(values: str) -> str:
    return f"list_filter({values}, lambda value, place: list_position({values}, value) = place)"


def known_tags(values: str) -> str:
    """Keep only vocabulary tags. This and the next four helpers require ``WORD_LISTS`` in the FROM clause."""
    return f"list_filter({values}, lambda value: list_contains(all_tags, value))"


def replace_synonyms(values: str) -> str:
    return f"list_transform({values}, lambda value: coalesce(synonyms[value], value))"


def mask(values: str) -> str:
    bits = f"list_transform(list_distinct({values}), lambda value: 1::BIGINT << (52 - list_position(all_tags, value)))"
    return f"coalesce(list_sum({bits}), 0)::BIGINT"


def is_valid_answer(values: str) -> str:
    return f"(len({values}) BETWEEN 5 AND 10 AND list_has_all(all_tags, {values}))"


def dry_run_tags(title: str, release_year: str) -> str:
    """Build SQL for the dry-run tagger's first answer as a list, or null if the call fails."""
    seed = f"(coalesce(length({title}), 0) + coalesce({release_year}, 0))"
    selected_tags = (
        f"list_transform(range(6), lambda n: all_tags[({seed} + 7 * n) % 50 + 1])"
    )
    return f"CASE WHEN {seed} % 29 <> 0 THEN {selected_tags} END"


def dry_run_summary(title: str, release_year: str) -> str:
    return f"coalesce(array_to_string(list_reverse({dry_run_tags(title, release_year)}), ', '), 'Summary unavailable')"


def join_with_commas(values: str) -> str:
    return f"coalesce(array_to_string({values}, ','), '')"


def words(text: str) -> str:
    return f"list_transform(regexp_extract_all({text}, '[A-Za-z-]+'), lambda word: lower(word))"


def weighted_rating(prior_mean: str) -> str:
    return f"(num_votes * average_rating + 10000 * {prior_mean}) / (num_votes + 10000)"


def catalog_rating(score: str) -> str:
    return f"CAST(CAST({score} AS VARCHAR) AS DECIMAL(5, 3))"


CHECKED_LINES = f"""
    SELECT *, primary_title AS title, {year('start_year')} AS release_year,
           CASE WHEN primary_title IS NULL THEN 'no_title'
                WHEN release_year IS NULL THEN 'bad_year'
                WHEN NOT coalesce(weighted_rating BETWEEN 0 AND 10, false) THEN 'bad_rating'
                WHEN summary IS NULL THEN 'no_summary' END AS refusal
    FROM tagged_movies"""
VALID_LINES = f"""
    SELECT title, release_year, {catalog_rating('weighted_rating')} AS rating,
           {mask(items('summary'))} AS tag_mask, line_id
    FROM ({CHECKED_LINES}), {WORD_LISTS} WHERE refusal IS NULL"""
FIRST_LINES = (
    f"SELECT DISTINCT ON (title, release_year) * FROM ({VALID_LINES}) ORDER BY line_id"
)
MAX_STORED_ID = "(SELECT greatest(max(movie_id), 0) FROM movie_catalog)"
NEW_MOVIES = f"""
    SELECT {MAX_STORED_ID} + row_number() OVER (ORDER BY line_id) AS movie_id, title, release_year, rating, tag_mask
    FROM ({FIRST_LINES}) ANTI JOIN movie_catalog USING (title, release_year)"""
