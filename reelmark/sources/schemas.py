"""Schema definitions for the tables and files shared between jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
RATING = DecimalType(5, 3)

# Natural key of a movie, used by both the catalog and the language model.
MOVIE_KEY = ["title", "release_year"]


def build_schema(**fields: DataType) -> StructType:
    """Build a schema from the given fields, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with ``fields`` appended."""
    return StructType(schema.fields + build_schema(**fields).fields)


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields."""
    return StructType([schema[name] for name in names])


def to_string_schema(schema: StructType) -> StructType:
    """Return a copy of ``schema`` with every field typed as a string."""
    return build_schema(**dict.fromkeys(schema.names, STRING))


TITLE_BASICS = build_schema(
    tconst=STRING,
    title_type=STRING,
    primary_title=STRING,
    original_title=STRING,
    is_adult=STRING,
    start_year=STRING,
    end_year=STRING,
    runtime_minutes=STRING,
    genres=STRING,
)
TITLE_RATINGS = build_schema(tconst=STRING, average_rating=DOUBLE, num_votes=LONG)
TITLE_CREDITS = build_schema(
    tconst=STRING,
    ordering=INT,
    nconst=STRING,
    category=STRING,
    job=STRING,
    characters=STRING,
)
RATING_UPDATES = build_schema(
    update_id=LONG,
    tconst=STRING,
    average_rating=DOUBLE,
    num_votes=LONG,
    withdrawn=BOOLEAN,
    changed_at=TIMESTAMP,
    arrived_at=TIMESTAMP,
)
LANDED_LINES = build_schema(file_path=STRING, line_no=LONG, line_text=STRING)
TAG_VOCABULARY = build_schema(tag=STRING, tag_index=LONG, offered=BOOLEAN)
TAG_SYNONYMS = build_schema(word=STRING, replacement=STRING)
MODEL_ANSWERS = build_schema(
    answer_id=LONG,
    title=STRING,
    release_year=INT,
    model_name=STRING,
    answered_at=TIMESTAMP,
    first_answer=STRING,
    final_answer=STRING,
    error_kind=STRING,
    latency_ms=LONG,
)
TAGGED_MOVIES = build_schema(
    line_id=LONG,
    tconst=STRING,
    title_type=STRING,
    primary_title=STRING,
    start_year=STRING,
    genres=STRING,
    average_rating=DOUBLE,
    num_votes=LONG,
    nconst=STRING,
    category=STRING,
    job=STRING,
    characters=STRING,
    weighted_rating=DOUBLE,
    summary=STRING,
)
MOVIE_CATALOG = build_schema(
    movie_id=LONG, title=STRING, release_year=INT, rating=RATING, tag_mask=LONG
)
CATALOG_CHANGES = extend_schema(
    StructType([StructField("change_id", LONG), *MOVIE_CATALOG]),
    deleted=BOOLEAN,
    changed_at=TIMESTAMP,
    arrived_at=TIMESTAMP,
)
MOVIE_VECTORS = build_schema(
    point_id=LONG,
    collection_name=STRING,
    movie_id=LONG,
    embedding=ArrayType(FloatType()),
    payload=build_schema(title=STRING, release_year=INT, content=STRING),
)
SEARCH_REQUESTS = build_schema(
    request_id=LONG,
    visitor_id=LONG,
    requested_at=TIMESTAMP,
    logged_at=TIMESTAMP,
    query_text=STRING,
    query_tags=ArrayType(STRING),
    query_vector=ArrayType(FloatType()),
    max_hits=INT,
    collection_name=STRING,
)

# Column subsets written by the ingest job, and the output of the rank job.
BASIC_TITLES = select_fields(
    TITLE_BASICS, "tconst", "title_type", "primary_title", "start_year", "genres"
)
CREW = select_fields(TITLE_CREDITS, "tconst", "nconst", "category", "job", "characters")
TYPED_TITLES = build_schema(
    tconst=STRING,
    title_type=STRING,
    primary_title=STRING,
    start_year=INT,
    genres=STRING,
)
RANKED_MOVIES = extend_schema(
    TYPED_TITLES,
    average_rating=DOUBLE,
    num_votes=LONG,
    nconst=STRING,
    category=STRING,
    job=STRING,
    characters=STRING,
    weighted_rating=DOUBLE,
)

TABLES = {
    "title_basics": TITLE_BASICS,
    "title_ratings": TITLE_RATINGS,
    "title_credits": TITLE_CREDITS,
    "rating_updates": RATING_UPDATES,
    "landed_lines": LANDED_LINES,
    "tag_vocabulary": TAG_VOCABULARY,
    "tag_synonyms": TAG_SYNONYMS,
    "model_answers": MODEL_ANSWERS,
    "tagged_movies": TAGGED_MOVIES,
    "movie_catalog": MOVIE_CATALOG,
    "catalog_changes": CATALOG_CHANGES,
    "movie_vectors": MOVIE_VECTORS,
    "search_requests": SEARCH_REQUESTS,
}
