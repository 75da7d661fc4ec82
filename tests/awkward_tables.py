"""Generate a small warehouse of edge cases: ties, duplicates, nulls and malformed text.

All values are synthetic test data, including the deliberately corrupted lines.
"""

from __future__ import annotations

import gzip
import json
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reelmark.functions.default_tags import DEFAULT_VOCABULARY
from reelmark.sources.schemas import TABLES

TAGS = DEFAULT_VOCABULARY.tags
COMMON_TAGS = [*TAGS[:9], *TAGS[-3:]]
SYNONYMS = {
    "glum": TAGS[1],
    "grim": TAGS[3],
    "very tense": TAGS[5],
    "fog": "glum",
    "n/a": "n/a",
    TAGS[0]: TAGS[2],
}
NO_BREAK_SPACE = chr(0xA0)
WIDE_SPACE = chr(0x3000)
KELVIN_SIGN = chr(0x212A)
ACUTE = chr(0x301)
NAN, INFINITY = float("nan"), float("inf")
START = datetime(2025, 3, 9, 21, tzinfo=timezone.utc)

MISSING = [None, "", "\\N"]
NAMES = [
    *[
        "Harbour",
        "harbour",
        " Harbour ",
        "Har-bour!",
        "Café",
        f"Cafe{ACUTE}",
        "Straße",
        "Strasse",
        "?!",
        "...",
        "NA",
    ],
    *[
        "unknown",
        "0417",
        'He said "hi, you"',
        '"Lone',
        "back\\",
        "#1",
        "{title} 100%s",
        "🍿 night",
        "x" * 3000,
    ],
]
YEARS = (
    ["2001"] * 8
    + ["1999"] * 4
    + ["0417", "0000", "19??", "2001.0", " 2001", "２００１", "-201", *MISSING]
)
GENRES = [
    "Drama",
    "Drama,War",
    f" War ,{NO_BREAK_SPACE}Drama,War",
    "drama,,\\N",
    "Comedy",
    *MISSING,
]
CATEGORIES = ["director"] * 4 + ["actor", "actress"] * 3 + ["Actor", "self", *MISSING]
COLLECTIONS = ["movies"] * 6 + ["shelf"] * 3


def write_lines(path: Path, lines: list[str]) -> str:
    """Write lines to a text file, gzipped if the path ends in ``.gz``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path)


def write_tables(warehouse_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all warehouse tables as Parquet. Omitted tables are empty, except the tag tables, which have defaults."""
    default_tables = {
        "tag_vocabulary": [
            (tag, index, index < 50) for index, tag in reversed(list(enumerate(TAGS)))
        ],
        "tag_synonyms": list(SYNONYMS.items()),
    }
    for name, schema in TABLES.items():
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in (default_tables | tables).get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            warehouse_dir / f"{name}.parquet",
        )
    return str(warehouse_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    generator = _TableGenerator(seed)
    tables = {
        name: getattr(generator, name)()
        for name in TABLES
        if not name.startswith(("tag_", "catalog_"))
    }
    for rows in tables.values():
        generator.shuffle(rows)
    return tables | {"catalog_changes": generator.catalog_changes()}


class _TableGenerator(random.Random):
    """Generates random test rows, with one method per table."""

    def title_basics(self):
        title_types = ["movie"] * 12 + ["Movie", "movie ", "short", "all", *MISSING]
        runtimes = ["60", "59", "0090", "12345", "1e2", *MISSING]
        column_choices = [
            title_types,
            NAMES + MISSING,
            NAMES + MISSING,
            ["0", "0", "1", None],
            YEARS,
            YEARS,
            runtimes,
            GENRES,
        ]
        return [
            (f"tt{number}", *map(self.choice, column_choices)) for number in range(150)
        ]

    def catalog_changes(self):
        def generate_change(change_id):
            movie = (
                self.randrange(-5, 40),
                self.choice(NAMES + MISSING),
                self.choice([2001, None]),
                Decimal(8),
            )
            tag_mask = self.choice(
                [None, 0, DEFAULT_VOCABULARY.mask_of(self._tags(2, 5))]
            )
            return (
                change_id,
                *movie,
                tag_mask,
                self.random() < 0.1,
                self._instant(),
                self._instant(),
            )

        return self._with_copies(
            [generate_change(change_id) for change_id in self._ids(80)]
        )

    def title_ratings(self):
        return [
            (f"tt{number}", *self._figures()) for number in self.sample(range(160), 140)
        ]

    def title_credits(self):
        column_choices = [
            CATEGORIES,
            ['play "A, B"', *MISSING],
            ['["Self"]', '["cut', *MISSING],
        ]
        credits = [
            (
                self._title_id(),
                self.randint(1, 6),
                f"nm{int(self.expovariate(1 / 25))}",
                *map(self.choice, column_choices),
            )
            for _ in range(700)
        ]
        return self._with_copies(credits)

    def rating_updates(self):
        updates = []
        for update_id in self._ids(300):
            changed_at = self._instant() + timedelta(weeks=self.choice([0, 0, 0, 2]))
            arrived_at = changed_at + timedelta(days=self.choice([0, 0, 20]))
            updates.append(
                (
                    update_id,
                    self._title_id(),
                    *self._figures(),
                    self.random() < 0.15,
                    changed_at,
                    arrived_at,
                )
            )
        return self._with_copies(updates)

    def model_answers(self):
        column_choices = [NAMES + MISSING, [2001, 2001, 1999, None], ["small", "large"]]
        answers = []
        for answer_id in self._ids(250):
            first_answer = self._answer()
            corrected_answer = first_answer and first_answer.replace(
                "glum", self.choice(TAGS[20:22])
            )
            final_answer = self.choice(
                [first_answer, corrected_answer, corrected_answer, self._answer()]
            )
            error_and_latency = self.choice([None, None, "timeout", ""]), self.choice(
                [None, 0, 950, 2**33]
            )
            answers.append(
                (
                    answer_id,
                    *map(self.choice, column_choices),
                    self._instant(),
                    first_answer,
                    final_answer,
                    *error_and_latency,
                )
            )
        return self._with_copies(answers)

    def tagged_movies(self):
        scores = [7.4445, 7.4435, 8.0, 9.9996, 10.0, 0.0, 1e-7] * 2 + [
            10.0001,
            -0.1,
            NAN,
            INFINITY,
            None,
        ]
        movie_choices = [
            ["movie", None],
            [*NAMES, "two\r\nlines", *MISSING],
            [*YEARS, "2001\n"],
            GENRES,
        ]
        credit_choices = [
            ["nm1", None],
            CATEGORIES,
            ["a\nb", *MISSING],
            ['["Self"]', *MISSING],
            scores,
        ]
        return [
            (
                line_id,
                self._title_id(),
                *map(self.choice, movie_choices),
                *self._figures(),
                *map(self.choice, credit_choices),
                self._answer(),
            )
            for line_id in self._ids(300)
        ]

    def movie_catalog(self):
        keys = self.sample(
            [
                (name, year)
                for name in [*NAMES, "", "\\N"]
                for year in (2001, 1999, 1950)
            ],
            45,
        )
        ratings = [Decimal("7.445"), Decimal("8.000"), Decimal("10.000")]
        return [
            (
                2**33 + 3 * index,
                *key,
                self.choice(ratings),
                DEFAULT_VOCABULARY.mask_of(self._tags(0, 0, 1, 1, 3, 5, 7)),
            )
            for index, key in enumerate(keys)
        ]

    def movie_vectors(self):
        vectors = [self._vector() for _ in range(40)] + [[0.0] * 32] * 3
        vectors += [[4 * value for value in vector] for vector in vectors[:10]]
        contents = [
            None,
            "",
            "123",
            "A tense TENSE slow-burn",
            "🍿" * 200,
            "word\n" * 41,
            f"{KELVIN_SIGN}elvin",
        ]
        movie_ids = [None, 5, *range(2**33, 2**33 + 150, 3)]
        points = []
        for point_id, collection in zip(
            self._ids(92), ["tiny", "tiny", *self.choices(COLLECTIONS, k=90)]
        ):
            fields = (
                self.choice([*NAMES, None]),
                self.choice([2001, None]),
                self.choice(contents),
            )
            payload = (
                dict(zip(("title", "release_year", "content"), fields))
                if self.random() < 0.85
                else None
            )
            points.append(
                (
                    point_id,
                    collection,
                    self.choice(movie_ids),
                    self.choice(vectors),
                    payload,
                )
            )
        return points

    def search_requests(self):
        valid_vectors = [self._vector() for _ in range(12)]
        vectors = [
            *valid_vectors,
            None,
            [],
            [0.0] * 32,
            [1.0] * 31,
            [1.0] * 33,
            *([invalid_value] + [1.0] * 31 for invalid_value in (NAN, INFINITY, None)),
        ]
        limits = [None, None, -1, 0, 1, 3, 20, 2**31 - 1]
        collections = [*COLLECTIONS, None, "", f"{WIDE_SPACE}shelf\t", "tiny", "Movies"]
        delays = [timedelta(hours=hours) for hours in (0, 0, 0, 1, -5, 60)] + [
            timedelta(hours=1, microseconds=1)
        ]
        requests = []
        for request_id in self._ids(200):
            requested_at = self._instant()
            tags = self._tags(0, 1, 2, 5, 12)
            text = self.choice(
                [
                    None,
                    "",
                    f"{WIDE_SPACE}\n",
                    "映画",
                    " / ".join([*tags, "GLUM fog", *tags]),
                ]
            )
            query_tags = self.choice(
                [
                    None,
                    tags,
                    tags,
                    [*tags, *tags, None, f" {TAGS[4]}", "glum"],
                    list(TAGS),
                ]
            )
            timestamps = (
                requested_at if self.random() < 0.9 else None
            ), requested_at + self.choice(delays)
            visitor_id = self.choice([None, 7, 7, 7, 8, 9, 10, 2**40])
            requests.append(
                (
                    request_id,
                    visitor_id,
                    *timestamps,
                    text,
                    query_tags,
                    *map(self.choice, [vectors, limits, collections]),
                )
            )
        return self._with_copies(requests)

    def landed_lines(self):
        header = "tconst,titleType,primaryTitle,startYear,genres"
        movie = {
            "tconst": "tt1",
            "primaryTitle": 'A "b"\n🍿',
            "startYear": 2001,
            "weightedRating": 7.5,
            "summary": " raw ",
        }
        overrides = [
            *[
                {"startYear": year}
                for year in ("0417", 2001.0, "2001 ", 20011, None, [2001], True)
            ],
            *[
                {"weightedRating": rating}
                for rating in (7, "7.5", 1e-9, None, {"value": 1})
            ],
            *[
                {"primaryTitle": title}
                for title in (1984, "1984", "null", None, ["a"], "\\N", "")
            ],
            {"review": {"summary": "nested"}},
        ]
        files = {
            "a b/c+d/100% é.csv": [
                *[
                    header,
                    'tt1,movie,"Say ""hi"", you",2001,"Drama,War"',
                    "",
                    header,
                    "tt2,movie, padded ,0417,\\N",
                ],
                *[
                    'tt3,movie,"open,2001,War',
                    'tt4,movie,"a"b,2001,War',
                    "tt5,movie",
                    "tt6,a,b,1,c,d",
                    ',,"",-5,',
                    " ",
                ],
                f'tt7,movie,"{"long, " * 5000}",2001,"\\N"',
            ],
            "year=2025/titles.tsv.gz": [
                "startYear\tscore\ttconst",
                "2001\t7.5\ttt1",
                '1999\t-3\t"tt2',
                "\t\t",
                "1\t2",
                "1\t2",
            ],
            "quoted.csv.gz": [
                '"tconst","primaryTitle",n',
                "tt1,A,1.",
                "tt1,A,1.",
                "tconst,primaryTitle,n",
            ],
            "only_header.tsv": [header.replace(",", "\t")],
            "titles.tsv.bak": [header, "tt9,movie,Old,2001,War"],
            "notes.txt": ["nothing to see"],
            "deep/er/tagged.json": [
                *[json.dumps(movie | override) for override in overrides],
                *[
                    "",
                    " \t",
                    " {} ",
                    "{}",
                    "null",
                    "7",
                    "[{}]",
                    '{"tconst": "tt',
                    "{} x",
                    "{}{}",
                    "{'tconst': 'tt1'}",
                ],
            ],
        }
        return [
            (path, line_number, line)
            for path, lines in files.items()
            for line_number, line in enumerate(lines, 1)
        ]

    def _ids(self, count):
        return self.sample([*range(-5, count), *range(2**40, 2**40 + count)], count)

    def _title_id(self):
        return "tt1" if self.random() < 1 / 3 else f"tt{self.randrange(160)}"

    def _figures(self):
        return self.choice([7.0, 7.1, 7.1, 8.5, 8.5, 10.0, 6.5, None]), self.choice(
            [10_000, 10_001, 30_000, 2**33] * 2 + [1, None]
        )

    def _instant(self):
        return START + timedelta(
            minutes=30 * self.randrange(14), microseconds=self.choice([0, 0, 1, 2])
        )

    def _tags(self, *sizes):
        return self.sample(COMMON_TAGS, self.choice(sizes))

    def _answer(self):
        if self.random() < 0.2:
            return self.choice([None, "", ",", "Summary unavailable", "\\N", "null"])
        noise_items = [
            "glum",
            "glum",
            "glum",
            "very tense",
            "fog",
            "n/a",
            "Tense",
            "",
            f"\x1f{TAGS[6]}",
            TAGS[1],
            '"a"\rb',
        ]
        items = self._tags(2, 4, 5, 7, 10, 11) + self.sample(
            noise_items, self.choice([0, 1, 1, 3])
        )
        return self.choice(
            [", ", ",", f"{NO_BREAK_SPACE},\r\n", f",{WIDE_SPACE}"]
        ).join(self.sample(items, len(items)))

    def _vector(self):
        return [self.gauss(0, 1) for _ in range(32)]

    def _with_copies(self, rows):
        return rows + self.choices(rows, k=len(rows) // 8)
