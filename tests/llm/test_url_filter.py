from reelmark.llm import queries
from reelmark.llm.url_filter import UrlVocabulary, classify_urls

# All URLs in this file are fake test data.
SCHEMA = "page_id long, url string"


def run_url_filter(table, urls, *columns, **options):
    rows = classify_urls(table(SCHEMA, list(enumerate(urls))), **options).collect()
    return {row.url: tuple(row[name] for name in columns) for row in rows}


def test_longest_matching_rule_takes_precedence(table):
    expected = {
        "https://WWW.Example.NET/en/porn?x#y": (
            "www.example.net",
            "/en/porn",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "https://example.net?/en/": ("example.net", "", None, "allow"),
        "https://É.example.com:80/de/": ("É.example.com:80", "/de/", None, "allow"),
        "x://org/fr/a\nb://net/": ("org", "/fr/a\nb://net/", "org/fr/", "allow"),
        "example.net/xxx": ("", "", None, "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert (
        run_url_filter(
            table, expected, "host", "path", "rule", "verdict", rules=queries.URL_RULES
        )
        == expected
    )


def test_blocks_urls_with_one_strict_term_or_multiple_distinct_soft_terms(table):
    expected = {
        "http://a.example/%50orn4u": ("block", ["porn"], []),
        "http://sussex.example/specialist/alphabets": ("allow", [], []),
        "http://casino.example/casino/casino": ("allow", [], ["casino"]),
        "http://free.example/win": ("allow", [], ["free", "win"]),
        "http://free-bets.example/": ("block", [], ["bets", "free"]),
        "http://a.example/"
        + "a/" * 200_000
        + "?cheap=pills": ("block", [], ["cheap", "pills"]),
    }
    assert (
        run_url_filter(table, expected, "verdict", "strict_terms", "soft_terms")
        == expected
    )


def test_empty_vocabulary_allows_all_urls(table):
    assert run_url_filter(
        table, ["xxx"], "verdict", vocabulary=UrlVocabulary((), {})
    ) == {"xxx": ("allow",)}


def test_handles_duplicate_rows_and_column_collisions(table):
    pages_df = table(
        f"{SCHEMA}, host int, Verdict int, _fields int",
        [(None, "http://a.net/", 1, 2, 3)] * 2,
    )
    rows = (
        classify_urls(pages_df, queries.URL_RULES)
        .select("host", "verdict", "_fields")
        .collect()
    )
    assert list(map(tuple, rows)) == [("a.net", "block", 3)] * 2


def test_handles_empty_table(table):
    assert classify_urls(table(SCHEMA, [])).collect() == []


def test_query_classifies_every_page(spark, sample):
    rows = queries.page_verdicts(spark, sample).collect()
    assert len(rows) == queries.read_table(spark, sample, "pages").count()
    assert all(
        (row.verdict == "allow") == row.path.startswith("/en/")
        for row in rows
        if row.host.endswith(".net")
    )
