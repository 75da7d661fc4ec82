"""Classify pages by URL, applying explicit host and path rules first and then a weighted vocabulary."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmark.functions.columns import collection_literal
from reelmark.llm.frames import sliced_udf, expand_struct

ALLOW, BLOCK = "allow", "block"
# Terms that are enough on their own to flag an adult, pharma spam or piracy site.
STRICT_TERMS = (
    "camgirl",
    "camgirls",
    "cialis",
    "hentai",
    "porn",
    "porno",
    "viagra",
    "warez",
    "xxx",
)
# Terms that also appear in benign URLs, keyed by weight: topics of such sites and related marketing terms.
SOFT_TERMS = {
    2.0: (
        "adult",
        "bets",
        "betting",
        "casino",
        "escort",
        "gambling",
        "jackpot",
        "nude",
        "payday",
        "pills",
        "sex",
    ),
    1.0: (
        "bet",
        "bonus",
        "cams",
        "cheap",
        "dating",
        "free",
        "hot",
        "loans",
        "pharmacy",
        "poker",
        "slots",
        "win",
    ),
}
_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """A rule that applies ``verdict`` to paths starting with ``path`` on a lowercase ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )


@dataclass(frozen=True)
class UrlVocabulary:
    """Terms and thresholds for blocking URLs.

    A URL is blocked if it contains any ``strict`` term, or at least ``soft_count`` distinct ``soft`` terms
    with a total weight of at least ``soft_weight``.
    """

    strict: Sequence[str]
    soft: Mapping[str, float]
    soft_count: int = 2
    soft_weight: float = 3.0


DEFAULT_VOCABULARY = UrlVocabulary(
    STRICT_TERMS,
    {term: weight for weight, terms in SOFT_TERMS.items() for term in terms},
)


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: UrlVocabulary = DEFAULT_VOCABULARY,
    url_col: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, ``rule``, ``verdict`` and matched terms.

    The longest matching rule sets the verdict, with ties going to the earlier rule. If no rule matches, the
    verdict is based on the distinct ``strict_terms`` and ``soft_terms`` and the total ``soft_weight``.
    Terms are matched case-insensitively against the whole percent-decoded URL. A match must not be adjacent
    to a letter, which avoids false positives such as "sussex" and "specialist".

    A URL that is null or lacks "://" has an empty host and path; a null URL also matches no terms. Rows are
    classified independently, including duplicates. Existing columns with the same names are overwritten.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    matched_terms = sliced_udf(
        lambda: _make_term_matcher([*vocabulary.strict, *vocabulary.soft]),
        "array<string>",
    )(url)
    parsed_df = pages_df.withColumns(
        {
            "host": F.translate(
                F.regexp_extract(url, _HOST_PATH_PATTERN, 1),
                ascii_uppercase,
                ascii_lowercase,
            ),
            "path": F.regexp_extract(url, _HOST_PATH_PATTERN, 2),
            "soft_terms": matched_terms,
        }
    )
    with_rule_df = expand_struct(
        parsed_df, _match_longest_rule(F.col("host"), F.col("path"), rules)
    )
    strict = collection_literal(list(vocabulary.strict), "array<string>")
    weights = collection_literal(dict(vocabulary.soft), "map<string, double>")
    scored_df = with_rule_df.withColumns(
        {
            "strict_terms": F.array_intersect("soft_terms", strict),
            "soft_terms": F.array_except("soft_terms", strict),
        }
    ).withColumn(
        "soft_weight",
        F.aggregate(
            "soft_terms", F.lit(0.0), lambda total, term: total + weights[term]
        ),
    )
    meets_soft_thresholds = (F.size("soft_terms") >= vocabulary.soft_count) & (
        F.col("soft_weight") >= vocabulary.soft_weight
    )
    term_verdict = F.when(
        (F.size("strict_terms") > 0) | meets_soft_thresholds, BLOCK
    ).otherwise(ALLOW)
    return scored_df.withColumn("verdict", F.coalesce("verdict", term_verdict))


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the longest matching rule, or null if none matches."""
    sorted_rules = [
        {
            "suffix": f".{rule.host}",
            "path": rule.path,
            "says": {"rule": rule.host + rule.path, "verdict": rule.verdict},
        }
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    matching_rules = F.filter(
        collection_literal(
            sorted_rules,
            "array<struct<suffix: string, path: string, says: struct<rule: string, verdict: string>>>",
        ),
        lambda rule: F.concat(F.lit("."), host).endswith(rule["suffix"])
        & path.startswith(rule["path"]),
    )
    return F.get(matching_rules, 0)["says"]


def _make_term_matcher(terms: Sequence[str]) -> Callable[[pa.Array], pa.Array]:
    automaton = ahocorasick.Automaton()
    for term in terms:
        automaton.add_word(term.lower(), (term, len(term.lower())))
    automaton.make_automaton()

    def find_terms(url: str) -> list[str]:
        text = f" {unquote(url).lower()} "
        matches = set()
        for end_index, (term, length) in automaton.iter(text) if terms else ():
            if (
                not text[end_index - length].isalpha()
                and not text[end_index + 1].isalpha()
            ):
                matches.add(term)
        return sorted(matches)

    return lambda urls: pa.array(
        map(find_terms, urls.to_pylist()), pa.list_(pa.string())
    )
