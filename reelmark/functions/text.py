"""Text expressions shared by the jobs."""

from __future__ import annotations

import string

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmark.functions.columns import ColumnOrName, to_column

MISSING_MARKER = "\\N"
UNKNOWN = "unknown"
PREVIEW_LENGTH = 200

# Code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` removes only plain spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: ColumnOrName) -> Column:
    return strip(text) == ""


def missing_to_null(text: ColumnOrName) -> Column:
    """Convert the dumps' missing-value markers (the empty string and ``\\N``) to null."""
    text = to_column(text)
    return F.when(~text.isin("", MISSING_MARKER), text)


def fill_unknown(text: ColumnOrName) -> Column:
    return F.coalesce(missing_to_null(text), F.lit(UNKNOWN))


def parse_year(text: ColumnOrName) -> Column:
    """Parse a year of exactly four ASCII digits, returning null for any other input."""
    text = to_column(text)
    return F.when(text.rlike(r"\A[0-9]{4}\z"), text.try_cast("int"))


def format_year(year: ColumnOrName) -> Column:
    """Zero-pad a year to four digits for file output, so it round-trips through ``parse_year``."""
    return F.lpad(to_column(year).cast("string"), 4, "0")


def split_items(text: ColumnOrName) -> Column:
    """Split on commas and strip each item, keeping empty and duplicate items. Null yields an empty array."""
    return F.coalesce(
        F.transform(F.split(text, ","), strip), F.array().cast("array<string>")
    )


def parse_distinct_items(text: ColumnOrName) -> Column:
    """Return the distinct non-empty comma-separated items, in order of first appearance."""
    return F.array_except(split_items(text), F.array(F.lit("")))


def parse_genres(text: ColumnOrName) -> Column:
    return F.array_remove(parse_distinct_items(text), MISSING_MARKER)


def normalize_title(title: ColumnOrName) -> Column:
    """Normalize a title to lowercase letters and digits, so spelling variants compare equal."""

    # Spark has no built-in Unicode normalization.
    @F.pandas_udf("string")
    def normalize_unicode(titles: pd.Series) -> pd.Series:
        return titles.str.normalize("NFKD").str.lower()

    return F.regexp_replace(normalize_unicode(title), r"[^\p{L}\p{Nd}]+", "")


def preview(text: ColumnOrName, length: int = PREVIEW_LENGTH) -> Column:
    """Truncate text to ``length`` code points for display in results, appending "..." if truncated."""
    text = to_column(text)
    return F.when(
        F.length(text) > length, F.concat(F.substring(text, 1, length), F.lit("..."))
    ).otherwise(text)


def fill_template(template: str, **values: Column) -> Column:
    """Substitute a template's ``{name}`` placeholders. Values are inserted literally, and nulls propagate."""
    parts = []
    for literal, name, _, _ in string.Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is not None:
            if name not in values:
                raise ValueError(
                    f"The template's {{{name}}} is not one of: {', '.join(values)}"
                )
            parts.append(values[name].cast("string"))
    return F.concat(*parts)
