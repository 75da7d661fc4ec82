"""Column expressions for comparing and formatting scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmark.functions.columns import ColumnOrName, to_column

# Compare scores to this many decimal places, so floating-point error never breaks a tie.
COMPARISON_DECIMALS = 9


def score_sort_key(score: ColumnOrName) -> Column:
    """Return a sort key that is equal for scores that match when rounded to ``COMPARISON_DECIMALS`` places.

    Uses floating-point arithmetic because Spark's ``round`` would allocate a BigDecimal for every row.
    """
    return F.rint(to_column(score) * 10.0**COMPARISON_DECIMALS)


def format_score(score: ColumnOrName) -> Column:
    """Format a score to four decimals, rounding half to even. Floating-point noise around zero is unsigned."""
    sign = F.when(score_sort_key(score) < 0, "-").otherwise("")
    return F.format_string("%s%.4f", sign, F.bround(F.abs(score), 4))
