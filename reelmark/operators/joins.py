"""Join helpers for skewed keys and for small batches against large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmark.operators.partitions import get_task_count
from reelmark.sources.scratch import known_row_count

# A key is hot above this row count. Keys outside the top 1,000 cannot each exceed 0.1% of a table.
HOT_KEY_ROWS = 20_000
MOST_HOT_KEYS = 1_000
_SAMPLED_SHARE = 0.002
_SALTS_PER_TASK = 16
_MOST_COPIES = 500_000


def find_hot_keys(
    rows: DataFrame, *keys: str, row_count: str | None = None
) -> list[int]:
    """Return the hashes of the keys to salt in a ``lookup``. They affect performance only, not the result.

    Key counts are estimated from a sample, unless ``rows`` has one row per key and ``row_count`` names
    its count column. The scan is skipped for a materialized table known to be too small to have a hot key.
    """
    if (
        not row_count
        and (total_rows := known_row_count(rows)) is not None
        and total_rows <= HOT_KEY_ROWS
    ):
        return []
    key_hash = F.xxhash64(*keys).alias("key")
    if row_count:
        counts = rows.select(key_hash, F.col(row_count).alias("rows"))
    else:
        sample = rows.select(*keys).sample(_SAMPLED_SHARE, seed=1)
        counts = sample.groupBy(key_hash).agg(
            (F.count("*") / _SAMPLED_SHARE).alias("rows")
        )
    return [
        row.key
        for row in counts.filter(F.col("rows") > HOT_KEY_ROWS)
        .orderBy(F.desc("rows"))
        .take(MOST_HOT_KEYS)
    ]


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot_keys: Sequence[int] = (),
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup_df`` with few rows per key.

    The join is null-safe. No broadcast hint is applied: Spark broadcasts a side that it
    knows to be small, and otherwise shuffles both.

    Rows with the given ``hot_keys`` are salted across all tasks, and the matching lookup rows are
    replicated for each salt. Remaining skew is left to adaptive query execution (AQE). AQE only splits
    a join that owns both of its shuffles, which a plain join next to an aggregation on the same key
    does not. A null-safe join shuffles on its own key expressions, so it can be split, and a
    downstream aggregation still performs partial aggregation before its shuffle.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"The left side of a {how} join cannot be split")
    keys = [on] if isinstance(on, str) else list(on)
    if hot_keys:
        is_hot = F.xxhash64(*keys).isin(*hot_keys)
        num_salts = min(
            _SALTS_PER_TASK * get_task_count(rows.sparkSession),
            _MOST_COPIES // len(hot_keys),
        )
        # Salt with a hash instead of a random number so that a recomputed row goes to the same partition.
        rows = rows.withColumn(
            "_salt",
            F.when(is_hot, F.pmod(F.hash(*rows.columns), F.lit(num_salts))).otherwise(
                0
            ),
        )
        lookup_df = lookup_df.withColumn(
            "_salt",
            F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
        )
        keys.append("_salt")
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop("_salt", *key_aliases.values())


def filter_by_batch_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``stored`` rows whose keys occur in ``batch``.

    An outer or anti join from a small batch would shuffle the whole stored table. Prefiltering with a
    semi join lets Spark broadcast the batch's keys, when they are few, and scan the table without a shuffle.
    """
    return stored.join(batch.select(*keys).distinct(), list(keys), "left_semi")
