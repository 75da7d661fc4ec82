"""Helpers for building column expressions."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def collection_literal(value: list | tuple | dict, data_type: str) -> Column:
    """Build an array or map literal in one JVM call instead of one call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def digest(*columns: str) -> Column:
    """Hash columns into a 128-bit key, so downstream rows do not have to carry long values."""
    hashes = [
        F.lpad(F.hex(F.xxhash64(F.lit(seed), *columns)), 16, "0") for seed in (1, 2)
    ]
    return F.unhex(F.concat(*hashes))
