from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from reelmark.functions.default_tags import DEFAULT_VOCABULARY
from reelmark.models.offline import dry_run_tagger
from reelmark.operators.tagging import Tagger
from reelmark.session import build_session
from reelmark.sources.literals import create_small_dataframe
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.recorded_models import CallRecorder


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Use a fractional UTC offset (+05:30) so that truncating to hours or weeks in local time fails the tests.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample warehouses sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_warehouse(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_warehouse(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a schema (StructType or DDL string) and rows."""

    def create_dataframe(schema: StructType | str, rows):
        return create_small_dataframe(
            spark,
            rows,
            StructType.fromDDL(schema) if isinstance(schema, str) else schema,
        )

    return create_dataframe


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def calls(tmp_path) -> CallRecorder:
    return CallRecorder(tmp_path / "calls.jsonl")


@pytest.fixture
def tagger(calls) -> Tagger:
    """Return a tagger that uses the dry-run model and records its calls in ``calls``."""
    return Tagger(calls.around(dry_run_tagger(DEFAULT_VOCABULARY)), DEFAULT_VOCABULARY)
