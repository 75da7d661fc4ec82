import random

import pyarrow.parquet as pq
import pytest

DOCUMENT_SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_documents(sample) -> list[dict]:
    return pq.read_table(f"{sample}/documents.parquet").to_pylist()


@pytest.fixture
def documents(table):
    """Return a factory that builds a DataFrame from texts, using each text's index as its ID."""
    return lambda texts: table(DOCUMENT_SCHEMA, list(enumerate(texts)))


@pytest.fixture
def words():
    """Return a factory for random synthetic words, varied enough that passages do not match by chance."""
    rng = random.Random(7)

    def generate_word() -> str:
        return "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(3, 8)))

    return lambda count: [generate_word() for _ in range(count)]
