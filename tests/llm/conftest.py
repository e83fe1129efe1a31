"""Fixtures that expose the sample corpus as plain Python objects."""

import os

import pyarrow.parquet
import pytest

from millrace.sources.tables import get_table_path


@pytest.fixture(scope="session")
def smallest_dir() -> str:
    """Return the path of the smallest sample, which is small enough to compare all line pairs."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def sample_documents(data_dir) -> dict[int, dict]:
    """Return the rows of the medium sample, keyed by ``doc_id``."""
    rows = pyarrow.parquet.read_table(get_table_path(data_dir, "documents")).to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.fixture(scope="session")
def sample_texts(sample_documents) -> dict[int, str]:
    """Return the texts of the medium sample, keyed by ``doc_id``."""
    return {doc_id: row["text"] for doc_id, row in sample_documents.items()}
