"""Shared sample document fixtures for the text operator tests."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import edge_case_documents


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> list[tuple]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(
        zip(*table.select(["doc_id", "text", "lang", "source"]).to_pydict().values())
    )


@pytest.fixture(scope="session")
def mixed_rows(sample_rows) -> list[tuple]:
    """Return a subset of the sample documents plus the edge-case documents."""
    return sample_rows[:300] + edge_case_documents()
