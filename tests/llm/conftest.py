"""Fixtures that load the sample documents as plain Python values."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import Texts


@pytest.fixture(scope="session")
def sample_texts(sample_dir: str) -> Texts:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
