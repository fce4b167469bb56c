from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm.samples import Docs, make_edge_case_docs


@pytest.fixture(params=[make_edge_case_docs(), []], ids=["odd rows", "no rows"])
def docs(request: pytest.FixtureRequest) -> Docs:
    return request.param


@pytest.fixture(scope="session")
def sample_docs(sample_dir: str) -> Docs:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
