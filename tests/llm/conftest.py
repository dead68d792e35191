from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, DOCUMENTS_SCHEMA, edge_case_rows


@pytest.fixture(scope="session")
def odd_docs(frame):
    return frame(DOCUMENTS_SCHEMA, edge_case_rows()).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


@pytest.fixture(scope="session")
def no_docs(frame):
    return frame(DOCUMENTS_SCHEMA, [])


@pytest.fixture(scope="session")
def texts(frame):
    """Build a documents DataFrame from texts, with sequential IDs starting at 0."""
    return lambda values: frame("doc_id long, text string", list(enumerate(values)))
