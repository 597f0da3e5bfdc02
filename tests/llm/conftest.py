"""Shared fixtures for corpus table directories."""

from collections.abc import Callable

import pytest

from tests.llm.corpora import make_edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def corpus(spark, tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes rows, keyed by table name, to a new directory. Omitted tables are empty."""
    return lambda **rows: write_corpus(tmp_path_factory.mktemp("corpus"), **rows)


@pytest.fixture(scope="session")
def odd_corpus(corpus) -> str:
    labels = [{"doc_id": doc_id, "quality": 1, "toxic": 0} for doc_id in range(9, 20)]
    invalid_labels = [
        {},
        {"doc_id": 9},
        {"quality": 0, "toxic": 1},
        {"doc_id": 999, "quality": 0, "toxic": 1},
    ]
    return corpus(
        documents=make_edge_case_documents(),
        labels=labels + labels[:2] + invalid_labels,
    )
