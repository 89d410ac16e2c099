"""Fixtures for the corpus operators: vocabulary files and a small table of edge-case documents."""

import os

import pytest

from tests.llm.support import EDGE_CASE_DOCUMENTS, make_documents_df


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


@pytest.fixture(scope="session")
def odd_documents(spark):
    return make_documents_df(spark, EDGE_CASE_DOCUMENTS)
