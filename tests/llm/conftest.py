"""Fixtures for the corpus operator tests."""

import pytest

from colscope.llm.bpe import Codec
from colscope.llm.common.inputs import resolve_tokenizer_path
from colscope.llm.queries import TOKENIZER
from colscope.plans.settings import session_options
from tests.helpers import LARGE_TABLE_CONF


@pytest.fixture(scope="session")
def codec() -> Codec:
    """Return the tokenizer used by the built-in queries."""
    return Codec(resolve_tokenizer_path(TOKENIZER))


@pytest.fixture
def corpus_dir(data_root):
    """Return the directory of a 1,000-document sample corpus."""
    return data_root / "sf0.01"


@pytest.fixture
def large_table_plans(spark):
    """Lower the size thresholds to prevent broadcast joins and force graphs to be split into slices."""
    with session_options(spark, LARGE_TABLE_CONF):
        yield
