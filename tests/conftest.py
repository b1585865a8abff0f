"""Shared pytest fixtures."""

import pytest
from earnmark.sources.store import Store
from tests.awkward import generate_edge_case_tables
from tests.support import start_session, write_tables


@pytest.fixture(scope="session")
def spark():
    session = start_session()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """A directory of small tables containing edge-case values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """A store with an empty load log and empty raw tables."""
    empty_store = Store(spark, str(tmp_path / "the store"))
    empty_store.create_missing()
    return empty_store


@pytest.fixture
def inbox(tmp_path):
    """The path of an empty landing directory."""
    path = tmp_path / "the inbox"
    path.mkdir()
    return path
