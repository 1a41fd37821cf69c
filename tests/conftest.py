import os
import tempfile

import pytest

from autoledger.session import local_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="autoledger-tests-")
    session = local_session(cores=8, shuffle_partitions=8, scratch=scratch)
    yield session
    session.stop()


def data(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR: sf0.001, sf0.01, sf0.1 or odd."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="autoledger-case-")
