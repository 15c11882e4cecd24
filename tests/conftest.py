import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from fundlens.session import local_session

    session = local_session(cores=4, shuffle_partitions=8, app="fundlens-tests")
    # Each test session writes its tables into its own scratch folder.
    session.conf.set("fundlens.output.dir", tempfile.mkdtemp(prefix="fundlens-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    """The small copy with nulls, repeated rows and repeated keys; the
    smallest scale folder (also dirty data) when there is no such copy."""
    path = os.path.join(data_root(), "odd")
    return path if os.path.isdir(path) else os.path.join(data_root(), "sf0.001")
