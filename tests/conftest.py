import os

import pytest

from ledgerbook.session import local_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app_name="ledgerbook-tests")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return _data_root()


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_dirty(data_root):
    """The dirtiest available folder: the odd-rows copy if present, else sf0.01."""
    odd = os.path.join(data_root, "odd")
    return odd if os.path.isdir(odd) else os.path.join(data_root, "sf0.01")
