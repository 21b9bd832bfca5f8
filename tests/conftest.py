import os

import pytest

from innkeep.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", spark__sql__shuffle__partitions="8")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
