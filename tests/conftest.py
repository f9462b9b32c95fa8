import os

import pytest

from tickerflow.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("*", 8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def sf_tiny(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_dir):
    return f"{data_dir}/odd"
