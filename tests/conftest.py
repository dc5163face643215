import os

import pytest

from rivulet.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 4, extra={"spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]
