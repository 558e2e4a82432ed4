import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from demandlake.session import build_session

    session = build_session(
        "local[4]",
        app_name="demandlake-tests",
        spark__sql__shuffle__partitions="8",
        spark__driver__memory="4g",
        demandlake__as_of="2025-06-30",
        demandlake__run_ts="2025-06-30T06:00:00",
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
