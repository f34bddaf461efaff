import os

import pytest

from shopsignal.operators import ordering
from shopsignal.session import build_session
from tests.odd_shop import write_edge_case_shop
from tests.support import write_shop


@pytest.fixture(scope="session")
def spark():
    """Yield a session whose time zone has a DST transition in the test data's week, which must not affect results."""
    session = build_session(
        "shopsignal-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The suite runs thousands of jobs that are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_shop() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory) -> str:
    return write_edge_case_shop(tmp_path_factory.mktemp("odd_shop"))


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("empty_shop"))


@pytest.fixture
def tiny_slices(monkeypatch):
    """Lower the hot-key threshold so that small inputs exercise the skew-handling code path."""
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 1)


@pytest.fixture(params=["sample_shop", "odd_shop", "empty_shop"])
def any_shop(request) -> str:
    return request.getfixturevalue(request.param)
