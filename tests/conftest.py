"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tests import awkward
from tests.helpers import configured, write_data_folder
from wavetally.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with daylight saving. Results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Most query plans run on several datasets, so keep their generated code cached between runs.
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def typical_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"),
        awkward.forms(),
        awkward.make_downloads(),
        awkward.make_pages(),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["typical", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Simulate a very large input by disabling broadcast joins and lowering the hot key limit."""
    monkeypatch.setattr("wavetally.operators.combine.BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr("wavetally.operators.combine.MAX_HOT_KEYS", 10)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
