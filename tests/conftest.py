from __future__ import annotations

import os

import pytest

from rollbook.operators.skew import MIN_SLICE_ROWS_SETTING
from rollbook.session import build_session
from rollbook.sources.extract import Extract
from rollbook.sources.warehouse import Warehouse
from tests.helpers import override_spark_conf


@pytest.fixture(scope="session", autouse=True)
def spark():
    session = build_session(
        "rollbook-tests",
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def campus(spark, small_dir, tmp_path) -> Warehouse:
    """Return a warehouse seeded from the smallest extract."""
    return Warehouse.from_extract(Extract(spark, small_dir), str(tmp_path / "campus"))


@pytest.fixture
def as_if_large():
    """Force the large-data code paths: disable auto broadcast and lower the skew threshold."""
    with override_spark_conf(
        {MIN_SLICE_ROWS_SETTING: "2", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_size(request):
    """Run a test against both the small-data and large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
