"""Shared fixtures for the SparkSession, data directories and warehouse."""

import pytest

from tests.builders import write_tables
from tests.odd_tables import make_edge_case_tables
from tests.support import local_session, sample_dir
from wagerlake import Warehouse


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values, restoring the originals on teardown."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def without_broadcasts(settings):
    """Disable automatic broadcast joins, as growing tables are too large for them on a cluster."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_dir):
    """Run the test against both the sample tables and the edge-case tables."""
    return odd_dir if request.param == "odd" else sample_dir()
