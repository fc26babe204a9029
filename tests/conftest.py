"""Shared Spark session and fleet fixtures. `TEST_DATA_DIR` points to the sample data folder."""

import os

import pytest

from fleetlife.models.store import load_model
from fleetlife.operators import groups
from fleetlife.session import create_local_session
from fleetlife.sources.tables import read_table
from tests import fleets


@pytest.fixture(scope="session")
def spark():
    session = create_local_session()
    session.conf.set("spark.sql.shuffle.partitions", "4")
    # Results must not depend on the time zone, and tiny inputs should still span several tasks.
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def sample_fleet():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def smallest_fleet():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_fleet(tmp_path_factory, sample_fleet):
    return fleets.write_edge_case_fleet(
        tmp_path_factory.mktemp("awkward"), sample_fleet
    )


@pytest.fixture(scope="session")
def empty_fleet(tmp_path_factory, sample_fleet):
    return fleets.write_empty_fleet(tmp_path_factory.mktemp("empty"), sample_fleet)


@pytest.fixture(scope="session")
def failure_log(spark, awkward_fleet):
    return read_table(spark, awkward_fleet, "failure_cycles")


@pytest.fixture(scope="session")
def service_log(spark, awkward_fleet):
    return read_table(spark, awkward_fleet, "service_cycles")


@pytest.fixture(scope="session")
def service_truth(spark, awkward_fleet):
    return read_table(spark, awkward_fleet, "service_truth")


@pytest.fixture(scope="session")
def deployed_model(spark, sample_fleet):
    return load_model(spark, sample_fleet)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value until the test ends."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, monkeypatch, configure):
    """Run a test twice: with default settings, and with broadcast joins disabled."""
    if request.param == "shuffle":
        monkeypatch.setattr(groups, "BROADCAST_ROWS", 0)
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")
