"""Shared fixtures for the Spark session and test data directories."""

import pytest

from fleetledger.operators import copies, quantiles, skew
from fleetledger.session import build_session
from tests.awkward import generate_edge_case_tables, write_tables
from tests.support import data_dir, settings

# These options reduce startup overhead, which dominates when running thousands of tiny jobs.
_TEST_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:TieredStopAtLevel=1 "
    "-XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # An unusual UTC offset exposes any result that depends on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _TEST_JVM_OPTIONS,
            "spark.sql.codegen.cache.maxEntries": "2000",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force small inputs through the code paths for large, skewed tables."""
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "HEAVY_KEY_ROWS", 6)
    monkeypatch.setattr(skew, "MIN_SLICE_ROWS", 3)
    monkeypatch.setattr(copies, "COPIES_PER_RUN", 4)
    monkeypatch.setattr(quantiles, "BINS", 16)
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_size(request):
    """Run a test once on the default code paths and once on those for large tables."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    profiles = {
        "enrollment_profiles": generate_edge_case_tables(seed=7)["enrollment_profiles"]
    }
    return write_tables(tmp_path_factory.mktemp("empty"), profiles)


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request):
    """Return a data directory of sample, edge-case (treated as large) or empty tables."""
    if request.param == "sample":
        return data_dir("sf0.01")
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
