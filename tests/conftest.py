"""Shared fixtures for the local Spark session and test exports."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from tests.exports import write_export
from tests.messy import generate_messy_tables
from worktally import build_session
from worktally.scratch import staging_scope

# Each example runs a Spark job, so property-based tests use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The inputs are tiny, so the JVM's optimising compiler would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def own_scratch_tables():
    with staging_scope():
        yield


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample exports sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def tiny(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Generate a small export with many nulls, duplicates, ties, cycles and malformed strings."""
    return write_export(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Create an export with empty tables."""
    return write_export(tmp_path_factory.mktemp("empty"), projects=[], field_catalog=[])


@pytest.fixture
def export(tmp_path):
    """Return a function that appends rows to a per-test export and returns its directory."""
    return lambda **tables: write_export(tmp_path / "export", **tables)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
