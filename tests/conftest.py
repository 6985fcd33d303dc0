"""Shared fixtures for the Spark session and the plant datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from taktline import create_session
from tests.factory import make_messy_plant, three_cars, write_plant


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        # Code compilation dominates the runtime on small datasets.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = create_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session options for the duration of one test."""
    original_options = {}

    def set_options(options: dict[str, str]) -> None:
        for name, value in options.items():
            original_options.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_options
    for name, value in original_options.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def no_broadcast(configure):
    """Disable automatic broadcasting so joins are planned as if both sides were large."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="session")
def small_source() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_source() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_source(tmp_path_factory) -> str:
    return write_plant(tmp_path_factory.mktemp("messy"), make_messy_plant(seed=1))


@pytest.fixture(scope="session")
def three_car_source(tmp_path_factory) -> str:
    return write_plant(tmp_path_factory.mktemp("three_cars"), three_cars())


@pytest.fixture
def source_of(tmp_path_factory):
    """Return a function that writes a plant dataset. Omitted master tables get one default row."""
    return lambda tables: write_plant(tmp_path_factory.mktemp("plant"), tables)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
