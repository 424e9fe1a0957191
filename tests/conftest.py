"""Shared test fixtures: a local Spark session and the sample datasets."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from martloom.storage import Location
from tests.support.awkward import write_edge_case_dataset

# Deliberately far from UTC: no result may depend on the time zone. 02:50 on 2020-09-27 falls in its DST gap.
TEST_TIME_ZONE = "Pacific/Chatham"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Duser.timezone={TEST_TIME_ZONE} -Dderby.system.home={scratch}",
        "spark.checkpoint.dir": str(scratch / "checkpoints"),
        "spark.sql.warehouse.dir": str(scratch / "tables"),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": TEST_TIME_ZONE,
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample datasets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write a small dataset made up mostly of edge cases and return its path."""
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def datasets(awkward, data_root) -> dict[str, str]:
    return {"awkward": awkward, "sf0.01": str(data_root / "sf0.01")}


@pytest.fixture(params=["awkward", "sf0.01"])
def dataset(request, datasets) -> str:
    return datasets[request.param]


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = dict(spark.conf.getAll)
    changed_keys = set()

    def apply(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            changed_keys.add(key)
            spark.conf.set(key, str(value))

    yield apply
    for key in changed_keys:
        if key in original_conf:
            spark.conf.set(key, original_conf[key])
        else:
            spark.conf.unset(key)


@pytest.fixture
def stopping_in_the_swap(monkeypatch):
    """Return a context manager that interrupts a write during the partition swap.

    The write fails after the old partitions are removed and only some new ones are in place.
    """

    @contextmanager
    def interrupt_swap(moved: int):
        original_move_into = Location.move_into

        def move_then_fail(self, target, names):
            original_move_into(self, target, list(names)[:moved])
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Location, "move_into", move_then_fail)
            yield

    return interrupt_swap
