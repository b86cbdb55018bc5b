"""Shared fixtures for the Spark session and test datasets."""

import os

import hypothesis
import pytest

from tagmill.session import build_session
from tagmill.sinks.scratch import create_scratch_database
from tests.odd_data import write_large_list_tables, write_edge_case_tables, write_tables

# Subdirectories of TEST_DATA_DIR, `seed<N>` (edge cases), `bulky<N>` (large lists), or `empty`.
DATASETS = os.environ.get("TAGMILL_DATASETS", "sf0.01,seed1,empty").split(",")

# Disable Hypothesis timing checks, which are unreliable while Spark runs on the same machine.
hypothesis.settings.register_profile(
    "beside Spark",
    deadline=None,
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("beside Spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny jobs, so JVM warm-up dominates the runtime.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1"
            " -XX:ReservedCodeCacheSize=512m",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            # DST transitions and a half-hour offset expose results that depend on the time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def supplied_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session", params=DATASETS)
def data_dir(request, tmp_path_factory):
    name = request.param
    if name == "empty":
        return write_tables(tmp_path_factory.mktemp(name))
    if name.startswith("seed"):
        return write_edge_case_tables(
            tmp_path_factory.mktemp(name), int(name.removeprefix("seed"))
        )
    if name.startswith("bulky"):
        return write_large_list_tables(
            tmp_path_factory.mktemp(name), int(name.removeprefix("bulky"))
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture
def database(spark):
    return create_scratch_database(spark)
