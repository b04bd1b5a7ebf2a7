from __future__ import annotations

import os
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from moundmart.catalogue import QUERIES
from moundmart.session import get_session
from moundmart.sources.warehouse import Warehouse
from tests import samples
from tests.odd_rows import EdgeCaseGenerator

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """Create a local SparkSession in a daylight saving time zone, which must not affect results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.log.level": "ERROR",
    }
    return get_session("local[*]", settings)


@pytest.fixture(scope="session")
def pool():
    """Provide a thread pool to run small Spark jobs concurrently, as planning dominates their runtime."""
    with ThreadPoolExecutor(6) as executor:
        yield executor
        executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def start(spark, pool):
    """Submit a query at most once per data directory. The future resolves to an Arrow table."""

    @cache
    def submit(name: str, data_dir: str) -> Future:
        return pool.submit(lambda: QUERIES[name](spark, data_dir).toArrow())

    return submit


@pytest.fixture(scope="session")
def answer(start):
    """Return a function that fetches a query's result for a data directory as a pandas DataFrame."""
    return lambda name, data_dir: start(name, data_dir).result().to_pandas()


@pytest.fixture(scope="session")
def season() -> str:
    """Return a data directory of realistic tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_rows():
    return EdgeCaseGenerator(seed=1).tables()


@pytest.fixture(scope="session")
def odd(tmp_path_factory, odd_rows) -> str:
    """Return a data directory of small tables containing edge-case rows."""
    return samples.write_tables(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return a data directory in which only the lookup tables have rows."""
    return samples.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
