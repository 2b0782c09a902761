import os
from collections.abc import Iterator
from functools import partial

import pytest
from pyspark.sql import SparkSession

from tests.helpers import TABLE_SETS, make_frame
from tests.odd_tables import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """A session whose JVM and SQL time zones differ and observe DST; neither may affect results.

    Failed tasks are retried, as on a cluster.
    """
    base_dir = tmp_path_factory.mktemp("spark")
    java_options = [
        "-Duser.timezone=Australia/Adelaide",
        f"-Dderby.system.home={base_dir}",
        # Test jobs are too short to benefit from higher JIT compilation tiers.
        "-XX:TieredStopAtLevel=1",
        "-XX:ReservedCodeCacheSize=512m",
        "-XX:+UseParallelGC",
    ]
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", " ".join(java_options))
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.shuffle.partitions", "8")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def no_waiting_for_stopped_writers(monkeypatch):
    monkeypatch.setattr("tablesync.sinks.switch.PATIENCE_SECONDS", 0)


@pytest.fixture
def frame(spark):
    """A factory that builds a DataFrame from a schema and a list of tuples."""
    return partial(make_frame, spark)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the sample tables")
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(directory)
    return str(directory)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("empty")
    write_empty_tables(directory, configured=True)
    return str(directory)


@pytest.fixture(params=TABLE_SETS)
def data_dir(request) -> str:
    """A directory of wallet tables, parametrized over all test datasets."""
    return request.getfixturevalue(f"{request.param}_dir")
