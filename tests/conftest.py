import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from moodmill import Release, Tables, build_session
from moodmill.plans import named_queries
from tests import awkward_data


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--scale", default="sf0.001", help="the folder of TEST_DATA_DIR to query"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "3g",
        # No test runs long enough to benefit from the JVM's optimising compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.explainMode": "simple",
        # Use a large, fractional-hour UTC offset to expose time zone bugs in dates and hours.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("moodmill-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the small edge-case dataset and return its folder."""
    folder = tmp_path_factory.mktemp("awkward")
    awkward_data.write_tables(folder, awkward_data.make_tables())
    return str(folder)


@pytest.fixture(scope="session")
def tables(spark: SparkSession, awkward_dir: str) -> Tables:
    return Tables(spark, awkward_dir)


@pytest.fixture(scope="session")
def release(tables: Tables) -> Release:
    return tables.releases.load()


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(request: pytest.FixtureRequest, data_root: str) -> str:
    return os.path.join(data_root, request.config.getoption("--scale", "sf0.001"))


@pytest.fixture(scope="module", params=["awkward", "sample"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def result_of(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str
) -> Iterator[Callable[[str], pa.Table]]:
    """Run the queries in the module's test names concurrently and yield a result lookup by name."""
    test_names = {
        item.name for item in request.session.items if item.module is request.module
    }
    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(lambda query: query(spark, data_dir).toArrow(), query)
            for name, query in named_queries().items()
            if any(
                test_name.startswith(f"test_{name}[") or f"-{name}]" in test_name
                for test_name in test_names
            )
        }
        yield lambda name: futures[name].result()
        pool.shutdown(cancel_futures=True)
