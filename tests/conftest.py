"""Shared fixtures for the Spark session and test extracts."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from patronage import Namespace, build_session
from patronage.operators.frames import create_local_dataframe
from patronage.scratch import materialize
from tests.extracts import make_edge_case_tables, write_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": f"{base_dir}/shared",
        "spark.sql.warehouse.dir": f"{base_dir}/warehouse",
        # Use a time zone with daylight saving to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "6g",
        # The optimising JIT compiler is not worth its overhead on small inputs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.default.parallelism": "3",
        # One test drops the same stage's input repeatedly, forcing far more retries than a real cluster would.
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that creates a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def namespace(spark):
    return Namespace.scratch(spark, "test")


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sample extracts `sf0.001`, `sf0.01` and `sf0.1`."""
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "Set TEST_DATA_DIR to the folder of the sample extracts."
    )


@pytest.fixture(scope="session")
def sample(samples):
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["awkward", "sample"])
def extract(request):
    """Return each extract used to compare queries against their reference SQL."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def result(request, started_queries):
    """Return the result of running the test's `query` on its `extract`."""
    return started_queries[request.node].result()


@pytest.fixture(scope="module")
def started_queries(request, spark):
    """Run the module's selected queries concurrently, since Spark scheduling overhead dominates small queries."""

    def run_query(query, data_dir):
        return materialize(query(spark, data_dir))

    with ThreadPoolExecutor(5) as pool:
        yield {
            test: pool.submit(
                run_query, params["query"], request.getfixturevalue(params["extract"])
            )
            for test in request.session.items
            if test.module is request.module
            and "result" in test.fixturenames
            and (params := test.callspec.params)
        }
        pool.shutdown(cancel_futures=True)
