import logging
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tarmac.operators import joins
from tests.comparison import connect

# Query planning and compilation dominate runtime on small test tables. These settings reduce that overhead.
FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config(map=FAST_STARTUP_CONF)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect(data_dir)


@pytest.fixture(scope="module")
def result_of(request, spark, tables):
    """Yield a lookup for query results on the module's ``tables``. Selected queries run concurrently to save time."""

    def run_query(query):
        return query(spark.newSession(), tables).toArrow()

    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    queries = [
        item.callspec.params["query"]
        for item in module_tests
        if "result_of" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        futures = {query: pool.submit(run_query, query) for query in queries}
        yield lambda query: futures[query].result()
        pool.shutdown(cancel_futures=True)


@pytest.fixture(params=["broadcast", "too large to broadcast"])
def either_join(request, monkeypatch):
    """Run a test with both the broadcast and non-broadcast join strategies."""
    if request.param != "broadcast":
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)


@pytest.fixture
def job_log(caplog):
    caplog.set_level(logging.INFO, logger="tarmac")
    return caplog
