import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.odd_rows import copy_with_edge_case_rows

JVM_FAST_STARTUP_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        # Retry failed tasks, as a cluster would.
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "4")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.crossJoin.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        # The optimizing JIT compiler costs more than it saves on thousands of tiny jobs.
        .config("spark.driver.extraJavaOptions", JVM_FAST_STARTUP_OPTIONS)
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        # This time zone has DST transitions within the test data; results must not depend on it.
        .config("spark.sql.session.timeZone", "Australia/Sydney")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory):
    """Return a directory of the sample tables, with edge-case rows added to each."""
    tables_dir = str(tmp_path_factory.mktemp("tables"))
    copy_with_edge_case_rows(
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), tables_dir
    )
    return tables_dir


@pytest.fixture(scope="module")
def result_of(request, spark, data_dir):
    """Submit the module's queries to a thread pool and yield a result lookup by ``query``."""
    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    queries = [
        test.callspec.params["query"]
        for test in module_tests
        if "query" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    futures = {query: pool.submit(query, spark, data_dir) for query in queries}
    yield lambda query: futures[query].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config for the duration of the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "out")
