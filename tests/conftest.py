import itertools
import os
import threading
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from shelfcast.session import BROADCAST_BYTES, SORT_ROWS
from shelfcast.storage.folders import Folder
from tests.odd_tables import make_edge_case_tables
from tests.support import expected_fold, session_settings, write_tables

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        # Compilation dominates thousands of tiny jobs, so limit JIT work and cache compiled code.
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.stage.maxConsecutiveAttempts", "100")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def default_join_partitioning(request):
    """Reset the co-partitioning config set by the CLI so it does not leak into later tests."""
    session = (
        request.getfixturevalue("spark") if "spark" in request.fixturenames else None
    )
    yield
    if session:
        session.conf.unset("spark.sql.requireAllClusterKeysForCoPartition")


@pytest.fixture(scope="session")
def data_dir():
    """Return the sample data directory for TEST_SCALE, defaulting to the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SCALE", "sf0.001")
    )


@pytest.fixture(scope="session")
def two_fold_dir(data_dir, tmp_path_factory):
    """Write sample listings with row_ids remapped to two of the ten folds, to fit fewer models.

    Uses a fifth of the sf0.01 products, so that one fold has about as many training rows as nine
    folds of sf0.001.
    """

    def read_filtered_rows(name, predicate):
        path = Path(data_dir).with_name("sf0.01") / f"{name}.parquet"
        return list(filter(predicate, pq.read_table(path).to_pylist()))

    def is_sampled(item_id):
        return zlib.crc32(str(item_id).strip('"').encode()) % 5 == 0

    tables = {
        name: read_filtered_rows(name, lambda row: is_sampled(row["item_id"]))
        for name in ("train_rows", "test_rows")
    }
    tables["submission_template"] = [{**row, "y": 0.0} for row in tables["test_rows"]]
    tables["csv_lines"] = read_filtered_rows(
        "csv_lines",
        lambda row: not row["line_no"] or is_sampled(row["line_text"].split(",")[0]),
    )
    row_ids = (row_id for row_id in itertools.count() if expected_fold(row_id, 10) < 2)
    tables["train_rows"] = [
        {**row, "row_id": next(row_ids)} for row in tables["train_rows"]
    ]
    return write_tables(tmp_path_factory.mktemp("two_folds"), **tables)


@pytest.fixture(
    params=["two_fold_dir", pytest.param("data_dir", marks=pytest.mark.slow)]
)
def folds_dir(request):
    """Return the data directory for training-heavy jobs: two folds, or all ten in slow tests."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture
def out(spark, tmp_path):
    return Folder(spark, str(tmp_path / "out"))


@pytest.fixture
def as_if_large(spark):
    """Lower the size thresholds so that small inputs exercise the large-data code paths."""
    overrides = {
        BROADCAST_BYTES.key: 2_000,
        SORT_ROWS.key: 5,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with session_settings(spark, overrides):
        yield


@pytest.fixture
def losing_shuffle_output(spark):
    """Unregister all shuffle map output a few times per second to force stage retries."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def remove_map_outputs():
        while not stop_event.wait(0.4):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=remove_map_outputs)
    thread.start()
    yield
    stop_event.set()
    thread.join()
