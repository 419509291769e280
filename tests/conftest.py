import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from feedweir.cluster import configured
from feedweir.sinks.parquet import ParquetStore
from feedweir.streaming.runner import StreamSettings
from tests.awkward import write_edge_case_data
from tests.support import LARGE_DATA_CONF, SCHEMAS, land

# Compilation dominates the runtime of small jobs. Share generated classes between jobs and streams,
# and disable the JVM's optimizing compiler, which is not worth its overhead here.
SHORT_JOB_CONF = {
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a daylight saving time zone to expose unintended timestamp shifts."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config(map=SHORT_JOB_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return land(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def store(spark, tmp_path) -> ParquetStore:
    return ParquetStore(spark, str(tmp_path / "tables"))


@pytest.fixture
def settings(tmp_path) -> StreamSettings:
    return StreamSettings(str(tmp_path / "checkpoints"))


@pytest.fixture
def losing_work(spark, monkeypatch):
    """Drop all shuffle output and cached partitions after every count and every checkpoint."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    executor_id = spark_env.executorId()

    def with_executor_loss(action):
        def wrapper(*args, **kwargs):
            result = action(*args, **kwargs)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(executor_id)
            for rdd_id in java_context.getPersistentRDDs().keySet():
                spark_env.blockManager().master().removeRdd(rdd_id, True)
            return result

        return wrapper

    df_class = type(spark.range(0))
    for name in ("count", "checkpoint"):
        monkeypatch.setattr(df_class, name, with_executor_loss(getattr(df_class, name)))
