import os
from pathlib import Path

import pytest

from formcast.session import build_session

pytest.register_assert_rewrite("tests.compare", "tests.brute_force")

# JVM options tuned for running thousands of short jobs on tiny datasets.
SHORT_JOB_JVM_OPTIONS = "-XX:+UseParallelGC -Xmn300m -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": SHORT_JOB_JVM_OPTIONS,
        "spark.buffer.pageSize": "2m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to a dataset with two leagues."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a dataset with ten leagues, including finished, unstarted and undersized ones."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins to simulate a cluster where every table is too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
