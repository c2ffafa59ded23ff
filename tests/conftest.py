"""Shared fixtures, including the session-scoped SparkSession and the datasets under TEST_DATA_DIR."""

import os
from pathlib import Path

import pytest

from sitelink.operators.scratch import scratch_scope
from sitelink.session import build_session
from tests.helpers import large_table_plans

# Tune the JVM for the suite's thousands of small stages, each with its own generated code.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir} -XX:+IgnoreUnrecognizedVMOptions {JVM_OPTIONS}",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
        # Use a time zone with DST to verify that results are independent of the session time zone.
        "spark.sql.session.timeZone": "Australia/Sydney",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def datasets():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(autouse=True)
def own_scratch():
    with scratch_scope():
        yield


@pytest.fixture
def at_scale(spark):
    with large_table_plans(spark):
        yield
