"""Shared pytest fixtures for the Spark session, lakes and source data directories."""

import os
import sys
from pathlib import Path

import pytest

from farelake.session import build_session
from farelake.sources.lake import Lake
from tests.extracts import write_empty_extracts, write_edge_case_extracts

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"

# Without its native library, Hadoop spawns a process for every local file that it creates.
JAVA_OPTIONS = "-XX:+UseParallelGC"
if sys.platform == "linux":
    JAVA_OPTIONS += " -Djdk.lang.Process.launchMechanism=vfork"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.driver.extraJavaOptions": f"{JAVA_OPTIONS} -Dderby.system.home={base_dir}",
    }
    # Allow two attempts per task, so that tests can inject a failure into the first one.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def source_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_source_dir(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def odd_source_dir(data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_extracts(data_dir / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_source_dir(data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    write_empty_extracts(data_dir / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def large_table_plans(spark):
    """Disable automatic broadcast joins, so that every table is planned as if at cluster scale."""
    spark.conf.set(BROADCAST_THRESHOLD_KEY, "-1")
    yield
    spark.conf.unset(BROADCAST_THRESHOLD_KEY)


@pytest.fixture(params=["small", "large"])
def both_plans(request):
    if request.param == "large":
        request.getfixturevalue("large_table_plans")
