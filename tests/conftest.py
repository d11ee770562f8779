import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_edge_case_tables
from versemill.operators.embedding import BROADCAST_LIMIT_SETTING


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC to expose any dependence on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture(params=["given", "odd"])
def any_dir(request) -> str:
    """Run a test on the sample tables, then on the edge-case tables with large-input query plans."""
    if request.param == "given":
        return request.getfixturevalue("data_dir")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("odd_dir")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    overridden_keys = []

    def set_option(key: str, value: str) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_option
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(configure):
    """Force large-input query plans by disabling size-based broadcasts and partition coalescing."""
    configure(BROADCAST_LIMIT_SETTING, "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(params=["broadcast", "join"])
def either_lookup(request, configure):
    """Run a test with broadcast word lookup tables, then with the join used for tables too large to broadcast."""
    if request.param == "join":
        configure(BROADCAST_LIMIT_SETTING, "0")
