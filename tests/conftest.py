"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from martsmith.session import create_session
from martsmith.sources.table import Table
from tests import made_up_shop


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """Create a session with an unusual time zone and locale to catch results that depend on them."""
    jvm_options = [
        "-Duser.language=tr",
        "-Duser.timezone=Asia/Kathmandu",
        "-Dderby.stream.error.method=java.io.OutputStream.nullOutputStream",
        "-XX:TieredStopAtLevel=1",
        "-XX:ReservedCodeCacheSize=512m",
    ]
    spark_conf = {
        "spark.driver.extraJavaOptions": " ".join(jvm_options),
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("martsmith-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_shop(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def dirty_shop(data_dir):
    """Return the path to sample data with nulls and duplicate rows and keys, or skip if missing."""
    if not (data_dir / "odd").is_dir():
        pytest.skip("the test data has no odd tables")
    return str(data_dir / "odd")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    return made_up_shop.write(
        tmp_path_factory.mktemp("odd shop"), made_up_shop.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return made_up_shop.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def table(spark, tmp_path):
    """Return a handle to a table that does not exist yet."""
    return Table(spark, str(tmp_path / "table"))


@pytest.fixture
def settings(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(monkeypatch, settings):
    """Force small inputs through the large-table code paths."""
    monkeypatch.setattr("martsmith.operators.sizing.SMALL_SOURCE_BYTES", -1)
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
