import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from adstrata.streaming.runner import MOUNTED_CHECKPOINT_CONF
from tests import awkward
from tests.building import FileStreamHarness

# The tests run many short queries, so the JVM's optimizing (C2) compiler isn't worth its overhead.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session with a half-hour UTC offset and DST, to catch time-zone-dependent results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_JIT_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=MOUNTED_CHECKPOINT_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def recording(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def recorded_dir():
    """Path to the smallest recorded dataset."""
    return recording("sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    """Path to a recorded dataset with enough users to evaluate estimates and models."""
    return recording("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamHarness(spark, tmp_path)
