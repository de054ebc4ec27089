import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from sluice.plans.sampling import SMALL_INPUT_ROWS_KEY
from sluice.streaming.job import Locations
from tests.feeds import create_locations

# The tests run many short queries, which do not benefit from the JVM's optimising compiler.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session in a non-UTC time zone; results must not depend on the zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample logs at several scales."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def split_everything(spark: SparkSession) -> Iterator[None]:
    """Lower the small-input threshold so that test data uses the large-input query plans."""
    spark.conf.set(SMALL_INPUT_ROWS_KEY, "10")
    yield
    spark.conf.unset(SMALL_INPUT_ROWS_KEY)


@pytest.fixture
def at(tmp_path: Path) -> Locations:
    return create_locations(tmp_path)
