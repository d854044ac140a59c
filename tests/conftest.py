import os
import tempfile
import time

import pytest
from pyspark.sql import SparkSession

# Python turns Spark timestamps into naive local datetimes; pin the process to UTC.
os.environ["TZ"] = "UTC"
time.tzset()

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("commitwatch-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="commitwatch-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(DATA_DIR, "sf0.01")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="commitwatch-case-")
