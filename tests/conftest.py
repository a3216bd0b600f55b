import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from hirescope.operators.reference_sql import AS_OF

os.environ["HIRESCOPE_AS_OF"] = AS_OF


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[8]")
               .appName("hirescope-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="hirescope-test-")
        session.conf.set("spark.checkpoint.dir", folder)
    session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
