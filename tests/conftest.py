import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_dir) -> str:
    """The data set the queries are checked on."""
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def any_sf(request, data_dir) -> str:
    """The regular data set and a small copy with nulls, repeated rows and repeated keys."""
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("zoneflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="zoneflow-tests-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch(spark) -> str:
    """A new folder below the shared checkpoint folder for one test."""
    from zoneflow.session import work_dir

    return work_dir(spark, "test")
