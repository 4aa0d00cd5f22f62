import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    assert "TEST_DATA_DIR" in os.environ, "set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1"
    builder = (SparkSession.builder.master("local[4]")
               .appName("pricelab-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pricelab-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
