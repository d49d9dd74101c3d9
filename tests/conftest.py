import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from wordbond.session import RECOMMENDED_CONF

    builder = SparkSession.builder.master("local[*]").config("spark.sql.shuffle.partitions", "8")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    # Tests run on one machine, so a local folder serves as the shared checkpoint folder.
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wordbond-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture()
def tmp_out():
    return tempfile.mkdtemp(prefix="wordbond-test-")
