import os
import tempfile

import pytest

from stridelake.session import build_session


@pytest.fixture(scope="session")
def spark():
    spark = build_session("local[4]", "stridelake-tests", shuffle_partitions=8)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stridelake-test-ckpt-"))
    yield spark


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")
